"""Packing documents into fixed-length token sequences in one pass and bounded memory.

Every partition keeps a fixed number of open windows. A document goes to the
window that it fills best. If none has room, the fullest window takes as much
of the document as it can hold and leaves, full; the rest of the document is
placed in the same way. At the end a partition leaves a few windows that are
not full. These leftovers are packed again, a bounded number of partitions at
a time, until a single group of them is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.llm.common import table
from gridclimate.llm.tokens import default_tokenizer, encoder
from gridclimate.session import fresh_path

DOC_END = 1
MERGED_PARTITIONS = 32

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary, open int"


class Windows:
    """The open windows of one partition."""

    def __init__(self, length: int, count: int, first_id: int) -> None:
        self.length, self.count, self.next_id = length, count, first_id
        self.open: list[tuple[int, list[tuple]]] = []

    def add(self, doc_id: int, start: int, doc_tokens: int, ids: np.ndarray) -> Iterator[tuple]:
        """Place one run of ids; yields the pieces of every window that this fills."""
        while len(ids):
            if len(ids) >= self.length:
                yield from self._close([(doc_id, start, doc_tokens, 0, ids[: self.length])], 0)
                start, ids = start + self.length, ids[self.length :]
                continue
            fitting = [w for w in self.open if w[0] + len(ids) <= self.length]
            if fitting or len(self.open) < self.count:
                window = max(fitting, key=lambda w: w[0]) if fitting else (0, [])
                taken = len(ids)
            else:
                window = max(self.open, key=lambda w: w[0])
                taken = self.length - window[0]
            if window in self.open:
                self.open.remove(window)
            used, pieces = window
            pieces.append((doc_id, start, doc_tokens, used, ids[:taken]))
            start, ids = start + taken, ids[taken:]
            if used + taken == self.length:
                yield from self._close(pieces, 0)
            else:
                self.open.append((used + taken, pieces))

    def leftovers(self) -> Iterator[tuple]:
        for _, pieces in self.open:
            yield from self._close(pieces, 1)

    def _close(self, pieces: list[tuple], is_open: int) -> Iterator[tuple]:
        for doc_id, start, doc_tokens, offset, ids in pieces:
            yield doc_id, start, doc_tokens, self.next_id, offset, ids.astype("<u4").tobytes(), is_open
        self.next_id += 1


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, open_windows: int = 16) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    Each document is encoded whole and followed by an end id; a null text
    counts as empty, and repeated rows are packed like any others. Columns:
    doc_id, start (ids of the document before the piece), doc_tokens,
    sequence_id, offset in the sequence, and ids as little-endian unsigned
    32-bit numbers. Only the last few sequences are not full.
    """
    spark = docs.sparkSession

    def first(ids: list, texts: list) -> Iterator[tuple]:
        yield from zip(ids, encoder(tokenizer).encode(texts, DOC_END))

    path = fresh_path(spark, "packed")
    _packed(docs.select("doc_id", "text"), first, 0, length, open_windows).write.option("compression", "zstd").parquet(f"{path}/0")
    done, turn = [f"{path}/0"], 0
    while True:
        last = spark.read.schema(PIECES).parquet(done[-1]).where("open = 1")
        groups = last.select(F.shiftright("sequence_id", 40).alias("part")).distinct().count()
        if groups <= 1:
            break
        turn += 1
        merged = _merged(last, turn, length, open_windows)
        merged.write.option("compression", "zstd").parquet(f"{path}/{turn}")
        done.append(f"{path}/{turn}")
    full = spark.read.schema(PIECES).parquet(*done).where("open = 0")
    rest = spark.read.schema(PIECES).parquet(done[-1]).where("open = 1")
    return full.unionByName(rest).drop("open")


def _first_id(turn: int, part: int) -> int:
    """Sequence ids start apart for each turn and partition."""
    return (turn << 58) + (part << 40)


def _packed(docs: DataFrame, encode, turn: int, length: int, open_windows: int) -> DataFrame:
    import pyarrow as pa
    from pyspark import TaskContext

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length, open_windows, _first_id(turn, TaskContext.get().partitionId()))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = encode(*(c.to_pylist() for c in part.columns))
                yield _batch([p for doc_id, ids in rows for p in windows.add(doc_id, 0, len(ids), ids)])
        yield _batch(list(windows.leftovers()))

    return docs.mapInArrow(run, PIECES)


def _batch(rows: list[tuple]):
    import pyarrow as pa

    types = [pa.int64()] * 5 + [pa.binary(), pa.int32()]
    columns = list(zip(*rows)) if rows else [[]] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], PIECES.replace(",", "").split()[::2])


def _merged(last: DataFrame, turn: int, length: int, open_windows: int) -> DataFrame:
    """Pack the leftovers of up to ``MERGED_PARTITIONS`` partitions together."""
    import pandas as pd

    part = F.shiftright(F.col("sequence_id").bitwiseAND(F.lit((1 << 58) - 1)), 40)
    columns = PIECES.replace(",", "").split()[::2]

    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        windows = Windows(length, open_windows, _first_id(turn, int(key[0])))
        rows = []
        for p in pieces.sort_values(["sequence_id", "offset"]).itertuples():
            rows += windows.add(p.doc_id, p.start, p.doc_tokens, np.frombuffer(p.ids, "<u4"))
        return pd.DataFrame(rows + list(windows.leftovers()), columns=columns)

    grouped = last.withColumn("part", F.floor(part / MERGED_PARTITIONS).cast("long")).groupBy("part")
    return grouped.applyInPandas(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return piece_digests(pack(table(spark, folder, "documents"), default_tokenizer()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the length and checksum of their ids in place of the ids."""
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
