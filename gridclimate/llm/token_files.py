"""Token ids in binary files of patched frame-of-reference blocks.

Ids are stored in blocks of fixed size. A block keeps its smallest id and the
differences to it, packed at the width that holds most of them. Differences
that need more bits are exceptions and follow in a list with their places.
Each file begins with a table of its documents and an index of where its
blocks start, so any document can be read on its own.

File layout, little-endian: ``TPF1``; number of documents, ids and blocks and
the ids of the same partition in earlier files (64-bit each); doc_id and number
of ids per document (64-bit); start of each block and the end (64-bit); the
blocks. A block holds its smallest id (32-bit), width (8-bit), number of
exceptions (16-bit), the packed differences, then places (16-bit) and values
(32-bit) of the exceptions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.llm.common import map_rows, table
from gridclimate.llm.tokens import default_tokenizer, encoder
from gridclimate.session import fresh_path

MAGIC = b"TPF1"
TEXT_END = 2
BLOCK = 512
WITHIN_WIDTH = 0.95
FILE_IDS = 4_000_000


def encode_block(ids: np.ndarray) -> bytes:
    base = ids.min()
    rest = (ids - base).astype(">u4")
    width = int(np.partition(rest, int(WITHIN_WIDTH * (len(rest) - 1)))[int(WITHIN_WIDTH * (len(rest) - 1))]).bit_length()
    places = np.flatnonzero(rest >= 1 << width)
    values = rest[places]
    rest[places] = 0
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    head = struct.pack("<IBH", base, width, len(places))
    return head + np.packbits(bits).tobytes() + places.astype("<u2").tobytes() + values.astype("<u4").tobytes()


def decode_block(raw: bytes, count: int) -> np.ndarray:
    base, width, exceptions = struct.unpack_from("<IBH", raw)
    packed = 7 + (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    if width:
        flat = np.unpackbits(np.frombuffer(raw, np.uint8, packed - 7, 7), count=count * width)
        bits[:, 32 - width :] = flat.reshape(count, width)
    ids = np.packbits(bits, axis=1).view(">u4")[:, 0].astype(np.uint32)
    places = np.frombuffer(raw, "<u2", exceptions, packed)
    ids[places] = np.frombuffer(raw, "<u4", exceptions, packed + 2 * exceptions)
    return ids + np.uint32(base)


def encode_file(doc_ids: list[int], ids: list[np.ndarray], before: int) -> bytes:
    """``before``: ids that earlier files of the same partition hold."""
    flat = np.concatenate(ids) if ids else np.zeros(0, "<u4")
    blocks = [encode_block(flat[at : at + BLOCK]) for at in range(0, len(flat), BLOCK)]
    head = struct.pack("<4Q", len(doc_ids), len(flat), len(blocks), before)
    documents = np.array([doc_ids, [len(x) for x in ids]], "<i8").tobytes()
    first = len(MAGIC) + len(head) + len(documents) + 8 * (len(blocks) + 1)
    index = np.array(list(accumulate(map(len, blocks), initial=first)), "<u8").tobytes()
    return b"".join([MAGIC, head, documents, index, *blocks])


def decode_file(raw: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """doc_id, ids of the same partition before it, and ids of each document of a file."""
    if raw[:4] != MAGIC:
        raise ValueError("not a token file")
    documents, total, blocks, before = struct.unpack_from("<4Q", raw, 4)
    doc_ids, sizes = np.frombuffer(raw, "<i8", 2 * documents, 36).reshape(2, documents)
    index = np.frombuffer(raw, "<u8", blocks + 1, 36 + 16 * documents).tolist()
    flat = np.zeros(total, "<u4")
    for k, (a, b) in enumerate(zip(index, index[1:])):
        count = min(BLOCK, total - k * BLOCK)
        flat[k * BLOCK : k * BLOCK + count] = decode_block(raw[a:b], count)
    ends = np.cumsum(sizes)
    for doc_id, size, end in zip(doc_ids.tolist(), sizes.tolist(), ends.tolist()):
        yield doc_id, before + end - size, flat[end - size : end]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str) -> list[int]:
    """Write the ids of all documents in ascending order of doc_id; returns the ids per partition.

    ``folder`` is shared by all executors, in any store that pyarrow opens.
    Each text is encoded whole and followed by an end id; a null text counts
    as empty. Rows that share a doc_id are ordered by their text. A file
    appears under its name only when complete, and a repeated task writes the
    same bytes again. An empty table leaves an empty folder.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        doc_ids, ids, held, before, files = [], [], 0, 0, 0

        def save() -> None:
            name = f"{root}/part-{part:06d}-{files:06d}.tokens"
            with store.open_output_stream(f"{name}.{attempt}.tmp") as out:
                out.write(encode_file(doc_ids, ids, before))
            store.move(f"{name}.{attempt}.tmp", name)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc_id, found in zip(some["doc_id"].to_pylist(), encoder(tokenizer).encode(some["text"].to_pylist(), TEXT_END)):
                    doc_ids.append(doc_id)
                    ids.append(found)
                    held += len(found)
                    if held >= FILE_IDS:
                        save()
                        doc_ids, ids, held, before, files = [], [], 0, before + held, files + 1
        if doc_ids:
            save()
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([before + held])], ["part", "n"])

    ordered = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    totals = {row.part: row.n for row in ordered.mapInArrow(run, "part long, n long").collect()}
    return [totals.get(part, 0) for part in range(max(totals, default=-1) + 1)]


def read_tokens(spark: SparkSession, folder: str, partition_ids: list[int]) -> DataFrame:
    """(doc_id, start, ids) of every document in a folder of token files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    starts = list(accumulate(partition_ids, initial=0))

    def rows(paths: list, contents: list) -> Iterator[tuple]:
        for path, raw in zip(paths, contents):
            first = starts[int(path.rsplit("part-", 1)[1].split("-")[0])]
            for doc_id, before, ids in decode_file(raw):
                yield doc_id, first + before, ids.tobytes()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    return map_rows(files, ["path", "content"], "doc_id long, start long, ids binary", rows)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and describe what the files hold."""
    files = fresh_path(spark, "tokens")
    counts = write_tokens(table(spark, folder, "documents"), default_tokenizer(), files)
    return token_digests(read_tokens(spark, files, counts))


def token_digests(tokens: DataFrame) -> DataFrame:
    """Number and checksum of each document's ids in place of the ids."""
    return tokens.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
