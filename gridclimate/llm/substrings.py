"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends where its upper
bits are zero. Cuts depend only on the last bytes before them, so text that is
inserted or removed shifts no later chunk. Chunks are compared by digest. A
run of neighbouring chunks that other documents hold too is a repeated
passage. It is split where the document stops or begins to be the first that
holds its chunks, so every chunk stays where it occurs first and can be taken
out elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.llm.common import map_rows, table

GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)
WINDOW_STEPS = 4
CUT_BITS = 4
LEAST_CHUNK = 16
MOST_CHUNK = 256


def cut(raw: bytes) -> list[int]:
    """Ends of the chunks of a text, its length last."""
    h = GEAR[np.frombuffer(raw, np.uint8)]
    for step in range(WINDOW_STEPS):
        # Doubles the window: h[i] becomes the gear hash of twice as many bytes.
        width = 1 << step
        h[width:] = h[width:] + (h[:-width] << np.uint16(width))
    ends, last = [], 0
    for end in (np.flatnonzero(h >> np.uint16(16 - CUT_BITS) == 0) + 1).tolist():
        while end - last > MOST_CHUNK:
            last += MOST_CHUNK
            ends.append(last)
        if end - last >= LEAST_CHUNK:
            ends.append(last := end)
    while len(raw) - last > MOST_CHUNK:
        last += MOST_CHUNK
        ends.append(last)
    return ends if last == len(raw) else [*ends, len(raw)]


def chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, start, digest) of every chunk, with starts and lengths in bytes."""

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            raw = (text or "").encode("utf-8", "replace")
            start = 0
            for end in cut(raw) if raw else []:
                yield doc_id, start, end - start, xxhash.xxh3_64_intdigest(raw[start:end]) - (1 << 63)
                start = end

    return map_rows(docs, ["doc_id", "text"], "doc_id long, start long, size int, digest long", rows)


def repeated_passages(docs: DataFrame, min_bytes: int = 160) -> DataFrame:
    """(doc_id, start, end, first_doc, is_first): runs of repeated chunks, in bytes of the UTF-8 text.

    A run counts from ``min_bytes``; the repeated text may reach up to about a
    chunk further on each side. Its parts are returned one by one: ``is_first``
    marks those whose chunks all occur here first, the others hold only chunks
    of earlier documents. ``first_doc`` is the smallest doc_id that holds the
    part's first chunk. Null and empty texts have none, and rows that share a
    doc_id count as one document.
    """
    found = chunks(docs)
    shared = (
        found.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc != last_doc")
        .select("digest", "first_doc")
    )
    hits = found.join(shared, "digest").select("doc_id", F.struct("start", "size", "first_doc").alias("chunk"))
    return runs(hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("chunk")).alias("chunks")), min_bytes)


def runs(hits: DataFrame, min_bytes: int) -> DataFrame:
    """Join neighbouring chunks of each document, and split long enough runs by whether the document holds them first."""

    def rows(ids: list, all_chunks: list) -> Iterator[tuple]:
        for doc_id, found in zip(ids, all_chunks):
            begin, end, parts = None, None, []
            for chunk in [*found, {"start": -1, "size": 0, "first_doc": None}]:
                if chunk["start"] != end:
                    if parts and end - begin >= min_bytes:
                        for (start, first), (stop, _) in zip(parts, [*parts[1:], (end, None)]):
                            yield doc_id, start, stop, first, int(first == doc_id)
                    begin, end, parts = chunk["start"], chunk["start"], []
                if not parts or (parts[-1][1] == doc_id) != (chunk["first_doc"] == doc_id):
                    parts.append((end, chunk["first_doc"]))
                end += chunk["size"]

    schema = "doc_id long, start long, end long, first_doc long, own int"
    found = map_rows(hits, ["doc_id", "chunks"], schema, rows)
    return found.select("doc_id", "start", "end", "first_doc", (F.col("own") == 1).alias("is_first"))


def inside_character(raw: bytes, at: int) -> bool:
    """Whether a cut at this byte would split a UTF-8 character."""
    return at < len(raw) and raw[at] & 0xC0 == 0x80


def drop_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the repeated passages that occur earlier in another document.

    A character that a passage holds only in part stays.
    """
    spans = passages.where("not is_first").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def rows(ids: list, texts: list, all_spans: list) -> Iterator[tuple]:
        for doc_id, text, found in zip(ids, texts, all_spans):
            if text is not None and found:
                raw, at, kept = text.encode("utf-8", "replace"), 0, []
                for span in found:
                    start, end = span["start"], span["end"]
                    while start < end and inside_character(raw, start):
                        start += 1
                    while start < end and inside_character(raw, end):
                        end -= 1
                    kept.append(raw[at:start])
                    at = end
                text = b"".join([*kept, raw[at:]]).decode("utf-8", "ignore")
            yield doc_id, text

    return map_rows(docs.select("doc_id", "text").join(spans, "doc_id", "left"), ["doc_id", "text", "spans"], "doc_id long, text string", rows)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with another one."""
    return repeated_passages(table(spark, folder, "documents"))
