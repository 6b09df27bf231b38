"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII letters in lower case; other ASCII characters that are neither letters nor digits become spaces.
# Bytes of multi-byte characters stay as they are.
PLAIN_BYTES = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256)).lower()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_rows(df: DataFrame, columns: list[str], schema: str, rows: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Run ``rows(*column lists)`` on every Arrow batch; it yields tuples in the order of ``schema``.

    Each batch is answered before the next one is read, so a task holds one
    batch at a time.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(rows(*(column.to_pylist() for column in batch.columns)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    types = [_ARROW[part.split()[1]] for part in schema.split(", ")]
    return df.select(*columns).mapInArrow(run, schema)


_ARROW = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def one_label(labels: DataFrame, column: str) -> DataFrame:
    """(doc_id, label) with one row per labelled document; contradicting labels count as 1."""
    return labels.where(F.col(column).isin(0, 1)).groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients, constant last, of a ridge logistic regression fitted by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(x @ beta)
        slope = x.T @ (weight * (y - p)) - penalty @ beta
        step = np.linalg.solve((x.T * (weight * np.maximum(p * (1 - p), 1e-9))) @ x + penalty, slope)
        beta += step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """64-bit hash, first byte and end byte of every word, and the plain bytes they stand in.

    Words are runs of letters, digits and non-ASCII characters, without
    regard to ASCII case. All words are hashed together with one cumulative
    sum over the bytes.
    """
    raw = text.encode("utf-8", "replace").translate(PLAIN_BYTES)
    b = np.frombuffer(raw, np.uint8)
    inside = np.concatenate([[False], b != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64), start, end, raw
    with np.errstate(over="ignore"):
        h = np.zeros(len(start), np.uint64)
        total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[b] * _powers(len(b)), dtype=np.uint64)])
        h = (total[end] - total[start]) * _powers(len(b), inverse=True)[start]
        return mix(h + (end - start).astype(np.uint64)), start, end, raw


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return h ^ (h >> np.uint64(29))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, as signed 64-bit values; none if there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h = mix(h + words[k : k + count])
    return h.view(np.int64)


_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x2545F4914F6CDD1D
_POWERS: dict[bool, np.ndarray] = {}


def _powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers of an odd base, or of its inverse, modulo 2**64."""
    have = _POWERS.get(inverse)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << n.bit_length())
        base = pow(_BASE, -1, 2**64) if inverse else _BASE
        have = np.full(size, base, np.uint64)
        have[0] = 1
        with np.errstate(over="ignore"):
            have = _POWERS[inverse] = np.cumprod(have, dtype=np.uint64)
    return have[:n]
