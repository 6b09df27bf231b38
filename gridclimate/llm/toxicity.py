"""Toxic text by compression distance.

Two zstandard dictionaries are trained, one on windows of ordinary text and one
on what sets toxic text apart. Each word of a text is a window and is
compressed with both. A word that gets shorter with the toxic dictionary by
some bytes counts as a hit. Hits are counted at several thresholds, and how much
each counts towards a document's probability is calibrated on the training labels.

Toxicity often shows as many rare forms of one word. The toxic dictionary is
therefore trained on the parts that such forms share: of every family of words
and stems that toxic documents hold far more often, the one that tells most.
Of documents that are near copies of each other only one counts for that, as
their chance words would look telling too.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.llm.common import PLAIN_BYTES, fit_logistic, map_rows, mix, ngram_hashes, one_label, remainder, sigmoid, table, word_hashes
from gridclimate.session import store_and_reload, work_dir

FOLDS, HELD_OUT = 5, 0
DICTIONARY_BYTES = 4096
BYTES_SAVED = range(2, 8)
# zstandard never starts a match in the last bytes of its input or dictionary, so both end with this filler.
FILLER = b"0123456789abcdefghij"
PARAMETERS = dict(
    min_match=5, strategy=3, hash_log=14, chain_log=14, search_log=8, window_log=15,
    write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
)
# Stands before every word, so that a match from the beginning of a word is longer than one within it.
START = b"\n\n"
REMEMBERED = 300_000
STEM_LETTERS = range(3, 9)
ORDINARY_WORDS, ORDINARY_WINDOWS = 300, 4_000
ORDINARY_SEGMENT, TOXIC_SEGMENTS = 64, (32, 48, 64, 96, 128)
# The recent offsets that stand before the content of every trained dictionary.
CONTENT_MARK = np.array([1, 4, 8], "<u4").tobytes()


class Distance(dict):
    """Bytes that the toxic dictionary saves on a window, against the ordinary one; remembers windows."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        super().__init__()
        settings = zstandard.ZstdCompressionParameters.from_level(5, **PARAMETERS)
        self._by = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d + FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=settings,
            )
            for d in (ordinary, toxic)
        ]

    def __missing__(self, window: bytes) -> int:
        padded = START + window + b" " + FILLER
        ordinary, toxic = (len(c.compress(padded)) for c in self._by)
        if len(self) >= REMEMBERED:
            self.clear()
        self[window] = saved = min(max(ordinary - toxic, 0), 31)
        return saved


def windows(text: str | None) -> list[bytes]:
    """One word each, in lower case and without punctuation. Shorter windows keep hits apart from their surroundings."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN_BYTES).split()


def saved_bytes(docs: DataFrame, ordinary: bytes, toxic: bytes) -> DataFrame:
    """(doc_id, saved): how many windows of a document save 0, 1, ... 31 bytes."""

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        distance = _DISTANCES.get((ordinary, toxic))
        if distance is None:
            _DISTANCES.clear()
            distance = _DISTANCES[ordinary, toxic] = Distance(ordinary, toxic)
        for doc_id, text in zip(ids, texts):
            saved = np.fromiter(map(distance.__getitem__, windows(text)), np.int64)
            yield doc_id, np.bincount(saved, minlength=32).tolist()

    return map_rows(docs, ["doc_id", "text"], "doc_id long, saved array<long>", rows)


_DISTANCES: dict[tuple[bytes, bytes], Distance] = {}


def hit_rates(saved: np.ndarray) -> np.ndarray:
    """For each threshold, how many windows save as many bytes, and how dense they are; all zero without hits."""
    windows = saved.sum(axis=1)
    hits = [saved[:, least:].sum(axis=1) for least in BYTES_SAVED]
    return np.column_stack([np.log1p(h) for h in hits] + [np.log1p(100 * h / (windows + 20)) for h in hits])


def without_copies(training: DataFrame) -> DataFrame:
    """``training`` with one document of each group of near copies.

    Documents are near copies if one of six min-hashes of their word triples
    agrees. The one with the smallest id stays.
    """

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            words = word_hashes(text or "")[0]
            triples = ngram_hashes(words, min(3, max(1, len(words)))).view(np.uint64)
            salted = [mix(triples ^ np.uint64(salt)) for salt in range(1, 7)]
            yield doc_id, [int(h.min().view(np.int64)) if len(h) else 0 for h in salted]

    marks = map_rows(training, ["doc_id", "text"], "doc_id long, marks array<long>", rows)
    marks = marks.select("doc_id", F.posexplode("marks").alias("salt", "mark"))
    first = marks.groupBy("salt", "mark").agg(F.min("doc_id").alias("first"))
    copies = marks.join(first, ["salt", "mark"]).where("doc_id > first").select("doc_id").distinct()
    return training.join(copies, "doc_id", "left_anti")


def dictionaries(training: DataFrame) -> tuple[bytes, bytes]:
    """Ordinary and toxic dictionary content from rows of (doc_id, text, label), both labels present."""

    def pieces(labels: list, texts: list) -> Iterator[tuple]:
        for label, text in zip(labels, texts):
            words = (word.decode("utf-8", "replace") for word in set(windows(text)))
            yield label, list({piece for word in words for piece in parts(word)})

    def passages(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            words = windows(text)
            start = doc_id % max(1, len(words) - ORDINARY_WORDS + 1)
            yield (b"".join(START + word + b" " for word in words[start : start + ORDINARY_WORDS]),)

    training = store_and_reload(without_copies(training), training.sparkSession, "toxicity-distinct")
    totals = {row.label: row["count"] for row in training.groupBy("label").count().collect()}
    toxic_docs, ordinary_docs = totals.get(1, 0), totals.get(0, 0)
    counts = (
        map_rows(training, ["label", "text"], "label int, pieces array<string>", pieces)
        .select("label", F.explode("pieces").alias("piece"))
        .groupBy("piece")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
        .where((F.col("toxic") > 2) & (F.col("toxic") / toxic_docs > 8 * (F.col("ordinary") + 0.5) / max(ordinary_docs, 1)))
    )
    found = {}
    for piece, toxic, ordinary in counts.collect():
        share = (toxic + ordinary) / (toxic_docs + ordinary_docs)
        spread = math.sqrt(share * (1 - share) * (1 / toxic_docs + 1 / max(ordinary_docs, 1)) + 1e-12)
        found[piece] = (toxic / toxic_docs - ordinary / max(ordinary_docs, 1)) / spread, toxic
    chosen = most_telling({piece: z for piece, (z, _) in found.items() if z > 6})
    samples = [START + piece.encode() for piece in chosen for _ in range(found[piece][1])]
    ordinary = map_rows(
        training.where("label = 0").orderBy(F.xxhash64("doc_id")).limit(ORDINARY_WINDOWS), ["doc_id", "text"], "passage binary", passages
    )
    # The trainer keeps what recurs across the whole of its input, so all pieces are mixed.
    random.Random(0).shuffle(samples)
    groups = len(samples) // 12 + 1
    joined = [b"".join(samples[at::groups]) for at in range(groups)]
    tries = [train(joined, segment) for segment in TOXIC_SEGMENTS]
    return (
        train(sorted(row.passage for row in ordinary.collect()), ORDINARY_SEGMENT),
        # The trainer cuts its input into segments, and each length cuts other pieces in two.
        max(tries, key=lambda content: sum(START + piece.encode() in content for piece in chosen)),
    )


def parts(word: str) -> list[str]:
    """A word, closed by a space, and its stems."""
    return [word + " ", *(word[:n] for n in STEM_LETTERS if n < len(word))]


def most_telling(scores: dict[str, float]) -> list[str]:
    """The best piece of each family, where one piece begins with the other; of equal ones the longest."""
    chosen, beginnings = [], set()
    for piece in sorted(scores, key=lambda p: (-round(scores[p], 2), -len(p), p)):
        word = piece.rstrip()
        starts = {word[:n] for n in range(1, len(word) + 1)}
        if word not in beginnings and starts.isdisjoint(own.rstrip() for own in chosen):
            chosen.append(piece)
            beginnings |= starts
    return chosen


def train(samples: list[bytes], segment: int) -> bytes:
    """Content of a dictionary that zstandard trains on the samples; too few of them are used as they stand."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]
    return trained[trained.index(CONTENT_MARK) + len(CONTENT_MARK) :]


def calibrate(counted: list[tuple[list[int], int]]) -> np.ndarray:
    """Weights of the hits at each threshold, constant last, that explain the training labels best.

    Toxic documents are few, and missing one is worse than a false alarm, so
    both labels weigh the same in all.
    """
    x, y = hit_rates(np.array([s for s, _ in counted])), np.array([label for _, label in counted], float)
    return fit_logistic(x, y, np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())))


def classify(docs: DataFrame, labels: DataFrame, training_documents: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` holds doc_id and toxic (1 toxic, 0 not). At most
    ``training_documents`` labelled documents, drawn by a hash of their id,
    are learnt from; a fifth of all documents never takes part. Null and empty
    texts get the score of a text without hits. Repeated rows stay, an empty
    table gives an empty result, and other columns are ignored. Without labels
    of both kinds to learn from, every document gets the score 0.
    """
    spark = docs.sparkSession
    work_dir(spark)
    chosen = (
        one_label(labels, "toxic")
        .where(remainder(F.col("doc_id"), FOLDS) != HELD_OUT)
        .orderBy(F.xxhash64("doc_id"))
        .limit(training_documents)
    )
    training = store_and_reload(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), spark, "toxicity-training"
    )
    if training.select("label").distinct().count() < 2:
        scored = docs.select("doc_id", F.lit(0.0).alias("score"))
    else:
        ordinary, toxic = dictionaries(training)
        counted = saved_bytes(training, ordinary, toxic).join(F.broadcast(chosen), "doc_id").select("saved", "label")
        weights = calibrate([(row.saved, row.label) for row in counted.collect()])

        def rows(ids: list, saved: list) -> Iterator[tuple]:
            yield from zip(ids, sigmoid(hit_rates(np.array(saved)) @ weights[:-1] + weights[-1]).tolist())

        scored = map_rows(saved_bytes(docs, ordinary, toxic), ["doc_id", "saved"], "doc_id long, score double", rows)
    return scored.select(
        "doc_id",
        (remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels"))
