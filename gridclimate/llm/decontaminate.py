"""Finding benchmark items in training documents, also when they were edited.

Word trigrams of the items are looked up in every document. Every trigram that
a passage of a document shares with an item joins the two, whatever other
passages hold. Pairs with too few words in common to reach the score are left
out, and Smith-Waterman alignment of the words of the others scores how much of
the item the passage holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.llm.common import map_rows, ngram_hashes, table, word_hashes
from gridclimate.session import store_and_reload, work_dir

SEED_WORDS = 3
FILTER_BITS = 24
MATCH, MISMATCH, GAP = 2, -1, -1


def item_ngrams(items: DataFrame) -> DataFrame:
    """(item_id, at, gram): every trigram of every item."""

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for item_id, text in zip(ids, texts):
            grams = ngram_hashes(word_hashes(text or "")[0], SEED_WORDS)
            yield from ((item_id, at, gram) for at, gram in enumerate(grams.tolist()))

    return map_rows(items, ["item_id", "text"], "item_id long, at long, gram long", rows)


def gram_filter(grams: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every gram, for skipping most of the others."""
    slot = F.col("gram").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = grams.select(F.shiftright(slot, 3).alias("byte"), F.pmod(slot, F.lit(8)).cast("int").alias("bit"))
    found = words.groupBy("byte").agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("bits")).collect()
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in found:
        bitmap[row.byte] = row.bits
    return bitmap


def passages(docs: DataFrame, bitmap: np.ndarray, margin: int) -> DataFrame:
    """Parts of documents around grams that pass the filter.

    (passage_id, doc_id, first_word, words, grams): hits closer than
    ``margin`` words share a passage, which reaches as far on both sides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        filled = shared.value
        for doc_id, text in zip(ids, texts):
            hashes, start, end, raw = word_hashes(text or "")
            grams = ngram_hashes(hashes, SEED_WORDS)
            slot = grams & ((1 << FILTER_BITS) - 1)
            hits = np.flatnonzero((filled[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
            if not len(hits):
                continue
            for part in np.split(hits, np.flatnonzero(np.diff(hits) > margin) + 1):
                a, b = max(0, part[0] - margin), min(len(start), part[-1] + SEED_WORDS + margin)
                words = raw[start[a] : end[b - 1]].decode("utf-8", "replace")
                yield doc_id, int(a), words, np.unique(grams[part]).tolist()

    found = map_rows(docs, ["doc_id", "text"], "doc_id long, first_word long, words string, grams array<long>", rows)
    return found.withColumn("passage_id", F.monotonically_increasing_id())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of an item in a passage: its share of a perfect score, first word and end word."""
    columns = np.arange(len(passage) + 1)
    best, end, begin = 0, 0, 0
    above, above_from = np.zeros(len(passage) + 1, np.int64), columns.copy()
    for word in item:
        diagonal = np.zeros_like(above)
        diagonal[1:] = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        score, origin = np.maximum(above + GAP, 0), above_from.copy()
        take = diagonal > score
        score[take] = diagonal[take]
        origin[1:][take[1:]] = above_from[:-1][take[1:]]
        # Gaps along the passage: the best start to the left, each step costing one gap.
        lifted = score - GAP * columns
        left = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == left, columns, 0))
        score, origin = left + GAP * columns, origin[source]
        origin = np.where(score > 0, origin, columns)
        at = int(score.argmax())
        if score[at] > best:
            best, end, begin = int(score[at]), at, int(origin[at])
        above, above_from = score, origin
    return best / (MATCH * max(1, len(item))), begin, end


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word, passage): the best copy of an item in a document.

    ``score`` is 1 for a whole copy; every pair that reaches ``min_score`` and
    shares three words in a row is returned once. Items of fewer than three words, and null or empty texts,
    match nothing. Repeated rows of a document count as one.
    """
    spark = docs.sparkSession
    work_dir(spark)
    grams = store_and_reload(item_ngrams(items), spark, "benchmark-grams")
    longest = (grams.agg(F.max("at")).first()[0] or 0) + SEED_WORDS
    near = store_and_reload(passages(docs, gram_filter(grams), longest), spark, "benchmark-passages")
    held = near.select("passage_id", F.explode("grams").alias("gram"))
    pairs = held.join(grams.select("gram", "item_id").distinct(), "gram").select("passage_id", "item_id").distinct()
    candidates = (
        pairs.join(near.select("passage_id", "doc_id", "first_word", "words"), "passage_id")
        .join(items.select("item_id", F.col("text").alias("item")), "item_id")
    )

    def rows(ids: list, firsts: list, words: list, item_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, first, passage, item_id, item in zip(ids, firsts, words, item_ids, texts):
            hashes, start, end, raw = word_hashes(passage)
            wanted = word_hashes(item)[0]
            # The score is at most the share of the item's words that the passage holds.
            if np.isin(wanted, hashes).sum() < min_score * len(wanted):
                continue
            score, a, b = align(wanted, hashes)
            if score >= min_score:
                yield doc_id, item_id, score, first + a, first + b, raw[start[a] : end[b - 1]].decode("utf-8", "replace")

    schema = "doc_id long, item_id long, score double, first_word long, end_word long, passage string"
    found = map_rows(candidates, ["doc_id", "first_word", "words", "item_id", "item"], schema, rows)
    best = F.max(F.struct("score", -F.col("first_word"), "first_word", "end_word", "passage")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", "best.first_word", "best.end_word", "best.passage"
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a training document holds."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
