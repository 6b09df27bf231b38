"""Spelling variants of words, found with k-d trees over their letter counts.

One edit changes the letter counts of a word by at most two in total: a
replaced letter takes one away and adds one, an inserted one only adds. The
words of each length are therefore kept in a k-d tree over letter counts. For
every pair of neighbouring lengths, and of equal ones, a word asks only the
boxes within that distance, and the letters of what it finds there are
compared in order.

The upper part of each tree comes from a bounded sample of the vocabulary and
deals the words to tasks, box by box. Inside a box the task grows the tree
further and answers the words that ask there, batch by batch.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridclimate.llm.common import map_rows
from gridclimate.session import store_and_reload

# Letters beyond a to z share the last six dimensions, which never makes words look further apart.
DIMENSIONS = 32
DIMENSION_OF = np.array([b - 97 if 97 <= b < 123 else 26 + b % 6 for b in range(256)])
# Words that fit the trees are read on the driver, about this many of the whole vocabulary.
SAMPLED_WORDS = 100_000
BOX_WORDS = 4_000
INNER_WORDS = 256
# Compared pairs that are held in memory at a time.
PAIRS = 1 << 22


@dataclass
class Tree:
    """Boxes of letter counts; ``cuts`` holds (dimension, highest count on the left, left, right), boxes are below zero."""

    cuts: list[tuple[int, int, int, int]]

    def visit(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each box and the rows of ``counts`` within reach of it.

        A box is within reach if it may hold a word with at most ``more``
        letters that the asking word lacks and ``fewer`` that it has in
        excess. With 0 and 0 every row gets the one box that it lies in.
        """
        none = np.zeros(len(counts), np.int32)
        start = (0 if self.cuts else -1, np.arange(len(counts)), none, none, {})
        stack = [start]
        while stack:
            at, rows, added, removed, sides = stack.pop()
            if not len(rows):
                continue
            if at < 0:
                yield -at - 1, rows
                continue
            dimension, cut, left, right = self.cuts[at]
            low, high = sides.get(dimension, (0, 1 << 30))
            own = counts[rows, dimension].astype(np.int32)
            excess = removed + np.maximum(own - cut, 0) - np.maximum(own - high, 0)
            lack = added + np.maximum(cut + 1 - own, 0) - np.maximum(low - own, 0)
            near = excess <= fewer
            stack.append((left, rows[near], added[near], excess[near], sides | {dimension: (low, cut)}))
            near = lack <= more
            stack.append((right, rows[near], lack[near], removed[near], sides | {dimension: (cut + 1, high)}))


def grow(counts: np.ndarray, box_rows: int) -> tuple[Tree, int]:
    """A tree whose boxes hold at most ``box_rows`` rows, unless their counts are equal, and the number of its boxes."""
    cuts: list = []
    boxes = 0

    def split(rows: np.ndarray) -> int:
        nonlocal boxes
        best = None
        if len(rows) > box_rows:
            part = counts[rows]
            for cut in range(int(part.max())):
                left = (part <= cut).sum(axis=0)
                uneven = np.abs(2 * left - len(rows))
                dimension = int(uneven.argmin())
                if uneven[dimension] < (best[0] if best else len(rows)):
                    best = (uneven[dimension], dimension, cut)
                if 2 * left.min() > len(rows):
                    break
        if best is None:
            boxes += 1
            return -boxes
        _, dimension, cut = best
        at = len(cuts)
        cuts.append(None)
        below = counts[rows, dimension] <= cut
        cuts[at] = (dimension, cut, split(rows[below]), split(rows[~below]))
        return at

    split(np.arange(len(counts)))
    return Tree(cuts), boxes


def spell(words: list[bytes]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def count_letters(letters: np.ndarray) -> np.ndarray:
    """How often each row holds the letters of each dimension."""
    at = np.arange(len(letters))[:, None] * DIMENSIONS + DIMENSION_OF[letters]
    return np.bincount(at.ravel(), minlength=len(letters) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.int32)


def _marks(counts: np.ndarray) -> np.ndarray:
    """64 bits a word, of which two words share all but as many as their letter counts differ by, or more."""
    bits = np.stack([counts > 0, counts > 1], axis=2).reshape(len(counts), 2 * DIMENSIONS)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes its row of ``b`` by one replaced letter or, if that is longer, one inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


class Box:
    """The words of one box of a tree, ready to be asked."""

    def __init__(self, words: list[bytes], numbers: list[int]) -> None:
        self.words, self.numbers = words, numbers
        self.letters = spell(words)
        counts = count_letters(self.letters)
        self.marks = _marks(counts)
        self.tree, _ = grow(counts, INNER_WORDS)
        self.inner = dict(self.tree.visit(counts, 0, 0))

    def near(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(row of ``words``, row of this box) one edit apart; the words are as long as those of the box or one letter shorter."""
        letters = spell(words)
        counts = count_letters(letters)
        marks = _marks(counts)
        for inner, asking in self.tree.visit(counts, 1, int(letters.shape[1] == self.letters.shape[1])):
            held = self.inner.get(inner, np.zeros(0, int))
            step = max(1, PAIRS // max(1, len(held)))
            for at in range(0, len(asking), step):
                some = asking[at : at + step]
                i, j = np.nonzero(np.bitwise_count(marks[some][:, None] ^ self.marks[held]) <= 2)
                i, j = some[i], held[j]
                right = one_edit_apart(letters[i], self.letters[j])
                yield from zip(i[right].tolist(), j[right].tolist())


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): words of at least ``min_letters`` letters that occur at least ``min_count`` times in all texts.

    Words are maximal runs of Latin letters up to U+00FF; only A to Z are
    lower-cased. Null and empty texts have none, repeated rows count each
    time.
    """
    word = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_letters)

    def rows(texts: list) -> Iterator[tuple]:
        found: Counter = Counter()
        for text in texts:
            # In Latin-1 a letter is one byte, and whatever lies beyond it becomes a question mark.
            found.update(word.findall((text or "").encode("latin-1", "replace").lower()))
        for each, n in found.items():
            yield each.decode("latin-1"), n

    return map_rows(docs, ["text"], "word string, n long", rows).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two words of the (word, n) table that are one edit apart, in both directions."""
    spark = words.sparkSession
    every = max(1, -(-words.count() // SAMPLED_WORDS))
    sample = defaultdict(list)
    for row in words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toLocalIterator():
        sample[len(row.word)].append(row.word.encode("latin-1"))
    box_rows = max(16, BOX_WORDS // every)
    trees = {length: grow(count_letters(spell(some)), box_rows)[0] for length, some in sample.items()}
    whole = Tree([])
    schema = "length int, box int, asks boolean, word binary, n long"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length = defaultdict(list)
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_length[len(word)].append((word.encode("latin-1"), n))
            for length, own in by_length.items():
                counts = count_letters(spell([word for word, _ in own]))
                own_words, own_n = pa.array([word for word, _ in own], pa.binary()), pa.array([n for _, n in own], pa.int64())
                for asked, more, fewer in ((length, 0, 0), (length, 1, 1), (length + 1, 1, 0)):
                    for box, found in trees.get(asked, whole).visit(counts, more, fewer):
                        size = len(found)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(size, asked, np.int32)),
                                pa.array(np.full(size, box, np.int32)),
                                pa.array(np.full(size, more > 0)),
                                own_words.take(pa.array(found)),
                                own_n.take(pa.array(found)),
                            ],
                            ["length", "box", "asks", "word", "n"],
                        )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, numbers, box = None, [], [], None
        for batch in batches:
            asking = defaultdict(list)

            def found() -> Iterator[tuple]:
                for own in asking.values():
                    for i, j in box.near([word for word, _ in own]):
                        yield own[i][0], box.words[j], box.numbers[j]
                        if len(own[i][0]) < len(box.words[j]):
                            yield box.words[j], own[i][0], own[i][1]
                asking.clear()

            pairs: list = []
            for length, number, asks, word, n in zip(*(column.to_pylist() for column in batch.columns)):
                if (length, number) != key:
                    pairs += found()
                    key, held, numbers, box = (length, number), [], [], None
                if not asks:
                    held.append(word)
                    numbers.append(n)
                elif held:
                    box = box or Box(held, numbers)
                    asking[len(word)].append((word, n))
            pairs += found()
            if pairs:
                a, b, n = zip(*pairs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w.decode("latin-1") for w in a]), pa.array([w.decode("latin-1") for w in b]), pa.array(n, pa.int64())],
                    ["word", "near", "near_n"],
                )

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = words.select("word", "n").mapInArrow(deal, schema).repartition(parts, "length", "box")
    return dealt.sortWithinPartitions("length", "box", "asks").mapInArrow(answer, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that ``word_counts`` finds.

    Words are near if one inserted, deleted or replaced letter turns one into
    the other. The form of a word is its most frequent near word (of equal
    ones the first in code-point order), if that is at least ``ratio`` times
    as frequent as the word itself, else null. The root is where following
    the forms ends: the word itself if it has none. Columns other than text
    are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    words = store_and_reload(word_counts(docs, min_letters, min_count), spark, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    found = store_and_reload(found, spark, "spelling-forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends, twice as far in each step."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = store_and_reload(longer, links.sparkSession, "spelling-roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links
