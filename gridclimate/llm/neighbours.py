"""Nearest neighbours by inner product with a forest of hash prefixes.

Vectors are dealt into blocks of bounded size. In a block, each tree gives
every vector a long string of hash bits and keeps the strings as a sorted
array. A query descends in every tree to the strings that share its longest
prefix, then ascends in all trees together, one bit at a time, until they hold
enough candidates. Candidates are ranked by their exact inner product, and the
best of all blocks are merged.

Inner products are searched as angles: each vector gets one more component
that lifts it to the length of the longest, and queries get a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridclimate.llm.common import table
from gridclimate.session import store_and_reload, work_dir

BITS = 32
QUERY_STEP = 20


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def plane_bits(vectors: np.ndarray, trees: int, seed: int = 1) -> np.ndarray:
    """Hash strings of all vectors, trees in rows: on which side of random planes they lie, first bit highest."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS))
    sides = (vectors @ planes > 0).reshape(len(vectors), trees, BITS)
    return (sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


class Forest:
    """The sorted hash arrays of one block."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int) -> None:
        lift = np.sqrt(np.maximum(longest**2 - np.square(vectors).sum(axis=1), 0))
        hashes = plane_bits(np.column_stack([vectors, lift]), trees)
        self.trees, self.size = trees, len(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def candidates(self, queries: np.ndarray, wanted: int, least: int) -> Iterator[np.ndarray]:
        """For each query the block's rows that share a prefix with it, from the longest prefix that gives enough.

        ``wanted`` counts a row once for each tree that finds it. Where that
        leaves fewer than ``least`` different rows, the whole block is taken.
        """
        hashes = plane_bits(np.column_stack([queries, np.zeros(len(queries))]), self.trees)
        first = np.zeros((self.trees, len(queries)), np.int64)
        last = np.full_like(first, self.size)
        open_ = np.ones(len(queries), bool)
        for length in range(BITS, 0, -1):
            step = 1 << (BITS - length)
            low = hashes[:, open_] & -step
            a = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, low)])
            b = np.array([np.searchsorted(s, x + step) for s, x in zip(self.sorted, low)])
            enough = (b - a).sum(axis=0) >= wanted
            reached = np.flatnonzero(open_)[enough]
            first[:, reached], last[:, reached] = a[:, enough], b[:, enough]
            open_[reached] = False
            if not open_.any():
                break
        for q in range(len(queries)):
            found = np.zeros(self.size, bool)
            for tree in range(self.trees):
                found[self.order[tree, first[tree, q] : last[tree, q]]] = True
            yield np.flatnonzero(found) if np.count_nonzero(found) >= least else np.arange(self.size)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 32, share: float = 1.25, block_rows: int = 4096
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product found for each query.

    Both tables hold vec_id and embedding. A query never finds its own id;
    equal scores go to the smaller id. Vectors that are null, zero or not
    finite take no part, and only vectors of equal length are compared. The
    trees together return candidates, repeats included, for ``share`` times
    the rows of a block, but at least ``k`` different ones; an empty table has
    no neighbours, and repeated rows are found once each. Vectors without any structure need about 1 for nine
    tenths of the true neighbours.
    """
    spark = vectors.sparkSession
    work_dir(spark)

    def clean(df: DataFrame) -> DataFrame:
        wide = F.col("embedding").cast("array<double>")
        return df.select("vec_id", wide.alias("v")).where(usable(F.col("v"))).withColumn("dims", F.size("v"))

    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows, longest = clean(vectors).agg(F.count("*"), F.max(norm)).first()
    asked = clean(queries).count()
    blocks, groups = -(-max(rows, 1) // block_rows), -(-max(asked, 1) // block_rows)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    data = clean(vectors).withColumn("block", dealt(blocks)).withColumn("part", every(groups))
    asking = clean(queries).withColumn("part", dealt(groups)).withColumn("block", every(blocks))

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asking):
            rows = rows.sort_values("vec_id")
            ids, x, q = rows.vec_id.to_numpy(), np.stack(rows.v.to_numpy()), np.stack(asking.v.to_numpy())
            forest = Forest(x, longest, trees)
            wanted = max(int(share * len(x)), 4 * k)
            for query_id, vector, near in zip(asking.vec_id, q, forest.candidates(q, wanted, k + 1)):
                near = near[ids[near] != query_id]
                scores = np.einsum("ij,j->i", x[near], vector)
                best = np.argsort(-scores, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["block", "part", "dims"]
    found = data.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = store_and_reload(found, spark, "neighbours").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.pmod("vec_id", F.lit(QUERY_STEP)) == 0))
