"""Connected components of an undirected graph with DataFrames.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest vertex in O(log^2 n) rounds. Each round is a few
aggregations and joins; the edge set is checkpointed to the shared
checkpoint folder after each round so lineage stays short and a lost
executor only recomputes one round. Vertex ids may be any orderable type,
for example ``struct(x, y)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    m = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    return moved.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(id, component): component = the smallest id of the vertex's component.

    ``vertices`` has column ``id``; ``edges`` has columns ``u`` and ``v``.
    """
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    sym = _symmetric(current)
    labels = sym.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("m")).select("id", F.least("id", "m").alias("component"))
    return vertices.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
