"""Connected components against breadth-first search; learned models on held-out years."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridclimate.operators.components import connected_components


def bfs_components(points, step=1000.0):
    pts = set(points)
    label = {}
    for p in sorted(pts):
        if p in label:
            continue
        comp, queue = [], deque([p])
        label[p] = p
        while queue:
            q = queue.popleft()
            comp.append(q)
            for n in ((q[0] + step, q[1]), (q[0] - step, q[1]), (q[0], q[1] + step), (q[0], q[1] - step)):
                if n in pts and n not in label:
                    label[n] = p
                    queue.append(n)
        root = min(comp)
        for q in comp:
            label[q] = root
    return label


def test_connected_components_equal_bfs(spark):
    rng = random.Random(3)
    pts = sorted({(rng.randint(0, 30) * 1000.0, rng.randint(0, 30) * 1000.0) for _ in range(400)})
    df = spark.createDataFrame(pts, "x double, y double")
    a, b = df.alias("a"), df.alias("b")
    east = a.join(b, (F.col("a.x") + 1000.0 == F.col("b.x")) & (F.col("a.y") == F.col("b.y")))
    north = a.join(b, (F.col("a.y") + 1000.0 == F.col("b.y")) & (F.col("a.x") == F.col("b.x")))
    def pair(j):
        return j.select(F.struct("a.x", "a.y").alias("u"), F.struct("b.x", "b.y").alias("v"))

    edges = pair(east).unionByName(pair(north))
    comp = connected_components(df.select(F.struct("x", "y").alias("id")), edges).collect()
    got = {(r.id.x, r.id.y): (r.component.x, r.component.y) for r in comp}
    assert got == bfs_components(pts)
