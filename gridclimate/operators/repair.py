"""Valid polygons from any rings, self-crossing ones included.

A place is inside when a line from it to far outside crosses the rings an odd
number of times. The edges of all shapes are cut where they meet, which is a
join on small tiles. Pieces that lie on each other an even number of times have
the same on both sides and vanish. What is left separates inside from outside,
and is traced into rings shape by shape.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridclimate.functions.geometry import explode_edges
from gridclimate.operators.spatial import segment_tiles

# Coordinates are kept to a tenth of a millimetre.
DECIMALS = 4
TOLERANCE = 1e-4
TILE_M = 250.0

Point = tuple[float, float]


def _point(x: Column | str, y: Column | str) -> Column:
    return F.struct(F.round(x, DECIMALS).alias("x"), F.round(y, DECIMALS).alias("y"))


def _odd_edges(edges: DataFrame, key: str) -> DataFrame:
    """(key, a, b): each edge that lies there an odd number of times, whatever its direction, once."""
    ends = edges.select(key, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b")
    return ends.groupBy(key, "a", "b").count().where("count % 2 = 1").drop("count")


def _cross(a: Column, b: Column, p: Column) -> Column:
    return (b["x"] - a["x"]) * (p["y"] - a["y"]) - (b["y"] - a["y"]) * (p["x"] - a["x"])


def _within(p: Column, a: Column, b: Column) -> Column:
    """Whether a point lies on an edge, but at neither end of it."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    along = (p["x"] - a["x"]) * dx + (p["y"] - a["y"]) * dy
    length = F.hypot(dx, dy)
    return (F.abs(_cross(a, b, p)) <= TOLERANCE * length) & (along > 0) & (along < length * length) & (p != a) & (p != b)


def _meeting_points(edges: DataFrame, key: str) -> DataFrame:
    """(key, a, b, p): points at which an edge must be cut because another edge of its shape meets it there."""
    ends = edges.select("*", *[F.col(f"{end}.{axis}").alias(f"{axis}{i}") for i, end in ((1, "a"), (2, "b")) for axis in "xy"])
    tiled = ends.select(key, "a", "b", F.explode(segment_tiles(TILE_M)).alias("tile"))
    other = tiled.select(key, "tile", F.col("a").alias("c"), F.col("b").alias("d"))
    pairs = tiled.join(other, [key, "tile"]).where(F.struct("a", "b") < F.struct("c", "d")).select(key, "a", "b", "c", "d").distinct()
    a, b, c, d = map(F.col, "abcd")
    ends_on = [(a, b, c), (a, b, d), (c, d, a), (c, d, b)]
    touching = [F.when(_within(p, u, v), F.struct(u.alias("a"), v.alias("b"), p.alias("p"))) for u, v, p in ends_on]
    from_c, from_d = _cross(a, b, c), _cross(a, b, d)
    crossing = (from_c * from_d < 0) & (_cross(c, d, a) * _cross(c, d, b) < 0)
    share = from_c / (from_c - from_d)
    p = _point(c["x"] + share * (d["x"] - c["x"]), c["y"] + share * (d["y"] - c["y"]))
    touches = F.array_compact(F.array(*touching))
    both = F.array(*[F.struct(u.alias("a"), v.alias("b"), p.alias("p")) for u, v in ((a, b), (c, d))])
    cuts = F.when(F.size(touches) > 0, touches).when(crossing, both)
    return pairs.select(key, F.inline(cuts)).distinct()


def boundary_edges(shapes: DataFrame, key: str, geom_col: str) -> DataFrame:
    """(key, a, b): edges, meeting at their ends only, that separate the inside of each shape from the outside."""
    edges = explode_edges(shapes, geom_col, [key]).select(key, _point("x1", "y1").alias("a"), _point("x2", "y2").alias("b"))
    edges = _odd_edges(edges, key)
    cuts = _meeting_points(edges, key).groupBy(key, "a", "b").agg(F.collect_set("p").alias("cuts"))
    a, b = F.col("a"), F.col("b")

    def along(p: Column) -> Column:
        return (p["x"] - a["x"]) * (b["x"] - a["x"]) + (p["y"] - a["y"]) * (b["y"] - a["y"])

    ordered = F.array_sort(F.transform("cuts", lambda p: F.struct(along(p).alias("at"), p.alias("p"))))
    corners = F.concat(F.array(a), F.coalesce(F.transform(ordered, lambda c: c["p"]), F.array()), F.array(b))
    cut = edges.join(cuts, [key, "a", "b"], "left").select(key, corners.alias("corners"))
    steps = F.size("corners") - 1
    pieces = F.zip_with(
        F.slice("corners", 1, steps), F.slice("corners", 2, steps), lambda u, v: F.struct(u.alias("a"), v.alias("b"))
    )
    return _odd_edges(cut.select(key, F.inline(pieces)), key)


def trace(edges: list[tuple[Point, Point]]) -> list[list[list[Point]]]:
    """Parts, each a shell followed by its holes, whose inside the edges of one shape separate from the outside."""
    ends = np.array(edges, float).reshape(-1, 4)
    x1, y1, x2, y2 = ends.T

    def crossings(x: float, y: float) -> int:
        """How many edges a line from the point to the right crosses."""
        spans = (y1 > y) != (y2 > y)
        return int((x1[spans] + (y - y1[spans]) * (x2[spans] - x1[spans]) / (y2[spans] - y1[spans]) > x).sum())

    around = defaultdict(list)
    for a, b in edges:
        for u, v in ((a, b), (b, a)):
            around[u].append((math.atan2(v[1] - u[1], v[0] - u[0]), v))
    onward = {}
    for v, found in around.items():
        found.sort()
        for i, (_, u) in enumerate(found):
            # With the inside on the left, the next edge is the first one clockwise from where the walk came.
            onward[u, v] = (v, found[i - 1][1])

    rings, left = [], dict.fromkeys(onward)
    while left:
        at = next(iter(left))
        walk = []
        while at in left:
            del left[at]
            walk.append(at)
            at = onward[at]
        (ax, ay), (bx, by) = max(walk, key=lambda e: abs(e[1][1] - e[0][1]))
        x, y = (ax + bx) / 2, (ay + by) / 2
        # The edge itself may or may not count as right of its own middle, so it is left out.
        own = (np.minimum(y1, y2) == min(ay, by)) & (np.maximum(y1, y2) == max(ay, by)) & (np.minimum(x1, x2) == min(ax, bx)) & (np.maximum(x1, x2) == max(ax, bx))
        beyond = crossings(x, y) - int((own & (x1 + (y - y1) * (x2 - x1) / np.where(y2 == y1, 1, y2 - y1) > x)).sum())
        if (beyond % 2 == 0) == (by > ay):
            rings += _simple([u for u, _ in walk])
    shells = sorted((r for r in rings if _area(r) > 0), key=_area)
    parts = [[shell] for shell in shells]
    for hole in (r for r in rings if _area(r) < 0):
        (ax, ay), (bx, by) = hole[0], hole[1]
        place = (ax + bx) / 2, (ay + by) / 2
        next(part for part in parts if _area(part[0]) > -_area(hole) and _inside(place, part[0])).append(hole)
    return [[[*ring, ring[0]] for ring in part] for part in parts]


def _simple(walk: list[Point]) -> Iterator[list[Point]]:
    """The walk cut into rings that visit no corner twice."""
    path, place = [], {}
    for corner in walk:
        if corner in place:
            at = place[corner]
            yield path[at:]
            for own in path[at:]:
                del place[own]
            del path[at:]
        place[corner] = len(path)
        path.append(corner)
    yield path


def _area(ring: list[Point]) -> float:
    """Twice the area of a ring, positive if it runs anticlockwise."""
    ox, oy = ring[0]
    return math.fsum((x1 - ox) * (y2 - oy) - (x2 - ox) * (y1 - oy) for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]))


def _inside(place: Point, ring: list[Point]) -> bool:
    x, y = place
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]):
        if (y1 > y) != (y2 > y) and x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x:
            inside = not inside
    return inside


def valid_polygons(shapes: DataFrame, key: str, geom_col: str) -> DataFrame:
    """(key, parts, area) of every shape that encloses any area, as valid multipolygons.

    ``key`` is a whole number and names one shape. The edges of one shape are
    traced together, as they stood together in its row.
    """

    def run(found: pa.Table) -> pa.Table:
        edges = [tuple((p["x"], p["y"]) for p in pair) for pair in zip(found["a"].to_pylist(), found["b"].to_pylist())]
        parts = trace(edges)
        area = math.fsum(_area(ring[:-1]) for part in parts for ring in part) / 2
        as_points = [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts]
        kind = pa.list_(pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))))
        return pa.table({key: found[key][:1], "parts": pa.array([as_points], kind), "area": [area]})

    schema = f"{key} long, parts array<array<array<struct<x: double, y: double>>>>, area double"
    return boundary_edges(shapes, key, geom_col).groupBy(key).applyInArrow(run, schema).where("area > 0")
