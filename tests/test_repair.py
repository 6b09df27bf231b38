"""Repair of shapes against a count of ring crossings at many places."""

from __future__ import annotations

import random

import pytest

from gridclimate.operators import repair

GEOM = "struct<srid: int, parts: array<array<array<struct<x: double, y: double>>>>>"


def inside(place, rings) -> bool:
    return sum(repair._inside(place, ring) for ring in rings) % 2 == 1


def repaired(spark, shapes: dict) -> dict:
    rows = [(key, (25833, parts)) for key, parts in shapes.items()]
    found = repair.valid_polygons(spark.createDataFrame(rows, f"id long, geom {GEOM}"), "id", "geom").collect()
    return {r.id: ([[[(v.x, v.y) for v in ring] for ring in part] for part in r.parts], r.area) for r in found}


def crossing_pairs(rings) -> int:
    edges = [(a, b) for ring in rings for a, b in zip(ring, ring[1:])]

    def side(a, b, p):
        cross = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
        return 0 if abs(cross) < 0.05 else (1 if cross > 0 else -1)

    return sum(
        side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0 for i, (a, b) in enumerate(edges) for c, d in edges[:i]
    )


SQUARE = [(0.0, 0.0), (100.0, 0.0), (100.0, 100.0), (0.0, 100.0)]
SHAPES = {
    "figure-eight": ([[[(0.0, 0.0), (100.0, 100.0), (100.0, 0.0), (0.0, 100.0)]]], 2, 0, 5000),
    "hole": ([[SQUARE, [(20.0, 20.0), (40.0, 20.0), (40.0, 40.0)]]], 1, 1, 9800),
    "hole touching the shell": ([[SQUARE, [(0.0, 0.0), (40.0, 20.0), (20.0, 40.0)]]], 1, 1, 9400),
    "hole through the shell": ([[SQUARE, [(20.0, -20.0), (40.0, -20.0), (40.0, 20.0), (20.0, 20.0)]]], 2, 0, 10000),
    "neighbours with a common edge": ([[SQUARE], [[(100.0, 0.0), (200.0, 0.0), (200.0, 100.0), (100.0, 100.0)]]], 1, 0, 20000),
    "island in a hole": ([[SQUARE, [(20.0, 20.0), (80.0, 20.0), (80.0, 80.0), (20.0, 80.0)]], [[(40.0, 40.0), (60.0, 40.0), (60.0, 60.0)]]], 2, 1, 6600),
    "closed with repeated corners": ([[[*SQUARE[:2], SQUARE[1], *SQUARE[2:], SQUARE[0]]]], 1, 0, 10000),
}


def test_known_shapes(spark):
    found = repaired(spark, {i: shape[0] for i, shape in enumerate(SHAPES.values())} | {99: [[[(0.0, 0.0), (5.0, 5.0), (0.0, 0.0)]]]})
    assert 99 not in found
    for i, (name, (_, parts, holes, area)) in enumerate(SHAPES.items()):
        geom, size = found[i]
        assert (len(geom), sum(len(part) - 1 for part in geom)) == (parts, holes), name
        assert size == pytest.approx(area, abs=0.01), name


def test_random_rings_keep_their_inside(spark):
    draw = random.Random(9)
    shapes = {}
    for key in range(40):
        rings = [[(float(draw.randrange(0, 600, 7)), float(draw.randrange(0, 600, 11))) for _ in range(draw.randrange(3, 12))] for _ in range(draw.randrange(1, 4))]
        shapes[key] = [[ring] for ring in rings]
    found = repaired(spark, shapes)
    for key, parts in shapes.items():
        rings = [ring for part in parts for ring in part]
        geom, area = found.get(key, ([], 0.0))
        new = [ring for part in geom for ring in part]
        places = [(draw.uniform(-5, 605), draw.uniform(-5, 605)) for _ in range(300)]
        assert [inside(p, rings) for p in places] == [inside(p, new) for p in places]
        assert crossing_pairs(new) == 0
        assert all(ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3 for ring in new)
