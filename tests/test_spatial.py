"""The bucketed spatial joins equal brute force in exact arithmetic."""

from __future__ import annotations

from brute import geoms_intersect, point_in_geom
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridclimate.operators.spatial import points_in_polygons, polygons_intersect
from gridclimate.plans import cells
from gridclimate.schemas import GEOM
from gridclimate.sources.tables import read_table


def geom(*parts, srid=25833):
    return {"srid": srid, "parts": [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts]}


def square(x0, y0, s):
    return [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]


def polys_df(spark, items):
    return spark.createDataFrame([(k, g) for k, g in items], f"k string, g {GEOM.simpleString()}")


def pip(spark, points, items, strip=2000.0, tile=10000.0):
    pts = spark.createDataFrame(points, "x double, y double")
    out = points_in_polygons(pts, polys_df(spark, items), ["k"], "g", strip, tile)
    return {(r.x, r.y, r.k) for r in out.collect()}


def brute_pip(points, items):
    return {(x, y, k) for x, y in points for k, g in items if point_in_geom((x, y), g)}


def test_hole_and_rim(spark):
    outer = square(0, 0, 10)
    hole = [(3, 3), (7, 3), (7, 7), (3, 7)]  # left open on purpose: rings are read as closed
    g = geom([outer, hole])
    points = [(5.0, 5.0), (3.0, 5.0), (1.0, 1.0), (10.0, 10.0), (11.0, 5.0), (5.0, 3.0), (0.0, 5.0)]
    got = pip(spark, points, [("a", g)], strip=1.0, tile=2.0)
    assert got == {(3.0, 5.0, "a"), (1.0, 1.0, "a"), (10.0, 10.0, "a"), (5.0, 3.0, "a"), (0.0, 5.0, "a")}


def test_shared_border_point_pairs_with_both(spark):
    a, b = geom([square(0, 0, 2)]), geom([square(2, 0, 2)])
    got = pip(spark, [(2.0, 1.0), (1.0, 1.0)], [("a", a), ("b", b)], strip=1.0, tile=1.0)
    assert got == {(2.0, 1.0, "a"), (2.0, 1.0, "b"), (1.0, 1.0, "a")}


def test_plus_sign_crossing(spark):
    bar1 = geom([[(0, 4), (10, 4), (10, 6), (0, 6)]])
    bar2 = geom([[(4, 0), (6, 0), (6, 10), (4, 10)]])
    left = polys_df(spark, [("h", bar1)]).withColumnRenamed("k", "lk").withColumnRenamed("g", "lg")
    right = polys_df(spark, [("v", bar2)]).withColumnRenamed("k", "rk").withColumnRenamed("g", "rg")
    out = polygons_intersect(left, ["lk"], "lg", right, ["rk"], "rg", edge_tile=3.0).collect()
    assert [(r.lk, r.rk) for r in out] == [("h", "v")]


coord = st.integers(min_value=0, max_value=40).map(lambda v: v * 250.0)


@st.composite
def polygon(draw):
    kind = draw(st.sampled_from(["box", "diamond", "star"]))
    cx, cy = draw(coord), draw(coord)
    r = draw(st.integers(min_value=1, max_value=12)) * 250.0
    if kind == "box":
        shell = square(cx - r, cy - r, 2 * r)
    elif kind == "diamond":
        shell = [(cx + r, cy), (cx, cy + r), (cx - r, cy), (cx, cy - r), (cx + r, cy)]
    else:
        radii = draw(st.lists(st.integers(min_value=1, max_value=8), min_size=5, max_size=9))
        import math

        n = len(radii)
        shell = [
            (round(cx + q * 250.0 * math.cos(2 * math.pi * i / n), 3), round(cy + q * 250.0 * math.sin(2 * math.pi * i / n), 3))
            for i, q in enumerate(radii)
        ]
        shell.append(shell[0])
    rings = [shell]
    if kind == "box" and r >= 1000 and draw(st.booleans()):
        h = r / 2
        rings.append(square(cx - h, cy - h, 2 * h))
    return geom(rings)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(polygon(), min_size=1, max_size=4), st.lists(st.tuples(coord, coord), min_size=1, max_size=40))
def test_points_in_polygons_equals_brute_force(spark, polys, points):
    items = [(f"p{i}", g) for i, g in enumerate(polys)]
    pts = sorted(set(points))
    assert pip(spark, pts, items, strip=600.0, tile=1700.0) == brute_pip(pts, items)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(polygon(), min_size=1, max_size=3), st.lists(polygon(), min_size=1, max_size=3))
def test_polygons_intersect_equals_brute_force(spark, left, right):
    litems = [(f"l{i}", g) for i, g in enumerate(left)]
    ritems = [(f"r{i}", g) for i, g in enumerate(right)]
    l = polys_df(spark, litems).withColumnRenamed("k", "lk").withColumnRenamed("g", "lg")
    r = polys_df(spark, ritems).withColumnRenamed("k", "rk").withColumnRenamed("g", "rg")
    got = {(x.lk, x.rk) for x in polygons_intersect(l, ["lk"], "lg", r, ["rk"], "rg", edge_tile=700.0).collect()}
    exp = {(a, b) for a, ga in litems for b, gb in ritems if geoms_intersect(ga, gb)}
    assert got == exp


def test_cell_region_overlaps_equal_brute_force(spark, sf01):
    got = {(r.cell_id, r.region_code, r.region_count) for r in cells.cell_region_overlaps(spark, sf01).collect()}
    munis = {r.kommunenummer: r.omrade.asDict(True) for r in read_table(spark, sf01, "municipalities").collect() if r.omrade}
    exp_pairs = {}
    for c in read_table(spark, sf01, "population_grid").collect():
        if c.pop_tot is None:
            continue
        hits = [k for k, g in munis.items() if geoms_intersect(c.msgeometry.asDict(True), g)]
        for k in hits:
            exp_pairs[(c.ssbid_1000m, "%04d" % k)] = len(hits)
    assert got == {(a, b, n) for (a, b), n in exp_pairs.items()}


def test_cell_point_lookup_keeps_empty_cells(spark, odd):
    rows = cells.cell_point_lookup(spark, odd).collect()
    ranked = {r.cell_id: r.geom.asDict(True) for r in cells.ranked_cells_stage(spark, odd).collect()}
    pts = {(r.x, r.y) for r in cells.grid_points(spark, odd).collect()}
    exp = set()
    for cid, g in ranked.items():
        hit = [p for p in pts if point_in_geom(p, g)]
        exp |= {(cid, x, y) for x, y in hit} if hit else {(cid, None, None)}
    assert {(r.cell_id, r.x, r.y) for r in rows} == exp


def test_spatial_joins_have_no_nested_loops(spark, sf0001):
    plan = cells.cell_region_overlaps(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
