"""Spatial joins expressed as bucketed equi-joins.

Catalyst plans a range or geometric join as a nested loop. These operators
cut space into strips and tiles so every join is an equi-join on a bucket
key, followed by an exact test:

* ``points_in_polygons``: scanline intervals. Edges are matched to the
  distinct y values of the points; the crossings of each part on each line,
  sorted, pair up into "inside" intervals (even-odd rule, so holes fall
  out). Vertices and horizontal edges lying on a line add boundary
  intervals, so points on the boundary count ("intersects"). Points then
  meet intervals on (y, x-tile).
* ``polygons_intersect``: edges of both sides walk the tiles they pass
  through and meet on the tile key (touching counts); one vertex of every
  part is also tested against the other side for containment without
  boundary contact.

Nothing is collected to the driver and no whole polygon is copied to a
candidate; a large polygon is just many edge rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridclimate.functions.geometry import clean_ring, explode_edges, explode_rings

STRIP_M = 2000.0
TILE_M = 10000.0
EDGE_TILE_M = 1000.0


def _floor_div(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size))


def scanline_intervals(edges: DataFrame, ys: DataFrame, keys: list[str], strip: float = STRIP_M) -> DataFrame:
    """Closed x-intervals (keys..., y, xa, xb) covering each polygon on each line y."""
    ylo, yhi = F.least("y1", "y2"), F.greatest("y1", "y2")
    e = edges.select(
        *keys,
        "part",
        "x1",
        "y1",
        "x2",
        "y2",
        F.explode(F.sequence(_floor_div(ylo, strip), _floor_div(yhi, strip))).alias("strip"),
    )
    lines = ys.select("y", _floor_div(F.col("y"), strip).alias("line_strip"))
    cand = e.join(
        lines,
        (e["strip"] == lines["line_strip"]) & (F.least(e["y1"], e["y2"]) <= lines["y"]) & (lines["y"] <= F.greatest(e["y1"], e["y2"])),
    )

    y = F.col("y")
    crosses = (F.col("y1") > y) != (F.col("y2") > y)
    xc = F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    crossings = cand.where(crosses).select(*keys, "part", "y", xc.alias("xc"))
    w = Window.partitionBy(*keys, "part", "y").orderBy("xc")
    inside = crossings.select(
        *keys, "y", F.col("xc").alias("xa"), F.lead("xc").over(w).alias("xb"), F.row_number().over(w).alias("rn")
    ).where((F.col("rn") % 2 == 1) & F.col("xb").isNotNull()).drop("rn")
    # Boundary pieces on a line: horizontal edges lying on it, and vertices on it.
    on_line = cand.where(F.col("y1") == y).select(
        *keys,
        "y",
        F.when(F.col("y2") == y, F.least("x1", "x2")).otherwise(F.col("x1")).alias("xa"),
        F.when(F.col("y2") == y, F.greatest("x1", "x2")).otherwise(F.col("x1")).alias("xb"),
    )
    return inside.unionByName(on_line)


def points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    keys: list[str],
    geom_col: str,
    strip: float = STRIP_M,
    tile: float = TILE_M,
) -> DataFrame:
    """Pairs of point rows and polygon keys where the point is inside or on the polygon.

    ``points`` needs columns x and y; all its columns are kept. Holes are
    outside, their rims count, rings are read as closed, and a point in any
    part matches. Each (point row, key) appears once.
    """
    edges = explode_edges(polygons, geom_col, keys)
    ys = points.select("y").distinct()
    intervals = scanline_intervals(edges, ys, keys, strip)
    tiled = intervals.withColumn(
        "tile", F.explode(F.sequence(_floor_div(F.col("xa"), tile), _floor_div(F.col("xb"), tile)))
    )
    pts = points.withColumn("tile", _floor_div(F.col("x"), tile))
    hits = pts.join(tiled.withColumnRenamed("y", "_iy"), (pts["y"] == F.col("_iy")) & (pts["tile"] == tiled["tile"])).where(
        (F.col("xa") <= F.col("x")) & (F.col("x") <= F.col("xb"))
    )
    cols = [c for c in points.columns] + [k for k in keys if k not in points.columns]
    return hits.select(*[pts[c] if c in points.columns else F.col(c) for c in cols]).distinct()


def segment_tiles(size: float) -> Column:
    """Tiles (tx, ty) a segment x1,y1 -> x2,y2 passes through, boundaries included."""
    xlo, xhi = F.least("x1", "x2"), F.greatest("x1", "x2")
    ylo, yhi = F.least("y1", "y2"), F.greatest("y1", "y2")
    eps = F.lit(1e-6)
    t = F.lit(size)

    def rows_of(c: Column) -> Column:
        xa = F.greatest(xlo, c * t)
        xb = F.least(xhi, (c + 1) * t)
        slope = (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1"))
        ya = F.when(F.col("x1") == F.col("x2"), ylo).otherwise(F.col("y1") + (xa - F.col("x1")) * slope)
        yb = F.when(F.col("x1") == F.col("x2"), yhi).otherwise(F.col("y1") + (xb - F.col("x1")) * slope)
        lo = F.floor((F.least(ya, yb) - eps) / t)
        hi = F.floor((F.greatest(ya, yb) + eps) / t)
        return F.transform(F.sequence(lo, hi), lambda r: F.struct(c.alias("tx"), r.alias("ty")))

    cols = F.sequence(F.floor((xlo - eps) / t), F.floor((xhi + eps) / t))
    return F.flatten(F.transform(cols, rows_of))


def _orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_touch(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y) -> Column:
    """Closed segments share at least one point."""
    d1 = _orient(p1x, p1y, p2x, p2y, q1x, q1y)
    d2 = _orient(p1x, p1y, p2x, p2y, q2x, q2y)
    d3 = _orient(q1x, q1y, q2x, q2y, p1x, p1y)
    d4 = _orient(q1x, q1y, q2x, q2y, p2x, p2y)
    collinear = (d1 == 0) & (d2 == 0) & (d3 == 0) & (d4 == 0)
    overlap = (
        (F.greatest(F.least(p1x, p2x), F.least(q1x, q2x)) <= F.least(F.greatest(p1x, p2x), F.greatest(q1x, q2x)))
        & (F.greatest(F.least(p1y, p2y), F.least(q1y, q2y)) <= F.least(F.greatest(p1y, p2y), F.greatest(q1y, q2y)))
    )
    return F.when(collinear, overlap).otherwise((d1 * d2 <= 0) & (d3 * d4 <= 0))


def _probe_vertices(polys: DataFrame, geom_col: str, keys: list[str]) -> DataFrame:
    """First vertex of every part's cleaned shell, as a point row with the keys."""
    rings = explode_rings(polys, geom_col, keys).where(F.col("ring") == 0)
    v = rings.select(*keys, F.get(clean_ring(F.col("verts")), 0).alias("v")).where(F.col("v").isNotNull())
    return v.select(*keys, F.col("v.x").alias("x"), F.col("v.y").alias("y"))


def polygons_intersect(
    left: DataFrame,
    left_keys: list[str],
    left_geom: str,
    right: DataFrame,
    right_keys: list[str],
    right_geom: str,
    edge_tile: float = EDGE_TILE_M,
) -> DataFrame:
    """Distinct (left_keys..., right_keys...) of polygons sharing at least one point.

    Key names of the two sides must differ. Touching counts and holes are
    outside.
    """
    le = explode_edges(left, left_geom, left_keys)
    re_ = explode_edges(right, right_geom, right_keys)

    def tiled(edges: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        t = F.explode(segment_tiles(edge_tile)).alias("t")
        cols = [F.col(c).alias(prefix + c) for c in ("x1", "y1", "x2", "y2")]
        return edges.select(*keys, *cols, t).select(*keys, *[prefix + c for c in ("x1", "y1", "x2", "y2")], "t.tx", "t.ty")

    lt, rt = tiled(le, left_keys, "l"), tiled(re_, right_keys, "r")
    pairs = lt.join(rt, ["tx", "ty"]).where(
        segments_touch(
            F.col("lx1"), F.col("ly1"), F.col("lx2"), F.col("ly2"),
            F.col("rx1"), F.col("ry1"), F.col("rx2"), F.col("ry2"),
        )
    )
    by_edges = pairs.select(*left_keys, *right_keys)
    left_in_right = points_in_polygons(_probe_vertices(left, left_geom, left_keys), right, right_keys, right_geom).select(
        *left_keys, *right_keys
    )
    right_in_left = points_in_polygons(_probe_vertices(right, right_geom, right_keys), left, left_keys, left_geom).select(
        *left_keys, *right_keys
    )
    return by_edges.unionByName(left_in_right).unionByName(right_in_left).distinct()
