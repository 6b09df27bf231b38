"""Audits against DuckDB and direct counts; layers against closed forms."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from gridclimate.plans import cells, layers
from gridclimate.schemas import GEOM
from gridclimate.sources.grids import span_counts


def test_only_spans_with_repeats_are_suspect(spark):
    """Made-up rows: one file repeats a day in its second span, the other holds the same days once."""
    days = [("a", 0), ("a", 1), ("a", 64), ("a", 64), ("b", 0), ("b", 64)]
    rows = spark.createDataFrame(days, "file_name string, day int").selectExpr(
        "file_name", "CAST(date_from_unix_date(day) AS timestamp_ntz) AS time", "1.0D AS x", "2.0D AS y"
    )
    found = {(r.file_name, r.span): (r.rows, r.repeated) for r in span_counts(rows, ["file_name"]).collect()}
    assert found == {("a", 0): (2, False), ("a", 1): (2, True), ("b", 0): (1, False), ("b", 1): (1, False)}


def test_central_points_offsets(spark, sf01):
    pts = layers.central_points(spark, sf01).collect()
    by = {}
    for p in pts:
        by.setdefault(p.region_code, {})[p.point_type] = p
    top = {r.region_code for r in cells.ranked_cells(spark, sf01).where("rank = 1").collect()}
    assert set(by) == top
    for code, rows in by.items():
        assert len(rows) == 13
        c = rows["centroid"]
        assert c.distance is None and c.population is not None
        t = rows["5km:top"]
        assert abs(t.x - c.x) < 1e-6 and abs(t.y - (c.y + 5000)) < 1e-6 and t.bearing == 90 and t.cell_id is None
        lft = rows["20km:left"]
        assert abs(lft.x - (c.x - 20000)) < 1e-6 and abs(lft.y - c.y) < 1e-6


def test_clean_boundaries_repairs(spark, tmp_path):
    # Made-up boundaries: an unclosed ring with a repeated vertex, and a part whose shell collapses.
    g1 = {"srid": 25833, "parts": [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}]]]}
    g2 = {"srid": 25833, "parts": [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]]]}
    folder = tmp_path / "landed"
    spark.createDataFrame([(1, ["A"], ["nor"], g1), (2, ["B"], ["nor"], g2), (3, ["C"], ["nor"], None)],
                          f"kommunenummer bigint, navn array<string>, sprak array<string>, omrade {GEOM.simpleString()}").write.parquet(
        str(folder / "municipalities.parquet"))
    out = {r.kommunenummer: r for r in layers.clean_boundaries(spark, str(folder)).collect()}
    assert set(out) == {1}
    ring = out[1].geom.parts[0][0]
    assert [(v.x, v.y) for v in ring] == [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)] and out[1].repaired


def test_wgs84_layers_in_range(spark, sf01):
    for r in layers.top10_centroids_wgs84(spark, sf01).collect():
        assert 0.0 < r.lon < 40.0 and 50.0 < r.lat < 80.0 and not math.isnan(r.lon)
