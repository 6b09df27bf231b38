"""Ranking of cells and the map layers as they are read back from their files."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridclimate.plans import cells, layers
from gridclimate.session import fresh_path
from gridclimate.sinks.files import geometry_json, write_geojson_features


def test_cells_rank_by_population_then_id(spark, sf001):
    regions = defaultdict(list)
    for r in cells.ranked_cells(spark, sf001).collect():
        regions[r.region_code].append(r)
    assert regions
    for rows in regions.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        known = [(-r.population, r.cell_id) for r in rows if r.population is not None]
        assert known == sorted(known)


def test_top_cells_are_polygons_in_longitude_and_latitude(spark, sf0001):
    top = cells.ranked_cells_stage(spark, sf0001).where("rank = 1")
    path = fresh_path(spark, "layer-test")
    web = top.withColumn("geom", layers.lonlat_geometry(F.col("geom"))).repartition(4)
    write_geojson_features(web, path, geometry_json("geom"), ["cell_id"], layers.WEB_SRID)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).collect()
    assert len(files) == 1
    layer = json.loads(bytes(files[0].content))
    assert layer["type"] == "FeatureCollection" and layer["crs"]["properties"]["name"] == "EPSG:4326"
    features = layer["features"]
    assert len(features) == top.count()
    for f in features:
        ring = f["geometry"]["coordinates"][0][0]
        assert f["geometry"]["type"] == "MultiPolygon" and len(ring) == 5 and ring[0] == ring[-1]
        # One kilometre is about 0.009 degrees of latitude.
        assert max(y for _, y in ring) - min(y for _, y in ring) == pytest.approx(0.009, abs=0.002)
