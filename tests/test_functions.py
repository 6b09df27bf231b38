"""Hand-computed cases for the scalar column functions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gridclimate.functions.crs import lonlat_to_utm, utm_to_lonlat
from gridclimate.functions.numeric import diff_and_ratio, nan_to_null, ratio, round_half_even
from gridclimate.functions.text import pad_code, preferred_name, slugify, year_after_underscore, year_from_name


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_round_half_even_matches_array_rounding(spark):
    vals = [0.03125, 0.00005, 0.00015, -0.00005, 2.5e-5, 1.23456789, -0.0]
    got = one(spark, round_half_even("v"), "v double", [(v,) for v in vals])
    expected = [round(v * 1e4) / 1e4 + 0.0 for v in vals]
    assert got == expected
    assert got[0] == 0.0312
    assert math.copysign(1.0, got[-1]) == 1.0


def test_ratio_rules(spark):
    rows = [(2.0, 3.0), (0.0, 3.0), (0.0, 0.0), (None, 3.0), (0.0, -2.0)]
    got = one(spark, ratio(F.col("l"), F.col("b")), "b double, l double", rows)
    assert got == [1.5, float("inf"), None, None, float("-inf")]


def test_diff_and_ratio_rounded(spark):
    d, r = diff_and_ratio(F.col("b"), F.col("l"))
    out = spark.createDataFrame([(3.0, 4.0)], "b double, l double").select(d, r).collect()[0]
    assert out[0] == 1.0 and out[1] == 1.3333


def test_nan_is_missing(spark):
    got = one(spark, nan_to_null("v"), "v double", [(float("nan"),), (None,), (1.0,)])
    assert got == [None, None, 1.0]


def test_pad_code(spark):
    assert one(spark, pad_code("n"), "n bigint", [(301,), (5001,), (1,)]) == ["0301", "5001", "0001"]


def test_preferred_name(spark):
    rows = [(["A", "B"], ["sme", "nor"]), (["A"], ["sme"]), (["A", "B", "C"], ["sme", "fkv", "nor"]), ([None, "B"], ["nor", "sme"])]
    got = one(spark, preferred_name("n", "l"), "n array<string>, l array<string>", rows)
    assert got == ["B", "A", "A", None]


def test_slugify_unicode(spark):
    got = one(spark, slugify("s"), "s string", [("Region Østlandet",), ("Møre og Romsdal",), ("a  b--c ",)])
    assert got == ["region-østlandet", "møre-og-romsdal", "a-b-c-"]


def test_year_from_name(spark):
    names = [("wxgrid_1983.nc",), ("wxgrid_1983_fixed.nc",), ("sd_2010.nc",), ("notes.txt",)]
    assert one(spark, year_from_name("f"), "f string", names) == [1983, None, 2010, None]
    assert one(spark, year_after_underscore("f"), "f string", names) == [1983, 1983, 2010, None]


def test_utm_control_point(spark):
    lon, lat = utm_to_lonlat(F.col("x"), F.col("y"))
    out = spark.createDataFrame([(500000.0, 0.0)], "x double, y double").select(lon, lat).collect()[0]
    assert abs(out[0] - 15.0) < 1e-12 and abs(out[1]) < 1e-12


def test_utm_round_trip(spark):
    pts = [(x, y) for x in (-50000.0, 150500.0, 500000.0, 800000.0, 1100000.0) for y in (6450000.0, 7000000.0, 7900000.0)]
    lon, lat = utm_to_lonlat(F.col("x"), F.col("y"))
    df = spark.createDataFrame(pts, "x double, y double").select("x", "y", lon.alias("lon"), lat.alias("lat"))
    e, n = lonlat_to_utm(F.col("lon"), F.col("lat"))
    for r in df.select("x", "y", e.alias("e"), n.alias("n")).collect():
        assert abs(r.e - r.x) < 1e-4 and abs(r.n - r.y) < 1e-4
