"""Yearly metrics: hand-computed cases and the DuckDB statement of the grid jobs."""

from __future__ import annotations

import datetime as dt

from helpers import approx_equal_rows, duck, rows_of
from pyspark.sql import functions as F

from gridclimate.operators import metrics
from gridclimate.plans import grids
from gridclimate.schemas import GRID_SNOW, GRID_WEATHER
from gridclimate.sources.grids import clean_steps, split_repeated, tag_rows

NAN = float("nan")


def snow_df(spark, rows):
    return spark.createDataFrame(rows, GRID_SNOW)


def weather_df(spark, rows):
    return spark.createDataFrame(rows, GRID_WEATHER)


def d(y, m, day, h=0):
    return dt.datetime(y, m, day, h)


def test_strict_thresholds(spark):
    depths = [5.0, 6.0, 25.0, 26.0, None]
    rows = [("sd_2001.nc", d(2001, 1, i + 1), 1.0, 2.0, v) for i, v in enumerate(depths)]
    out = {r["type"]: r["value"] for r in metrics.snow_yearly(tag_rows(snow_df(spark, rows), "x", "y", ["snow_depth"])).collect()}
    assert out == {"snow_days": 3.0, "ski_days": 1.0, "snow_depth": 15.5}


def test_year_boundary_and_six_oclock(spark):
    rows = [("sd_2010.nc", d(2010, 12, 31, 6), 1.0, 2.0, 30.0), ("sd_2011.nc", d(2011, 1, 1, 6), 1.0, 2.0, 10.0)]
    out = metrics.snow_yearly(tag_rows(snow_df(spark, rows), "x", "y", ["snow_depth"]))
    assert sorted({r["year"] for r in out.collect()}) == [2010, 2011]


def test_all_missing_point_year(spark):
    rows = [("wxgrid_1990.nc", d(1990, 1, i + 1), 1.0, 2.0, v, v) for i, v in enumerate([NAN, None, NAN])]
    out = {r["type"]: r["value"] for r in metrics.weather_yearly(tag_rows(weather_df(spark, rows), "X", "Y", ["tg", "rr"])).collect()}
    assert out == {"precipitation": 0.0}
    srows = [("sd_1990.nc", d(1990, 1, i + 1), 1.0, 2.0, v) for i, v in enumerate([NAN, None])]
    sout = {r["type"]: r["value"] for r in metrics.snow_yearly(tag_rows(snow_df(spark, srows), "x", "y", ["snow_depth"])).collect()}
    assert sout == {"ski_days": 0.0, "snow_days": 0.0}


def test_copies_count_once_and_owner_wins(spark):
    rows = [
        # Exact repeats of a provisional delivery.
        ("wxgrid_2026.nc", d(2026, 1, 2), 1.0, 2.0, 1.0, 2.0),
        ("wxgrid_2026.nc", d(2026, 1, 2), 1.0, 2.0, 1.0, 2.0),
        # The first step of 2026 inside the previous file, with a different value.
        ("wxgrid_2025.nc", d(2026, 1, 1), 1.0, 2.0, 100.0, 100.0),
        ("wxgrid_2026.nc", d(2026, 1, 1), 1.0, 2.0, 3.0, 4.0),
        # A re-issued copy is skipped.
        ("wxgrid_2026_fixed.nc", d(2026, 1, 3), 1.0, 2.0, 50.0, 50.0),
        # A step only the previous file holds is still used.
        ("wxgrid_2025.nc", d(2026, 1, 4), 1.0, 2.0, 5.0, 6.0),
    ]
    out = {r["type"]: r["value"] for r in metrics.weather_yearly(tag_rows(weather_df(spark, rows), "X", "Y", ["tg", "rr"])).collect()}
    assert out == {"temperature": 3.0, "precipitation": 12.0}


def test_yearly_metrics_equal_sql(spark, sf001):
    con = duck(sf001)
    got = rows_of(grids.yearly_metrics(spark, sf001))
    ref = con.execute(grids.YEARLY_METRICS_SQL).fetchall()
    assert approx_equal_rows(got, ref)


def test_ski_days_equal_sql_and_metrics(spark, odd):
    con = duck(odd)
    got = rows_of(grids.ski_days(spark, odd))
    ref = con.execute(grids.SKI_DAYS_SQL).fetchall()
    assert approx_equal_rows(got, ref)
    ym = grids.yearly_metrics_frame(spark, odd).where("type = 'ski_days'").select("year", "x", "y", "value")
    assert sorted((a, b, c, float(v)) for a, b, c, v in got) == sorted(rows_of(ym))


def test_clean_grids_equal_sql(spark, odd):
    con = duck(odd)
    assert approx_equal_rows(rows_of(grids.clean_weather_grid(spark, odd)), con.execute(grids.CLEAN_WEATHER_GRID_SQL).fetchall())
    assert approx_equal_rows(rows_of(grids.clean_snow_grid(spark, odd)), con.execute(grids.CLEAN_SNOW_GRID_SQL).fetchall())


def test_ski_days_never_exceed_snow_days(spark, sf0001):
    ym = grids.yearly_metrics_frame(spark, sf0001)
    wide = ym.groupBy("year", "x", "y").pivot("type", ["ski_days", "snow_days"]).sum("value")
    assert wide.where("ski_days > snow_days").count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    base = sorted(rows_of(grids.yearly_metrics_frame(spark, sf0001)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(rows_of(grids.yearly_metrics_frame(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert approx_equal_rows(base, other)


def test_one_shuffle_per_dataset(spark, sf0001):
    plan = grids.yearly_metrics_frame(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # Per dataset: daily rows of the spans that hold copies, then the sums per point and year.
    assert plan.count("Exchange") == 4
    assert plan.count("Exchange hashpartitioning(x") == 2


def test_only_spans_with_copies_are_shuffled(spark):
    days = "timestamp_ntz'2001-01-01' + make_interval(0, 0, 0, cast(id as int)) AS time"
    once = spark.range(300).selectExpr(days, "1.0D AS x", "2.0D AS y", "cast(id as double) AS tg", "0 AS pref")
    assert "Exchange" not in clean_steps(once, ["tg"])._jdf.queryExecution().executedPlan().toString()
    # The other file's copy of one day, and a second step on another day.
    copy = once.where("tg = 3").withColumn("pref", F.lit(1)).withColumn("tg", F.lit(None).cast("double"))
    noon = once.where("tg = 200").withColumn("time", F.expr("time + interval 12 hours"))
    rows = once.unionByName(copy).unionByName(noon)
    once_spans, repeated = split_repeated(rows)
    assert 0 < repeated.count() <= 130 and once_spans.count() + repeated.count() == 302
    expected = once.unionByName(noon).select("time", "x", "y", "tg")
    assert sorted(rows_of(clean_steps(rows, ["tg"]))) == sorted(rows_of(expected))


def test_cell_decade_means_and_anomalies_equal_sql(spark, sf0001):
    from gridclimate.plans import analysis

    con = duck(sf0001)
    assert approx_equal_rows(rows_of(analysis.cell_decade_means(spark, sf0001)), con.execute(analysis.CELL_DECADE_MEANS_SQL).fetchall())
    assert approx_equal_rows(rows_of(analysis.cell_anomalies(spark, sf0001)), con.execute(analysis.CELL_ANOMALIES_SQL).fetchall())
