"""Grid jobs: cleaned daily tables and yearly metrics per grid point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.operators import metrics
from gridclimate.operators.joins import join_dimension
from gridclimate.session import reuse_stage, store_and_reload
from gridclimate.sources.grids import SNOW_VALUES, WEATHER_VALUES, clean_steps, snow_rows, weather_rows


def yearly_metrics_frame(
    spark: SparkSession,
    data_dir: str,
    years: list[tuple[int, int]] | None = None,
    datasets: tuple[str, ...] = ("weather", "snow"),
    points: DataFrame | None = None,
) -> DataFrame:
    """Lazy yearly metrics (year, type, x, y, value) of both grids.

    ``years`` limits the scan to inclusive year ranges; the range reaches the
    Parquet reader as a time filter. ``points``, a stored table of (x, y),
    limits it to those points before any row is shuffled.
    """

    def wanted(rows: DataFrame) -> DataFrame:
        return rows if points is None else join_dimension(rows, points, ["x", "y"], "left_semi")

    parts = []
    if "weather" in datasets:
        parts.append(metrics.weather_yearly(wanted(weather_rows(spark, data_dir, years))))
    if "snow" in datasets:
        parts.append(metrics.snow_yearly(wanted(snow_rows(spark, data_dir, years))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GRID_INPUTS = ["grid_weather", "grid_snow"]


def yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five yearly metrics per grid point, stored as a table partitioned by year (once per input state)."""
    return reuse_stage(spark, "yearly_metrics", data_dir, GRID_INPUTS, lambda: yearly_metrics_frame(spark, data_dir), ["year"])


def ski_days(spark: SparkSession, data_dir: str, threshold: float = metrics.SKI_DEPTH_CM) -> DataFrame:
    """Days per year and point with snow deeper than ``threshold`` cm."""
    return metrics.ski_days(snow_rows(spark, data_dir), threshold)


def clean_weather_frame(spark: SparkSession, data_dir: str, years: list[tuple[int, int]] | None = None) -> DataFrame:
    daily = clean_steps(weather_rows(spark, data_dir, years), WEATHER_VALUES)
    return daily.select("time", "x", "y", "tg", "rr")


def clean_snow_frame(spark: SparkSession, data_dir: str, years: list[tuple[int, int]] | None = None) -> DataFrame:
    daily = clean_steps(snow_rows(spark, data_dir, years), SNOW_VALUES)
    return daily.select("time", "x", "y", "snow_depth")


def _store_daily(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    with_year = df.withColumn("year", F.year("time").cast("int"))
    stored = store_and_reload(with_year, spark, name, ["year"])
    return stored.drop("year")


def clean_weather_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily weather grid once per step and point, stored partitioned by year."""
    return _store_daily(clean_weather_frame(spark, data_dir), spark, "clean_weather_grid")


def clean_snow_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily snow grid once per step and point, stored partitioned by year."""
    return _store_daily(clean_snow_frame(spark, data_dir), spark, "clean_snow_grid")


# DuckDB SQL over the landed tables (registered as views under their names)
# stating what the grid jobs return; the tests compare the jobs with it.
_TAGGED_WEATHER_SQL = """
SELECT time, X AS x, Y AS y,
       CASE WHEN NOT isnan(tg) THEN tg END AS tg,
       CASE WHEN NOT isnan(rr) THEN rr END AS rr,
       CASE WHEN try_cast(nullif(regexp_extract(file_name, '(\\d{4})\\.nc$', 1), '') AS INTEGER) = year(time)
            THEN 0 ELSE 1 END AS pref
FROM grid_weather WHERE NOT contains(file_name, '_fixed')
"""

_TAGGED_SNOW_SQL = """
SELECT time, x, y,
       CASE WHEN NOT isnan(snow_depth) THEN snow_depth END AS snow_depth,
       CASE WHEN try_cast(nullif(regexp_extract(file_name, '(\\d{4})\\.nc$', 1), '') AS INTEGER) = year(time)
            THEN 0 ELSE 1 END AS pref
FROM grid_snow WHERE NOT contains(file_name, '_fixed')
"""

CLEAN_WEATHER_GRID_SQL = f"""
SELECT time, x, y, arg_min_null(tg, pref) AS tg, arg_min_null(rr, pref) AS rr
FROM ({_TAGGED_WEATHER_SQL}) t GROUP BY time, x, y
"""

CLEAN_SNOW_GRID_SQL = f"""
SELECT time, x, y, arg_min_null(snow_depth, pref) AS snow_depth
FROM ({_TAGGED_SNOW_SQL}) t GROUP BY time, x, y
"""

SKI_DAYS_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year, x, y,
       count(*) FILTER (WHERE snow_depth > 25) AS ski_days
FROM ({CLEAN_SNOW_GRID_SQL}) s GROUP BY 1, 2, 3
"""

YEARLY_METRICS_SQL = f"""
WITH w AS (
  SELECT CAST(year(time) AS INTEGER) AS year, x, y, avg(tg) AS t, coalesce(sum(rr), 0) AS p
  FROM ({CLEAN_WEATHER_GRID_SQL}) d GROUP BY 1, 2, 3),
s AS (
  SELECT CAST(year(time) AS INTEGER) AS year, x, y, avg(snow_depth) AS m,
         count(*) FILTER (WHERE snow_depth > 25) AS ski, count(*) FILTER (WHERE snow_depth > 5) AS snow
  FROM ({CLEAN_SNOW_GRID_SQL}) d GROUP BY 1, 2, 3)
SELECT year, 'temperature' AS type, x, y, t AS value FROM w WHERE t IS NOT NULL
UNION ALL SELECT year, 'precipitation', x, y, CAST(p AS DOUBLE) FROM w
UNION ALL SELECT year, 'snow_depth', x, y, m FROM s WHERE m IS NOT NULL
UNION ALL SELECT year, 'ski_days', x, y, CAST(ski AS DOUBLE) FROM s
UNION ALL SELECT year, 'snow_days', x, y, CAST(snow AS DOUBLE) FROM s
"""
