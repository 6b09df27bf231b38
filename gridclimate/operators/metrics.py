"""Yearly metrics of the daily grids.

Rows of spans without copies are summed per (year, point) where they are read,
so only those sums are shuffled; the others are de-duplicated first. The
metrics of one dataset share that pass and are unpivoted with ``stack``.
Weather and snow are reduced separately so a year without snow data gets no
zero snow counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridclimate.sources.grids import SNOW_VALUES, WEATHER_VALUES, clean_steps

SKI_DEPTH_CM = 25.0
SNOW_DEPTH_CM = 5.0


def _long(wide: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Unpivot (year, x, y, m1, m2, ...) into (year, type, x, y, value)."""
    args = ", ".join(f"'{name}', CAST({col} AS DOUBLE)" for name, col in pairs)
    return wide.selectExpr("year", "x", "y", f"stack({len(pairs)}, {args}) AS (type, value)").select(
        "year", "type", "x", "y", "value"
    )


def weather_yearly(tagged_weather: DataFrame) -> DataFrame:
    """temperature = mean of tg (no row if none); precipitation = sum of rr (0 if none)."""
    daily = clean_steps(tagged_weather, WEATHER_VALUES)
    wide = daily.groupBy(F.year("time").cast("int").alias("year"), "x", "y").agg(
        F.avg("tg").alias("temperature"),
        F.coalesce(F.sum("rr"), F.lit(0.0)).alias("precipitation"),
    )
    return _long(wide, [("temperature", "temperature"), ("precipitation", "precipitation")]).where(
        F.col("value").isNotNull()
    )


def snow_yearly(
    tagged_snow: DataFrame, ski_depth: float = SKI_DEPTH_CM, snow_depth: float = SNOW_DEPTH_CM
) -> DataFrame:
    """snow_depth = mean depth (no row if none); ski_days / snow_days = steps strictly deeper."""
    daily = clean_steps(tagged_snow, SNOW_VALUES)
    wide = daily.groupBy(F.year("time").cast("int").alias("year"), "x", "y").agg(
        F.avg("snow_depth").alias("snow_depth"),
        F.count_if(F.col("snow_depth") > F.lit(ski_depth)).alias("ski_days"),
        F.count_if(F.col("snow_depth") > F.lit(snow_depth)).alias("snow_days"),
    )
    return _long(wide, [("snow_depth", "snow_depth"), ("ski_days", "ski_days"), ("snow_days", "snow_days")]).where(
        F.col("value").isNotNull()
    )


def ski_days(tagged_snow: DataFrame, threshold: float = SKI_DEPTH_CM) -> DataFrame:
    """(year, x, y, ski_days): steps with depth strictly above ``threshold``."""
    daily = clean_steps(tagged_snow, SNOW_VALUES)
    return daily.groupBy(F.year("time").cast("int").alias("year"), "x", "y").agg(
        F.count_if(F.col("snow_depth") > F.lit(threshold)).alias("ski_days")
    )
