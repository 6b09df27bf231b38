"""Winters as they lay, from September to August, instead of counts per calendar year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.operators.metrics import SNOW_DEPTH_CM
from gridclimate.plans import grids
from gridclimate.sources.grids import span_of

FIRST_MONTH = 9


def snow_seasons(spark: SparkSession, data_dir: str, threshold: float = SNOW_DEPTH_CM) -> DataFrame:
    """Per grid point and winter: snow days, the first and last of them, and the longest unbroken cover.

    A day counts with its largest depth, and is a snow day above ``threshold``
    cm. Days without a depth neither count nor break a cover.
    """
    return winters(grids.clean_snow_frame(spark, data_dir), threshold)


def winters(daily: DataFrame, threshold: float = SNOW_DEPTH_CM) -> DataFrame:
    """The winters of a clean snow table (time, x, y, snow_depth).

    Each day is one bit of a 64-day span, so that only a row per point and
    span is shuffled, whatever the number of days.
    """
    day = F.to_date("time")
    winter = F.year(day) - F.when(F.month(day) < FIRST_MONTH, 1).otherwise(0)
    snow = F.col("snow_depth") > threshold
    bit = F.expr("shiftleft(1L, pmod(unix_date(to_date(time)), 64))")
    spans = (
        daily.where(F.col("snow_depth").isNotNull())
        .groupBy("x", "y", winter.cast("int").alias("winter"), span_of("time").alias("span"))
        .agg(
            F.bit_or(bit).alias("measured"),
            F.bit_or(F.when(snow, bit).otherwise(F.lit(0).cast("long"))).alias("snow"),
            F.min(F.when(snow, day)).alias("first"),
            F.max(F.when(snow, day)).alias("last"),
        )
    )
    found = spans.groupBy("x", "y", "winter").agg(
        F.sum(F.bit_count("snow")).alias("snow_days"),
        F.min("first").alias("first_snow_day"),
        F.max("last").alias("last_snow_day"),
        F.array_sort(F.collect_list(F.struct("span", "measured", "snow"))).alias("spans"),
    )
    # The measured days in order, 1 for snow and 0 for bare ground: a cover is what lies between zeros.
    days = F.expr(
        """array_join(transform(spans, s -> array_join(transform(
            filter(sequence(0, 63), d -> getbit(s.measured, d) = 1), d -> getbit(s.snow, d)), '')), '')"""
    )
    longest = F.array_max(F.transform(F.split(days, "0"), F.length)).cast("long")
    return found.withColumn("longest_cover", longest).drop("spans")
