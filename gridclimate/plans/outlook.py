"""What the projections mean for each municipality: its outlook, and a place that has that climate today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.functions.numeric import ratio
from gridclimate.plans import external, regions
from gridclimate.session import store_and_reload

NORMAL = (1991, 2020)
TYPES = ["temperature", "precipitation"]
# Distances nearer to each other than this are ties.
TIE = 1e-9


def region_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's 1991-2020 normals carried to 2071-2100 with its county's projections.

    Temperature moves by the projected difference, precipitation by the
    projected ratio. A municipality without a projection keeps its normal.
    """
    series = regions.region_timeseries_stage(spark, data_dir).where(F.col("type").isin(TYPES))
    normals = series.groupBy("region_code", "region_name", "type").agg(
        F.avg(F.when(F.col("year").between(*NORMAL), F.col("value"))).alias("normal")
    )
    # One row per projection area, type and scenario: the counties of one country.
    changes = external.projected_changes(spark, data_dir).where(F.col("area_code").isNotNull())
    changes = changes.withColumnRenamed("type", "projected")
    county = (F.substring("region_code", 1, 2) == F.col("area_code")) & (F.col("type") == F.col("projected"))
    warmer = F.col("normal") + F.col("future_model") - F.col("reference_model")
    wetter = F.when(F.col("reference_model") != 0, ratio(F.col("normal") * F.col("future_model"), F.col("reference_model")))
    return normals.join(changes, county, "left").select(
        "region_code",
        "region_name",
        "type",
        "area",
        "scenario",
        "normal",
        F.when(F.col("type") == "temperature", warmer).otherwise(wetter).alias("outlook"),
    )


def climate_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality and scenario, the municipality whose present climate is nearest to the projected one.

    Temperature and precipitation are measured in standard deviations of the
    present normals. Municipality codes have four digits, so the present
    normals of all of them fit an array of at most 10,000 places. It goes to
    every task, and each outlook looks for its nearest in it.
    """
    outlook = store_and_reload(region_outlook(spark, data_dir), spark, "region_outlook")

    def pair(value: str) -> list[F.Column]:
        return [F.max(F.when(F.col("type") == t, F.col(value))).alias(t) for t in TYPES]

    present = outlook.groupBy("region_code", "region_name").agg(*pair("normal")).dropna(subset=TYPES)
    spread = [F.stddev_pop(t).alias(f"{t}_spread") for t in TYPES]
    places = present.agg(F.array_sort(F.collect_list(F.struct("region_code", "region_name", *TYPES))).alias("places"), *spread)
    future = outlook.where(F.col("area").isNotNull()).groupBy("region_code", "region_name", "area", "scenario")
    future = future.agg(*pair("outlook")).dropna(subset=TYPES)

    def distance(place: F.Column) -> F.Column:
        parts = [
            F.when(F.col(f"{t}_spread") > 0, F.pow((F.col(t) - place[t]) / F.col(f"{t}_spread"), 2)).otherwise(0.0)
            for t in TYPES
        ]
        return F.sqrt(parts[0] + parts[1])

    measured = future.join(F.broadcast(places)).withColumn(
        "found",
        F.transform("places", lambda p: F.struct(distance(p).alias("distance"), p["region_code"].alias("code"), p["region_name"].alias("name"))),
    )
    nearest = F.array_min(F.transform("found", lambda p: p["distance"]))
    # The places are in the order of their codes, so the first of the tied ones has the smallest.
    tied = measured.withColumn("nearest", nearest).withColumn(
        "best", F.get(F.filter("found", lambda p: p["distance"] < F.col("nearest") + TIE), F.lit(0))
    )
    return tied.select(
        "region_code",
        "region_name",
        "area",
        "scenario",
        F.col("best.code").alias("analogue_code"),
        F.col("best.name").alias("analogue_name"),
        F.col("best.distance").alias("distance"),
    )
