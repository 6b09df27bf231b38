"""What is normal at each municipality on every date, and what its surroundings are like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridclimate.operators.joins import join_dimension
from gridclimate.plans.cells import grid_points
from gridclimate.plans.layers import central_points_frame
from gridclimate.plans.maps import stored_land_points
from gridclimate.plans.regions import metrics_at_points, region_point_lookup
from gridclimate.session import store_and_reload
from gridclimate.sources.grids import SNOW_VALUES, WEATHER_VALUES, clean_steps, snow_rows, weather_rows

NORMAL_YEARS = (1991, 2020)


def _daily_values(spark: SparkSession, data_dir: str, points: DataFrame) -> DataFrame:
    """(time, x, y, type, value) of every non-missing daily value at the given points."""
    weather = clean_steps(join_dimension(weather_rows(spark, data_dir), points, ["x", "y"], "left_semi"), WEATHER_VALUES)
    snow = clean_steps(join_dimension(snow_rows(spark, data_dir), points, ["x", "y"], "left_semi"), SNOW_VALUES)
    named = F.expr("stack(2, 'temperature', tg, 'precipitation', rr) AS (type, value)")
    daily = weather.select("time", "x", "y", named).unionByName(
        snow.select("time", "x", "y", F.lit("snow_depth").alias("type"), F.col("snow_depth").alias("value"))
    )
    return daily.where("value is not null")


def day_normals(spark: SparkSession, data_dir: str, years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Normal and record values of each municipality for every date of the year.

    A municipality's value on a date is the first one present among the grid
    points of its ranked cells, in the order of rank, x, y and time.
    """
    lookup = region_point_lookup(spark, data_dir).select("region_code", "rank", "x", "y")
    in_order = F.row_number().over(Window.partitionBy("region_code").orderBy("rank", "x", "y"))
    lookup = store_and_reload(lookup.select("region_code", "x", "y", in_order.alias("place")), spark, "region_places")
    points = store_and_reload(lookup.select("x", "y").distinct(), spark, "region_points")
    daily = join_dimension(_daily_values(spark, data_dir, points), lookup, ["x", "y"])
    # Place and time of day in one number: rows are then summed up as they are read, without a sort.
    order = F.expr(
        """shiftleft(CAST(place AS BIGINT), 37)
        + (hour(time) * 3600L + minute(time) * 60L) * 1000000L + CAST(extract(SECOND FROM time) * 1000000 AS BIGINT)"""
    )
    values = daily.groupBy("region_code", "type", F.to_date("time").alias("date")).agg(
        F.min_by("value", order).alias("value")
    )
    year = F.year("date")
    normal = F.when(year.between(*years), F.col("value"))
    return values.groupBy(
        "region_code", "type", F.month("date").alias("month"), F.dayofmonth("date").alias("day")
    ).agg(
        F.avg(normal).alias("normal"),
        F.count(normal).alias("normal_count"),
        F.max("value").alias("max_value"),
        F.min_by(year, F.struct(-F.col("value"), year)).alias("max_year"),
        F.min("value").alias("min_value"),
        F.min_by(year, F.struct("value", year)).alias("min_year"),
    )


def nearest_points(places: DataFrame, points: DataFrame, reach: float, tie: float = 0.001) -> DataFrame:
    """``places`` (px, py and other columns) with x and y of the nearest point at most ``reach`` away.

    Distances within ``tie`` of the shortest count as equal; the smaller x,
    then the smaller y wins. Places without a point in reach are left out.
    Both sides meet on square tiles as wide as the reach, so a place is
    compared with the points of nine tiles only.
    """
    size = F.lit(reach + tie)

    def tile(value: str) -> F.Column:
        return F.floor(F.col(value) / size)

    keys = places.columns
    around = places.withColumn("tx", F.explode(F.sequence(tile("px") - 1, tile("px") + 1)))
    around = around.withColumn("ty", F.explode(F.sequence(tile("py") - 1, tile("py") + 1)))
    tiled = points.select("x", "y", tile("x").alias("tx"), tile("y").alias("ty"))
    away = F.hypot(F.col("x") - F.col("px"), F.col("y") - F.col("py"))
    near = around.join(tiled, ["tx", "ty"]).withColumn("away", away).where(F.col("away") <= reach + tie)
    # Only the few points within reach of a place are gathered.
    found = near.groupBy(*keys).agg(F.min("away").alias("least"), F.collect_list(F.struct("x", "y", "away")).alias("near"))
    tied = F.filter("near", lambda p: p["away"] <= F.col("least") + tie)
    best = F.array_min(F.transform(tied, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))))
    return found.where(F.col("least") <= reach).select(*keys, best.alias("best")).select(*keys, "best.x", "best.y")


def surroundings_timeseries(spark: SparkSession, data_dir: str, reach: float = 750.0) -> DataFrame:
    """Yearly metrics at the grid point nearest to each of the thirteen sample points of every municipality.

    Sample points beyond the grid or nearest to a point at sea have no rows.
    """
    places = central_points_frame(spark, data_dir).select(
        "region_code", "point_type", F.col("x").alias("px"), F.col("y").alias("py")
    )
    found = nearest_points(places, grid_points(spark, data_dir), reach)
    on_land = join_dimension(found, stored_land_points(spark, data_dir), ["x", "y"], "left_semi")
    on_land = store_and_reload(on_land.select("region_code", "point_type", "x", "y"), spark, "surroundings")
    values = metrics_at_points(spark, data_dir, on_land)
    return join_dimension(values, on_land, ["x", "y"]).select("region_code", "point_type", "type", "year", "x", "y", "value")
