"""Climate analyses built on the yearly metrics, the regional series and the external series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.functions.text import pad_code
from gridclimate.operators.joins import join_dimension
from gridclimate.plans import cells, external, grids, maps, regions
from gridclimate.plans.grids import yearly_metrics_frame
from gridclimate.sources.tables import read_table

NORMAL = (1961, 1990)


def _decade() -> F.Column:
    return (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")


def cell_decade_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly value per grid point, metric and decade (sea points included)."""
    y = yearly_metrics_frame(spark, data_dir)
    return y.groupBy("type", "x", "y", _decade().alias("decade")).agg(
        F.avg("value").alias("mean_value"), F.count("value").cast("long").alias("year_count")
    )


def cell_anomalies(spark: SparkSession, data_dir: str, normal: tuple[int, int] = NORMAL) -> DataFrame:
    """Every yearly value minus its point's own normal-period mean of the same metric.

    The normal is a window average over the (type, x, y) partition, so the
    metrics are shuffled once by that key and never joined back.
    """
    from pyspark.sql import Window

    y = yearly_metrics_frame(spark, data_dir)
    normal_mean = F.avg(F.when(F.col("year").between(*normal), F.col("value"))).over(Window.partitionBy("type", "x", "y"))
    return y.select("year", "type", "x", "y", (F.col("value") - normal_mean).alias("anomaly"))


def cell_trends(spark: SparkSession, data_dir: str, years: tuple[int, int] = (1961, 2020)) -> DataFrame:
    """Least-squares trend per land point and metric over the years present, per decade."""
    y = yearly_metrics_frame(spark, data_dir, [years], points=maps.stored_land_points(spark, data_dir))
    return y.groupBy("type", "x", "y").agg(
        (F.regr_slope(F.col("value"), F.col("year").cast("double")) * 10).alias("slope_per_decade"),
        F.count("value").cast("long").alias("year_count"),
    )


def region_area_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of each yearly metric over all land points of a municipality."""
    pairs = maps.grid_land_pairs(spark, data_dir)
    y = yearly_metrics_frame(spark, data_dir)
    j = join_dimension(y, pairs, ["x", "y"])
    return j.groupBy(pad_code("kommunenummer").alias("region_code"), "type", "year").agg(
        F.avg("value").alias("mean_value"), F.count("value").cast("long").alias("point_count")
    )


def national_vs_global(spark: SparkSession, data_dir: str, normal: tuple[int, int] = NORMAL) -> DataFrame:
    """National temperature and precipitation anomalies beside the global anomaly series."""
    nat = regions.national_averages_frame(regions.region_timeseries_stage(spark, data_dir)).where(
        F.col("type").isin("temperature", "precipitation")
    )
    base = nat.where(F.col("year").between(*normal)).groupBy("type").agg(F.avg("value").alias("normal"))
    glob = external.global_anomalies_frame(spark, data_dir).select("type", "year", F.col("value").alias("global_value"))
    j = nat.join(base, "type", "left").join(glob, ["type", "year"])
    return j.select(
        "type",
        "year",
        F.col("value").alias("national_value"),
        (F.col("value") - F.col("normal")).alias("national_anomaly"),
        "global_value",
    )


def projection_vs_observed(spark: SparkSession, data_dir: str, area_value: str = "NAT") -> DataFrame:
    """The national series beside the country-wide projection model and observations."""
    nat = regions.national_averages_frame(regions.region_timeseries_stage(spark, data_dir))
    areas = read_table(spark, data_dir, "projection_areas")
    country = areas.where(F.col("value") == area_value).select(F.col("name").alias("area"))
    proj = external.climate_projections_frame(spark, data_dir).join(F.broadcast(country), "area")
    j = nat.join(proj.select("scenario", "type", "year", "model", "obs"), ["type", "year"])
    return j.select(
        "scenario",
        "type",
        "year",
        F.col("value").alias("national_value"),
        "model",
        "obs",
        (F.col("value") - F.col("obs")).alias("national_minus_obs"),
    )


def population_snow_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents of each municipality's ranked cells living where ski days fell."""
    ranked = cells.ranked_cells_stage(spark, data_dir)
    change = maps.change_map(spark, data_dir, datasets=("snow",)).where(F.col("type") == "ski_days")
    losing_points = change.where(F.col("diff_abs") < 0).select("x", "y")
    pairs = cells.cell_point_pairs(spark, data_dir, ("grid_snow",)).select("cell_id", "x", "y")
    losing_cells = pairs.join(losing_points, ["x", "y"], "left_semi").select("cell_id").distinct()
    flagged = ranked.select("cell_id", "region_code", "population").join(
        losing_cells.withColumn("losing", F.lit(True)), "cell_id", "left"
    )
    g = flagged.groupBy("region_code").agg(
        F.sum("population").cast("long").alias("ranked_population"),
        F.coalesce(F.sum(F.when(F.col("losing"), F.col("population"))), F.lit(0)).cast("long").alias("losing_population"),
    )
    return g.withColumn(
        "losing_share",
        F.when(F.col("ranked_population") != 0, F.col("losing_population") / F.col("ranked_population")),
    )


# DuckDB SQL stating what the per-point analyses return, over the yearly metrics statement.
CELL_DECADE_MEANS_SQL = f"""
SELECT type, x, y, CAST(year - (year % 10) AS INTEGER) AS decade,
       avg(value) AS mean_value, CAST(count(value) AS BIGINT) AS year_count
FROM ({grids.YEARLY_METRICS_SQL}) m GROUP BY 1, 2, 3, 4
"""

CELL_ANOMALIES_SQL = f"""
WITH m AS ({grids.YEARLY_METRICS_SQL}),
n AS (SELECT type, x, y, avg(value) AS normal FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2, 3)
SELECT m.year, m.type, m.x, m.y, m.value - n.normal AS anomaly
FROM m LEFT JOIN n ON m.type = n.type AND m.x = n.x AND m.y = n.y
"""
