"""Municipal and national series built on the ranked cells.

A municipality is represented by its best-ranked populated cell that has a
value: for each metric and year the value of the first grid point, in the
order (cell rank, x, y), among the points lying in or on its ranked cells.
The point-to-cell lookup is resolved once and is small, so it is replicated
to the scan of the daily grids (after a size check) and only those points are
aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridclimate.functions.numeric import round_half_even
from gridclimate.operators import metrics
from gridclimate.operators.compare import exact_period_change, period_change
from gridclimate.operators.joins import join_dimension
from gridclimate.plans import cells, grids
from gridclimate.session import fresh_path, reuse_stage, stage_ready, store_and_reload
from gridclimate.sinks.files import write_keyed_csv, write_single_csv
from gridclimate.sources.grids import any_of, calendar_day_filter, dedupe_steps, snow_rows, weather_rows

BASELINE = (1960, 1969)
LATEST = (2013, 2022)
NORMAL_BASELINE = (1961, 1990)
NORMAL_LATEST = (1991, 2020)


def region_point_lookup(spark: SparkSession, data_dir: str, grids: tuple[str, ...] = cells.BOTH_GRIDS) -> DataFrame:
    """Stored (cell_id, region_code, region_name, rank, population, x, y): the grid points of each municipality's ranked cells."""
    return reuse_stage(
        spark,
        "region_point_lookup",
        data_dir,
        [*grids, "population_grid", "municipalities"],
        lambda: cells.cell_point_pairs(spark, data_dir, grids),
    )


def named_region_points(spark: SparkSession, data_dir: str, grids: tuple[str, ...] = cells.BOTH_GRIDS) -> DataFrame:
    """The lookup without municipalities that have no name, which get no series."""
    return region_point_lookup(spark, data_dir, grids).where(F.col("region_name").isNotNull())


def metrics_at_points(
    spark: SparkSession,
    data_dir: str,
    points: DataFrame,
    years: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Yearly metrics of the grid points in ``points`` (x, y).

    Read from the stored yearly metrics when this session already has them,
    else computed from the daily grids for those points only.
    """
    pts = points.select("x", "y").distinct()
    pts = store_and_reload(pts, spark, "metric_points")
    if stage_ready(spark, "yearly_metrics", data_dir, grids.GRID_INPUTS):
        stored = grids.yearly_metrics(spark, data_dir)
        if years:
            stored = stored.where(any_of([F.col("year").between(lo, hi) for lo, hi in years]))
        return join_dimension(stored, pts, ["x", "y"], "left_semi")
    w = join_dimension(weather_rows(spark, data_dir, years), pts, ["x", "y"], "left_semi")
    s = join_dimension(snow_rows(spark, data_dir, years), pts, ["x", "y"], "left_semi")
    return metrics.weather_yearly(w).unionByName(metrics.snow_yearly(s))


def pick_by_rank(values: DataFrame, lookup: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the value of the first row in (rank, x, y) order, rounded to 4 decimals."""
    joined = join_dimension(values, lookup.select("region_code", "region_name", "rank", "x", "y"), ["x", "y"])
    picked = joined.groupBy(*group).agg(
        F.min_by(F.col("value"), F.struct("rank", "x", "y")).alias("value"),
    )
    return picked.withColumn("value", round_half_even("value"))


def region_timeseries_frame(spark: SparkSession, data_dir: str, years: list[tuple[int, int]] | None = None) -> DataFrame:
    lookup = named_region_points(spark, data_dir)
    values = metrics_at_points(spark, data_dir, lookup, years)
    out = pick_by_rank(values, lookup, ["region_code", "region_name", "type", "year"])
    return out.select("region_code", "region_name", "type", "year", "value")


SERIES_INPUTS = ["grid_weather", "grid_snow", "population_grid", "municipalities"]


def region_series(spark: SparkSession, data_dir: str, years: list[tuple[int, int]]) -> DataFrame:
    """The regional series for some year ranges: read from the stored full series when
    this session already has it, else computed for those years only."""
    if stage_ready(spark, "region_timeseries", data_dir, SERIES_INPUTS):
        s = region_timeseries_stage(spark, data_dir)
        return s.where(any_of([F.col("year").between(lo, hi) for lo, hi in years]))
    return region_timeseries_frame(spark, data_dir, years)


def region_timeseries_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full regional series, stored once per input state."""
    return reuse_stage(
        spark,
        "region_timeseries",
        data_dir,
        ["grid_weather", "grid_snow", "population_grid", "municipalities"],
        lambda: region_timeseries_frame(spark, data_dir),
    )


def region_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality, metric and year the value at its best-ranked cell with one.

    Also writes one CSV file per region code (type, year, value, ordered by
    type then year).
    """
    series = region_timeseries_stage(spark, data_dir)
    write_keyed_csv(series, fresh_path(spark, "region_timeseries_files"), "region_code", ["type", "year", "value"], ["type", "year"])
    return series


def national_averages_frame(series: DataFrame) -> DataFrame:
    return series.groupBy("type", "year").agg(F.avg("value").alias("value"))


def national_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean over municipalities of each metric's municipal value per year."""
    out = national_averages_frame(region_timeseries_stage(spark, data_dir))
    write_single_csv(out, fresh_path(spark, "national_averages_file"), ["type", "year", "value"], ["type", "year"])
    return out


def _region_change(series: DataFrame, baseline, latest) -> DataFrame:
    ch = exact_period_change(series, ["region_code", "type"], baseline, latest)
    return ch.select(F.col("region_code").alias("code"), "type", "baseline", "latest", "diff_abs", "diff_rel")


def region_changes(spark: SparkSession, data_dir: str, baseline=BASELINE, latest=LATEST) -> DataFrame:
    """Per municipality and metric, period means with difference and ratio; every pair kept."""
    out = _region_change(region_series(spark, data_dir, [baseline, latest]), baseline, latest)
    out = store_and_reload(out, spark, "region_changes")
    write_single_csv(out, fresh_path(spark, "region_changes_file"), out.columns, ["code", "type"])
    return out


def region_normals_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """region_changes between the normal periods 1961-1990 and 1991-2020."""
    return _region_change(
        region_series(spark, data_dir, [NORMAL_BASELINE, NORMAL_LATEST]), NORMAL_BASELINE, NORMAL_LATEST
    )


def national_changes(spark: SparkSession, data_dir: str, baseline=BASELINE, latest=LATEST) -> DataFrame:
    """Change of the national series between the two periods."""
    nat = national_averages_frame(region_series(spark, data_dir, [baseline, latest]))
    return period_change(nat, ["type"], baseline, latest).select("type", "baseline", "latest", "diff_abs", "diff_rel")


def region_change_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities ranked per metric by their change, largest increase first."""
    ch = _region_change(region_series(spark, data_dir, [BASELINE, LATEST]), BASELINE, LATEST)
    w = Window.partitionBy("type").orderBy(F.desc("diff_abs"), F.asc("code"))
    ranked = ch.where(F.col("diff_abs").isNotNull()).withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.select("type", "code", "diff_abs", "diff_rel", "position")


def region_decade_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each municipality's yearly values per decade."""
    s = region_timeseries_stage(spark, data_dir)
    dec = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")
    return s.groupBy("region_code", "type", dec.alias("decade")).agg(
        F.avg("value").alias("mean_value"), F.count("value").cast("long").alias("year_count")
    )


def region_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend per municipality and metric, in units per decade."""
    s = region_timeseries_stage(spark, data_dir)
    return s.groupBy("region_code", "type").agg(
        (F.regr_slope(F.col("value"), F.col("year").cast("double")) * 10).alias("slope_per_decade"),
        F.avg("value").alias("mean_value"),
        F.count("*").cast("long").alias("year_count"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def region_rolling_means(spark: SparkSession, data_dir: str, window_years: int = 10) -> DataFrame:
    """Trailing mean over the years (year - window + 1 .. year) present."""
    s = region_timeseries_stage(spark, data_dir)
    w = Window.partitionBy("region_code", "type").orderBy("year").rangeBetween(-(window_years - 1), 0)
    return s.select(
        "region_code",
        "type",
        "year",
        F.avg("value").over(w).alias("rolling_mean"),
        F.count("value").over(w).cast("long").alias("window_count"),
    )


def region_record_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest yearly value per municipality and metric, with the earliest year of each."""
    s = region_timeseries_stage(spark, data_dir)
    return s.groupBy("region_code", "type").agg(
        F.max("value").alias("max_value"),
        F.min_by("year", F.struct(-F.col("value"), F.col("year"))).cast("int").alias("max_year"),
        F.min("value").alias("min_value"),
        F.min_by("year", F.struct(F.col("value"), F.col("year"))).cast("int").alias("min_year"),
        F.count("*").cast("long").alias("year_count"),
    )


def population_weighted_national_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """National series weighted by each municipality's ranked population."""
    s = region_timeseries_stage(spark, data_dir)
    weights = cells.region_list(spark, data_dir).select("region_code", F.col("population_total").alias("weight"))
    j = s.join(weights, "region_code").where(F.col("weight") > 0)
    return j.groupBy("type", "year").agg(
        (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value"),
        F.count("*").cast("long").alias("region_count"),
    )


def snapshot_from_days(daily: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per year and region, the depth at the first point in (has value, rank, x, y) order."""
    joined = join_dimension(
        daily.select("time", "x", "y", "snow_depth"),
        lookup.select("region_code", "region_name", "rank", "population", "x", "y"),
        ["x", "y"],
    )
    order = F.struct(F.col("snow_depth").isNull(), F.col("rank"), F.col("x"), F.col("y"))
    picked = joined.groupBy(F.year("time").cast("int").alias("year"), "region_code", "region_name").agg(
        F.min_by(F.struct(F.col("snow_depth"), F.col("population"), F.col("rank")), order).alias("p")
    )
    return picked.select(
        "year",
        "region_code",
        "region_name",
        round_half_even(F.col("p.snow_depth")).alias("value"),
        F.col("p.population").cast("int").alias("population"),
        F.col("p.rank").cast("int").alias("rank"),
    )


def day_snapshot_frame(
    spark: SparkSession, data_dir: str, month: int = 12, day: int = 24, years: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Snow depth on one calendar day per municipality and year, NULLs kept.

    Only the chosen calendar day is de-duplicated and joined; the lookup of
    grid points is replicated to the scan when it is small. ``years`` limits
    the scan to inclusive year ranges.
    """
    lookup = named_region_points(spark, data_dir, ("grid_snow",))
    tagged = snow_rows(spark, data_dir, years).where(calendar_day_filter("time", month, day))
    tagged = join_dimension(tagged, lookup.select("x", "y").distinct(), ["x", "y"], "left_semi")
    daily = dedupe_steps(tagged.repartition("x", "y"), ["snow_depth"])
    return snapshot_from_days(daily, lookup)


def day_snapshot(spark: SparkSession, data_dir: str, month: int = 12, day: int = 24) -> DataFrame:
    """Christmas Eve snow depth per municipality and year, written as one file."""
    out = store_and_reload(day_snapshot_frame(spark, data_dir, month, day), spark, "day_snapshot")
    write_single_csv(out, fresh_path(spark, "day_snapshot_file"), out.columns, ["year", "region_code"])
    return out


def snapshot_lookup(spark: SparkSession, data_dir: str, name: str | None = None, year: int = 2018) -> DataFrame:
    """The snapshot rows of one municipality name and year (several regions may share a name).

    Without a name, that of the municipality with the lowest code is looked up.
    """
    snap = day_snapshot_frame(spark, data_dir, years=[(year, year)])
    if name is None:
        first = named_region_points(spark, data_dir, ("grid_snow",)).agg(F.min_by("region_name", "region_code").alias("region_name"))
        return snap.join(first, "region_name", "left_semi").select(snap.columns)
    return snap.where(F.col("region_name") == name)


def white_christmas_share(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Share of municipalities with snow deeper than ``threshold`` on Christmas Eve, per year."""
    snap = day_snapshot_frame(spark, data_dir)
    out = snap.groupBy("year").agg(
        F.count("value").cast("long").alias("region_count"),
        F.count_if(F.col("value") > threshold).cast("long").alias("white_count"),
    )
    return out.withColumn(
        "white_share",
        F.when(F.col("region_count") > 0, F.col("white_count") / F.col("region_count")),
    )
