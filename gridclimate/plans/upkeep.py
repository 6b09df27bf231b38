"""Upkeep of the stored yearly metrics table.

Every write goes to a folder of its own, ``run=<id>``, partitioned by
``dataset`` (weather, snow) and ``year``. A small manifest beside the data
(``_manifest``) names the run that holds each dataset-year at present. A reader
thus sees the old year until the new one is listed, and a stopped run changes
nothing. A dataset-year without any rows is never listed as complete, so it is
computed once its data arrives. Read the table with ``read_metrics_table``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridclimate.operators import metrics
from gridclimate.session import fresh_path, store
from gridclimate.sources.grids import snow_rows, weather_rows

FIRST_YEAR = {"weather": 1957, "snow": 1958}
VARIABLE_DATASET = {"tg": "weather", "rr": "weather", "sd": "snow"}

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


def _manifest_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_manifest"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def committed(spark: SparkSession, table_path: str) -> DataFrame:
    """(dataset, year, run) of the dataset-years that the table holds."""
    path = _manifest_path(table_path)
    if not _exists(spark, path):
        return spark.createDataFrame([], "dataset string, year int, run string")
    # A run without rows for a dataset-year withdraws it: its run_id is null.
    latest = spark.read.schema(MANIFEST_SCHEMA).parquet(path).groupBy("dataset", "year").agg(
        F.max(F.struct("committed_at", "run_id")).alias("last")
    )
    return latest.where("last.run_id is not null").select("dataset", "year", F.col("last.run_id").alias("run"))


def read_metrics_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of the table as (year, type, x, y, value)."""
    done = committed(spark, table_path)
    if not _exists(spark, table_path):
        return spark.createDataFrame([], "year int, type string, x double, y double, value double")
    schema = T.StructType([*TABLE_SCHEMA.fields, T.StructField("run", T.StringType())])
    data = spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
    current = data.join(F.broadcast(done), ["run", "dataset", "year"], "left_semi")
    return current.select("year", "type", "x", "y", "value")


def wanted_dataset_years(last_year: int, variable: str | None = None) -> list[tuple[str, int]]:
    """Every (dataset, year) from the dataset's first year to ``last_year``."""
    datasets = [VARIABLE_DATASET[variable]] if variable else ["weather", "snow"]
    return [(d, y) for d in datasets for y in range(FIRST_YEAR[d], last_year + 1)]


def year_ranges(years: list[int]) -> list[tuple[int, int]]:
    """The years as inclusive ranges, each as long as can be: every row is compared with each range."""
    ranges: list[tuple[int, int]] = []
    for y in sorted(set(years)):
        if ranges and ranges[-1][1] == y - 1:
            ranges[-1] = (ranges[-1][0], y)
        else:
            ranges.append((y, y))
    return ranges


def _metrics_for(spark: SparkSession, data_dir: str, dataset: str, years: list[int]) -> DataFrame:
    ranges = year_ranges(years)
    rows = weather_rows(spark, data_dir, ranges) if dataset == "weather" else snow_rows(spark, data_dir, ranges)
    yearly = metrics.weather_yearly(rows) if dataset == "weather" else metrics.snow_yearly(rows)
    return yearly.where(F.col("year").isin(*years)).withColumn("dataset", F.lit(dataset))


def write_dataset_years(spark: SparkSession, data_dir: str, table_path: str, todo: list[tuple[str, int]]) -> None:
    """Compute and replace the given dataset-years, then record them in the manifest."""
    if not todo:
        return
    parts = []
    for dataset in sorted({d for d, _ in todo}):
        parts.append(_metrics_for(spark, data_dir, dataset, [y for d, y in todo if d == dataset]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    run_id = uuid.uuid4().hex
    run_path = f"{table_path.rstrip('/')}/run={run_id}"
    store(out.select("type", "x", "y", "value", "dataset", "year"), run_path, ["dataset", "year"])
    written = spark.read.schema(TABLE_SCHEMA).parquet(run_path).select("dataset", "year").distinct().collect()
    arrived = {(r["dataset"], r["year"]) for r in written}
    held = {(r["dataset"], r["year"]) for r in committed(spark, table_path).collect()}
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = [(d, y, run_id if (d, y) in arrived else None, now) for d, y in todo if (d, y) in arrived | held]
    if entries:
        spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(_manifest_path(table_path))


def incremental_yearly_load(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    variable: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Compute only the wanted dataset-years the table lacks; return the committed table.

    ``as_of`` is the run date; the last wanted year is the year before it.
    """
    as_of = as_of or dt.date.today()
    wanted = wanted_dataset_years(as_of.year - 1, variable)
    done = {(r["dataset"], r["year"]) for r in committed(spark, table_path).collect()}
    todo = [k for k in wanted if k not in done]
    write_dataset_years(spark, data_dir, table_path, todo)
    return read_metrics_table(spark, table_path)


def reload_years(spark: SparkSession, data_dir: str, table_path: str, years: list[int]) -> DataFrame:
    """Recompute and replace the listed years of both datasets; other years stay untouched."""
    todo = [(d, y) for d in ("weather", "snow") for y in years if y >= FIRST_YEAR[d]]
    write_dataset_years(spark, data_dir, table_path, todo)
    return read_metrics_table(spark, table_path)


def incremental_yearly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new metrics table, then run again: the second run finds nothing to do."""
    path = fresh_path(spark, "metrics_table")
    incremental_yearly_load(spark, data_dir, path)
    return incremental_yearly_load(spark, data_dir, path)


def year_reload_upsert(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """Load a metrics table, then replace the listed years (default the provisional 2026) twice."""
    years = years or [2026]
    path = fresh_path(spark, "metrics_table")
    incremental_yearly_load(spark, data_dir, path)
    reload_years(spark, data_dir, path, years)
    return reload_years(spark, data_dir, path, years)
