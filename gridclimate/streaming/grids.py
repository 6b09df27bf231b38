"""Structured Streaming jobs over landed grid files.

Grid rows arrive as files in a landing folder, in any order and batching,
with exact repeats possibly much later than the first copy. Each micro-batch
appends the rows that the daily table lacks to a folder of its own,
``batch=<id>``, with the same copy preference as the batch jobs: the copy from
the file named for the step's year wins. A batch replayed after a stop
replaces only its own folder, so nothing is lost or counted twice. A table
belongs to the checkpoint that numbers its batches; use both or neither.

Derived tables (yearly metrics, the Christmas snapshot) are computed anew for
the years that a batch added rows to. Each batch writes these years to its
own folder too, and readers take a year from the last finished batch that
holds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridclimate.operators import metrics
from gridclimate.plans import regions
from gridclimate.schemas import GRID_SNOW, GRID_WEATHER
from gridclimate.session import fresh_path, store
from gridclimate.sources.grids import calendar_day_filter, split_repeated, tag_rows

STEP = ["time", "x", "y"]
DAILY_WEATHER = "time timestamp_ntz, x double, y double, tg double, rr double, pref int, year int, batch long"
DAILY_SNOW = "time timestamp_ntz, x double, y double, snow_depth double, pref int, year int, batch long"
METRICS = "type string, x double, y double, value double, dataset string, year int, batch long"
SNAPSHOT = "region_code string, region_name string, value double, population int, rank int, year int, batch long"


def grid_stream(spark: SparkSession, landing_dir: str, pattern: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Streaming scan of the files and table folders matching ``pattern`` in a landing folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{landing_dir.rstrip('/')}/{pattern}")


def finished_batches(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the batches whose folder was written to its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found or [])


def read_batches(spark: SparkSession, table_path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all finished batches, or of those before one of them."""
    folders = [f"{table_path}/batch={b}" for b in finished_batches(spark, table_path) if before is None or b < before]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_path).parquet(*folders)


def append_new_steps(spark: SparkSession, tagged: DataFrame, table_path: str, schema: str, batch_id: int) -> list[int]:
    """Append the tagged rows (time, x, y, values..., pref) that the daily table lacks.

    A row is new when no stored copy of its step is at least as good. Returns
    the years that got rows.
    """
    values = [c for c in tagged.columns if c not in [*STEP, "pref"]]
    incoming, repeated = split_repeated(tagged)
    if repeated is not None:
        best = repeated.groupBy(*STEP).agg(*[F.min_by(v, "pref").alias(v) for v in values], F.min("pref").alias("pref"))
        incoming = incoming.unionByName(best)
    incoming = incoming.withColumn("year", F.year("time").cast("int"))
    if any(b < batch_id for b in finished_batches(spark, table_path)):
        years = [r["year"] for r in tagged.select(F.year("time").alias("year")).distinct().collect()]
        stored = read_batches(spark, table_path, schema, batch_id).where(F.col("year").isin(years))
        known = stored.groupBy(*STEP).agg(F.min("pref").alias("known"))
        incoming = incoming.join(known, STEP, "left").where(F.col("known").isNull() | (F.col("pref") < F.col("known"))).drop("known")
    # Rows stay in the order of their delivery, whose years Parquet's statistics tell apart.
    store(incoming, f"{table_path}/batch={batch_id}")
    added = read_batches(spark, table_path, schema).where(F.col("batch") == batch_id)
    return [r["year"] for r in added.select("year").distinct().collect()]


def read_daily(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The daily table: each step once, in its best copy.

    Only copies from other files can have been bettered by a later batch, and
    these are few.
    """
    rows = read_batches(spark, table_path, schema).drop("batch")
    own, other = rows.where(F.col("pref") == 0), rows.where(F.col("pref") != 0)
    # A bettered copy lies on one of the few dates that have copies from other files.
    dates = other.select(F.to_date("time").alias("date")).distinct()
    bettering = own.join(F.broadcast(dates), F.to_date("time") == F.col("date"), "left_semi").select(*STEP)
    return own.unionByName(other.join(bettering, STEP, "left_anti"))


def read_newest(spark: SparkSession, table_path: str, schema: str, keys: list[str]) -> DataFrame:
    """A derived table: the rows of each key (such as a year) from the last batch that holds it."""
    rows = read_batches(spark, table_path, schema)
    newest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(F.broadcast(newest), [*keys, "batch"], "left_semi").select(*[c for c in rows.columns if c != "batch"])


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def land_clean_weather(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, max_files: int | None = None) -> None:
    """Run the weather stream into the cleaned daily table until the landing folder is drained."""
    stream = grid_stream(spark, landing_dir, "grid_weather*.parquet", GRID_WEATHER, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_steps(spark, tag_rows(batch, "X", "Y", ["tg", "rr"]), table_path, DAILY_WEATHER, batch_id)

    _run(stream, handle, checkpoint)


def streamed_clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned daily weather table after the whole weather stream has been processed."""
    base = fresh_path(spark, "streamed_clean_weather")
    land_clean_weather(spark, data_dir, f"{base}/table", f"{base}/checkpoint")
    return read_daily(spark, f"{base}/table", DAILY_WEATHER).select("time", "x", "y", "tg", "rr")


def maintain_yearly_metrics(
    spark: SparkSession, landing_dir: str, base: str, max_files: int | None = None
) -> DataFrame:
    """Run both grid streams; keep daily tables and the metrics tables current; return the metrics."""
    tables = []
    for dataset, pattern, raw_schema, schema, x, y, values, yearly in [
        ("weather", "grid_weather*.parquet", GRID_WEATHER, DAILY_WEATHER, "X", "Y", ["tg", "rr"], metrics.weather_yearly),
        ("snow", "grid_snow*.parquet", GRID_SNOW, DAILY_SNOW, "x", "y", ["snow_depth"], metrics.snow_yearly),
    ]:
        daily_path, metrics_path = f"{base}/daily_{dataset}", f"{base}/metrics_{dataset}"
        stream = grid_stream(spark, landing_dir, pattern, raw_schema, max_files)

        def handle(batch: DataFrame, batch_id: int) -> None:
            years = append_new_steps(spark, tag_rows(batch, x, y, values), daily_path, schema, batch_id)
            daily = read_daily(spark, daily_path, schema).where(F.col("year").isin(years)).drop("year")
            out = yearly(daily).withColumn("dataset", F.lit(dataset))
            store(out.select("type", "x", "y", "value", "dataset", "year"), f"{metrics_path}/batch={batch_id}", ["year"])

        _run(stream, handle, f"{base}/checkpoint_{dataset}")
        tables.append(read_newest(spark, metrics_path, METRICS, ["year"]))
    return reduce(DataFrame.unionByName, tables).select("year", "type", "x", "y", "value")


def streamed_yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly metrics table after both grid streams have been processed."""
    return maintain_yearly_metrics(spark, data_dir, fresh_path(spark, "streamed_yearly_metrics"))


def maintain_day_snapshot(spark: SparkSession, data_dir: str, base: str, month: int = 12, day: int = 24) -> DataFrame:
    """Process what has newly arrived in the snow stream and return the snapshot.

    ``base`` keeps the tables and the stream's progress. Calling again with
    the same folder goes on where the last call stopped.
    """
    lookup = regions.named_region_points(spark, data_dir, ("grid_snow",))
    days_path, snap_path = f"{base}/days", f"{base}/snapshot"
    stream = grid_stream(spark, data_dir, "grid_snow*.parquet", GRID_SNOW)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(calendar_day_filter("time", month, day))
        years = append_new_steps(spark, tag_rows(kept, "x", "y", ["snow_depth"]), days_path, DAILY_SNOW, batch_id)
        daily = read_daily(spark, days_path, DAILY_SNOW).where(F.col("year").isin(years))
        store(regions.snapshot_from_days(daily, lookup), f"{snap_path}/batch={batch_id}", ["year"])

    _run(stream, handle, f"{base}/checkpoint")
    out = read_newest(spark, snap_path, SNAPSHOT, ["year"])
    return out.select("year", "region_code", "region_name", "value", "population", "rank")


def streamed_day_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Christmas Eve snapshot from the snow stream; a year's rows are revised as rows arrive."""
    return maintain_day_snapshot(spark, data_dir, fresh_path(spark, "streamed_day_snapshot"))
