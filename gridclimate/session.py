"""Session helpers: building a session and locating the shared work folder.

Stage tables and checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private folder of its own, so a cluster job never writes to machine-local
disk.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "gridclimate",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    local_memory: str = "16g",
) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, UI off.

    In local mode every task runs inside the driver JVM, so its heap is set
    to ``local_memory`` (it only takes effect when this call starts the JVM).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", local_memory)
        shuffle_partitions = shuffle_partitions or 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stage tables and checkpoints.

    Reads the session's checkpoint folder. Only when none is set and the
    master is local does it create and register a private one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for stage tables"
        )
    local = tempfile.mkdtemp(prefix="gridclimate-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/gridclimate/{name}/{uuid.uuid4().hex}"


def store(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write a stage table and replace all of an earlier attempt at the same path."""
    if partition_by:
        # Let AQE size the output: rows of a partition value stay together
        # where they fit, large values are split, small ones coalesced.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def store_and_reload(
    df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write a stage table to a fresh folder and read it back with its schema.

    Cuts lineage, so a lost executor recomputes from the stored table and
    not from the raw scans.
    """
    path = fresh_path(spark, name)
    schema = df.schema
    store(df, path, partition_by)
    reader = spark.read.schema(schema)
    if partition_by:
        reader = reader.option("basePath", path)
    out = reader.parquet(path)
    return out.select(*[f.name for f in schema.fields])


# Stage tables already written in this session: key -> (path, schema, partition columns).
_STAGES: dict[tuple, tuple[str, object, tuple[str, ...]]] = {}


def input_fingerprint(spark: SparkSession, data_dir: str, tables: list[str]) -> tuple:
    """A digest of the path, size and modification time of every file of each input table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{t}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((t, None))
            continue
        files, seen = fs.listFiles(p, True), []
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
        out.append((t, hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()))
    return tuple(out)


def stage_ready(spark: SparkSession, name: str, data_dir: str, tables: list[str], params: tuple = ()) -> bool:
    """Whether ``reuse_stage`` would read an already stored table."""
    key = (spark.sparkContext.applicationId, name, data_dir.rstrip("/"), input_fingerprint(spark, data_dir, tables), params)
    return key in _STAGES


def reuse_stage(
    spark: SparkSession,
    name: str,
    data_dir: str,
    tables: list[str],
    build,
    partition_by: list[str] | None = None,
    params: tuple = (),
) -> DataFrame:
    """A stage table built once per session and input state, then read back by every job needing it.

    ``build`` returns the lazy DataFrame; it is stored under the work folder
    the first time. A changed input table (path, size or time of any file) or other parameters give a new key and a new build.
    """
    key = (spark.sparkContext.applicationId, name, data_dir.rstrip("/"), input_fingerprint(spark, data_dir, tables), params)
    hit = _STAGES.get(key)
    if hit is not None:
        path, schema, parts = hit
        reader = spark.read.schema(schema)
        if parts:
            reader = reader.option("basePath", path)
        return reader.parquet(path).select(*[f.name for f in schema.fields])
    df = build()
    path = fresh_path(spark, name)
    store(df, path, partition_by)
    _STAGES[key] = (path, df.schema, tuple(partition_by or ()))
    return reuse_stage(spark, name, data_dir, tables, build, partition_by, params)


def forget_stages() -> None:
    """Make the next jobs of this process build their stage tables anew."""
    _STAGES.clear()
