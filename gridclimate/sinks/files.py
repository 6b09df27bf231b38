"""File sinks: headed CSV, one file per key, and GeoJSON features.

CSV is written with a header and a fixed column order; infinities are
written as ``inf`` / ``-inf`` and read back with the same options, and every
read uses a declared schema so codes such as ``0301`` keep their zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "positiveInf": "inf", "negativeInf": "-inf", "nullValue": "", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Headed CSV files with the given column order (one per task)."""
    df.select(*columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str, columns: list[str], order: list[str]) -> None:
    """One headed, ordered CSV file for a small result (the row count is bounded by the caller)."""
    one = df.select(*columns).repartition(1).sortWithinPartitions(*order)
    one.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_keyed_csv(df: DataFrame, path: str, key: str, columns: list[str], order: list[str]) -> None:
    """One headed CSV file per key value, rows ordered inside it.

    All rows of a key go to one task, so each key folder ``key=<value>``
    holds a single file; the key itself is the folder name and keeps its
    leading zeros.
    """
    (
        df.select(key, *columns)
        .repartition(key)
        .sortWithinPartitions(key, *order)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .partitionBy(key)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema, never inferred."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false").csv(path)


def geometry_json(geom_col: str) -> F.Column:
    """GeoJSON MultiPolygon geometry object of a GEOM column (coordinates x, y)."""
    g = F.col(geom_col)
    coords = F.transform(
        g["parts"], lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"])))
    )
    return F.when(g.isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")))


def write_geojson_features(df: DataFrame, path: str, geometry: F.Column, properties: list[str], srid: int) -> None:
    """One GeoJSON FeatureCollection, a feature per row and line, in the order of their text.

    Map tools open a layer as a single file, so one task writes it. Each
    feature names the coordinate system too, so its line can be read alone.
    """
    spark = df.sparkSession
    crs = F.struct(F.lit("name").alias("type"), F.struct(F.lit(f"EPSG:{srid}").alias("name")).alias("properties"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(c) for c in properties]).alias("properties"),
        geometry.alias("geometry"),
        crs.alias("crs"),
    )
    head = f'{{"type":"FeatureCollection","crs":{{"type":"name","properties":{{"name":"EPSG:{srid}"}}}},"features":['
    frame = spark.createDataFrame([(0, head), (2, "]}")], "part int, value string")
    features = df.select(F.lit(1).alias("part"), F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))
    lines = frame.unionByName(features).repartition(1).sortWithinPartitions("part", "value")
    # In a single sorted partition the id is the line number: the first feature has 1.
    lines = lines.withColumn("line", F.monotonically_increasing_id())
    comma = F.when((F.col("part") == 1) & (F.col("line") > 1), F.lit(",")).otherwise(F.lit(""))
    lines.select(F.concat(comma, "value").alias("value")).write.mode("overwrite").text(path)
