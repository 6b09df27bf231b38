"""Declared schemas of every input and of the main stage tables.

Inputs are always read with these, never inferred: partition inference would
turn the code ``0301`` into 301 and a CSV reader would guess types.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

# part -> ring -> vertex; ring 0 of a part is its shell, later rings are holes.
GEOM = T.StructType(
    [
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
    ]
)

GRID_WEATHER = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("X", T.DoubleType()),
        T.StructField("Y", T.DoubleType()),
        T.StructField("tg", T.DoubleType()),
        T.StructField("rr", T.DoubleType()),
    ]
)

GRID_SNOW = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("snow_depth", T.DoubleType()),
    ]
)

POPULATION_GRID = T.StructType(
    [
        T.StructField("ssbid_1000m", T.StringType()),
        T.StructField("pop_tot", T.IntegerType()),
        T.StructField("pop_ave2", T.DoubleType()),
        T.StructField("pop_mal", T.IntegerType()),
        T.StructField("pop_fem", T.IntegerType()),
        T.StructField("msgeometry", GEOM),
    ]
)

MUNICIPALITIES = T.StructType(
    [
        T.StructField("kommunenummer", T.LongType()),
        T.StructField("navn", T.ArrayType(T.StringType())),
        T.StructField("sprak", T.ArrayType(T.StringType())),
        T.StructField("omrade", GEOM),
    ]
)

LAND_AREAS = T.StructType(
    [
        T.StructField("kommunenummer", T.LongType()),
        T.StructField("kommunenavn", T.StringType()),
        T.StructField("geom", GEOM),
    ]
)

PROJECTION_AREAS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)

PROJECTION_RESPONSES = T.StructType(
    [
        T.StructField("climate_index", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Files landed with their whole content.
FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "grid_weather": GRID_WEATHER,
    "grid_snow": GRID_SNOW,
    "population_grid": POPULATION_GRID,
    "municipalities": MUNICIPALITIES,
    "land_areas": LAND_AREAS,
    "projection_areas": PROJECTION_AREAS,
    "projection_responses": PROJECTION_RESPONSES,
    "anomaly_files": FILES,
    "grid_files": FILES,
    "feature_files": FILES,
}

YEARLY_METRICS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# The five yearly metric names, in the order they are published.
METRIC_TYPES = ["temperature", "precipitation", "snow_depth", "ski_days", "snow_days"]
WEATHER_TYPES = ["temperature", "precipitation"]
SNOW_TYPES = ["snow_depth", "ski_days", "snow_days"]
