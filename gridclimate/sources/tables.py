"""Typed scans of the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridclimate.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def require_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Stop when a landed table lacks a declared column, which would otherwise be read as missing values."""
    landed = set(spark.read.parquet(table_path(data_dir, name)).columns)
    missing = [c for c in TABLES[name].fieldNames() if c not in landed]
    if missing:
        raise ValueError(f"{name} has no column {', '.join(missing)}")
