"""Cleaned scans of the daily grids.

Landed grid tables carry re-issued ``_fixed`` files, exact repeats of
provisional deliveries, and copies of the first step of a year inside the
previous year's file. A (time, point) counts once: the copy from the file
named for that time's year wins, any other copy is used only when the owning
file lacks the step (copies then agree). NaN and NULL both mean missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.functions.numeric import nan_to_null
from gridclimate.functions.text import year_from_name
from gridclimate.sources.tables import read_table, require_columns

WEATHER_VALUES = ["tg", "rr"]
SNOW_VALUES = ["snow_depth"]


def year_ranges_filter(col: str, ranges: list[tuple[int, int]] | None) -> Column | None:
    """A pushable time-range predicate for inclusive calendar-year ranges."""
    if not ranges:
        return None
    return any_of(
        [(F.col(col) >= F.lit(dt.datetime(lo, 1, 1))) & (F.col(col) < F.lit(dt.datetime(hi + 1, 1, 1))) for lo, hi in ranges]
    )


def any_of(conds: list[Column]) -> Column | None:
    """OR of the conditions as a balanced tree (keeps plans shallow)."""
    if not conds:
        return None
    while len(conds) > 1:
        conds = [conds[i] | conds[i + 1] if i + 1 < len(conds) else conds[i] for i in range(0, len(conds), 2)]
    return conds[0]


def calendar_day_filter(col: str, month: int, day: int, years: tuple[int, int] | None = None) -> Column:
    """Rows whose calendar date is ``month``/``day`` in any year, at any time of day.

    With ``years`` (first, last), one time range per year of that span is
    added, which the Parquet reader can use to skip row groups when the
    files are sorted by time in narrow row groups; rows outside the span are
    still kept by the exact test. Without it only the exact test runs, which
    is cheaper when row groups span whole years.
    """
    t = F.col(col)
    exact = (F.month(t) == month) & (F.dayofmonth(t) == day)
    if years is None:
        return exact
    first_year, last_year = years
    parts = []
    for year in range(first_year, last_year + 1):
        try:
            start = dt.datetime(year, month, day)
        except ValueError:
            continue
        parts.append((t >= F.lit(start)) & (t < F.lit(start + dt.timedelta(days=1))))
    ranges = any_of(parts)
    outside = (t < F.lit(dt.datetime(first_year, 1, 1))) | (t >= F.lit(dt.datetime(last_year + 1, 1, 1)))
    if ranges is None:
        return exact
    return exact & (ranges | outside)


def tag_rows(raw: DataFrame, x: str, y: str, values: list[str], include_fixed: bool = False) -> DataFrame:
    """Select, rename and mark rows: x/y lower case, NaN as NULL, a copy preference.

    ``pref`` is 0 for the copy from the file named for the row's year and 1
    for any other copy. A file whose name carries no year stops the job,
    unless re-issued files, which carry none before their ending, are wanted.
    """
    df = raw
    year = year_from_name("file_name")
    if not include_fixed:
        df = df.where(~F.col("file_name").contains("_fixed"))
        unnamed = F.raise_error(F.concat(F.lit("no year before .nc in the file name "), F.coalesce("file_name", F.lit("NULL"))))
        year = F.coalesce(year, unnamed.cast("int"))
    own = year == F.year("time")
    return df.select(
        F.col("time"),
        F.col(x).alias("x"),
        F.col(y).alias("y"),
        *[nan_to_null(v).alias(v) for v in values],
        F.when(own, F.lit(0)).otherwise(F.lit(1)).alias("pref"),
    )


def weather_rows(spark: SparkSession, data_dir: str, years: list[tuple[int, int]] | None = None) -> DataFrame:
    """Weather rows of selected files: time, x, y, tg, rr, pref (not yet de-duplicated)."""
    require_columns(spark, data_dir, "grid_weather")
    raw = read_table(spark, data_dir, "grid_weather")
    cond = year_ranges_filter("time", years)
    if cond is not None:
        raw = raw.where(cond)
    return tag_rows(raw, "X", "Y", WEATHER_VALUES)


def snow_rows(spark: SparkSession, data_dir: str, years: list[tuple[int, int]] | None = None) -> DataFrame:
    """Snow rows of selected files: time, x, y, snow_depth, pref (not yet de-duplicated)."""
    require_columns(spark, data_dir, "grid_snow")
    raw = read_table(spark, data_dir, "grid_snow")
    cond = year_ranges_filter("time", years)
    if cond is not None:
        raw = raw.where(cond)
    return tag_rows(raw, "x", "y", SNOW_VALUES)


def dedupe_steps(tagged: DataFrame, values: list[str]) -> DataFrame:
    """One row per (time, x, y), taking the preferred copy.

    The owner's copies are exact repeats and other copies agree, so each
    value is the max over the owner's copies when there are any (a NULL
    there wins), else the max over the others; plain ``max`` aggregates keep
    the fixed-width hash aggregation. Works inside whatever partitioning the
    input has.
    """
    own = F.col("pref") == 0
    parts = [F.max(own.cast("int")).alias("_has_own")]
    for v in values:
        parts += [F.max(F.when(own, F.col(v))).alias(f"_{v}_own"), F.max(F.when(~own, F.col(v))).alias(f"_{v}_other")]
    agg = tagged.groupBy("time", "x", "y").agg(*parts)
    return agg.select(
        "time",
        "x",
        "y",
        *[F.when(F.col("_has_own") == 1, F.col(f"_{v}_own")).otherwise(F.col(f"_{v}_other")).alias(v) for v in values],
    )


def span_counts(rows: DataFrame, within: list[str]) -> DataFrame:
    """(within..., span, rows, repeated): rows per span of 64 days, and whether some point has more rows than days there.

    A point with one row a day has no copies of a step, and one bit a day
    tells it. The counts are summed before the shuffle, so only a row per
    point and span is moved.
    """
    counts = rows.groupBy(*within, span_of("time").alias("span"), "x", "y").agg(
        F.count("*").alias("rows"), F.expr("bit_count(bit_or(shiftleft(1L, pmod(unix_date(to_date(time)), 64))))").alias("days")
    )
    more = ~F.col("rows").eqNullSafe(F.col("days"))
    return counts.groupBy(*within, "span").agg(F.sum("rows").alias("rows"), F.max(more).alias("repeated"))


def repeated_spans(rows: DataFrame) -> list[int]:
    """The spans of 64 days in which some point has more rows than days."""
    return [r["span"] for r in span_counts(rows, []).where("repeated").collect()]


def span_of(time: str) -> Column:
    return F.coalesce(F.shiftright(F.unix_date(F.to_date(time)), 6), F.lit(-(1 << 30)))


def split_repeated(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rows of spans in which every step comes once, and those of all other spans, if there are any."""
    spans = repeated_spans(rows)
    if not spans:
        return rows, None
    return rows.where(~span_of("time").isin(spans)), rows.where(span_of("time").isin(spans))


def clean_steps(tagged: DataFrame, values: list[str]) -> DataFrame:
    """Each (time, x, y) once, in its preferred copy.

    Only rows of the spans that hold copies are shuffled, by (x, y).
    """
    once, repeated = split_repeated(tagged)
    once = once.select("time", "x", "y", *values)
    return once if repeated is None else once.unionByName(dedupe_steps(repeated.repartition("x", "y"), values))
