"""Winters from made-up depths, and the published files of a whole run."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from gridclimate.plans import seasons


def test_covers_end_with_bare_days_and_with_the_winter(spark):
    # Made-up depths: a gap without a depth, a bare day, a day with two steps, and the turn of a winter.
    depths = {
        (1999, 8, 31, 6): 9.0, (1999, 9, 1, 6): 6.0, (1999, 12, 1, 6): 8.0, (1999, 12, 2, 6): None, (1999, 12, 3, 6): 7.0,
        (1999, 12, 4, 6): 5.0, (1999, 12, 5, 6): 1.0, (1999, 12, 5, 18): 5.5, (2000, 9, 1, 6): 0.0,
    }
    rows = [(dt.datetime(*t), 1.0, 2.0, d) for t, d in depths.items()] + [(dt.datetime(1999, 12, 1), 5.0, 5.0, None)]
    daily = spark.createDataFrame(rows, "time timestamp_ntz, x double, y double, snow_depth double")
    got = {r.winter: tuple(r)[3:] for r in seasons.winters(daily).collect()}
    assert got == {
        1998: (1, dt.date(1999, 8, 31), dt.date(1999, 8, 31), 1),
        1999: (4, dt.date(1999, 9, 1), dt.date(1999, 12, 5), 3),
        2000: (0, None, None, 0),
    }


def test_winters_shuffle_spans_of_days_and_not_days(spark):
    days = spark.sql("SELECT explode(sequence(date'2001-09-01', date'2002-08-31')) AS day")
    # A made-up winter of 365 depths falls into seven spans of 64 days.
    daily = days.selectExpr("CAST(day AS timestamp_ntz) AS time", "1.0D AS x", "2.0D AS y", "9.0D AS snow_depth")
    got = seasons.winters(daily.repartition(2))
    assert [r.longest_cover for r in got.collect()] == [365]
    plan = got._jdf.queryExecution().executedPlan()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan.toString())
    assert "Window" not in plan.toString()
    assert shuffles and all("day" not in keys and "date" not in keys for keys in shuffles)
