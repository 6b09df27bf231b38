"""Numeric column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN means missing: turn it into NULL so thresholds and means skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def round_half_even(col: Column | str, decimals: int = 4) -> Column:
    """Scale by 10^decimals, round halves to even, unscale; -0.0 becomes 0.0.

    This is the rounding of array libraries (``rint(x * 10^d) / 10^d``);
    Spark's ``round`` and ``bround`` work in decimal and differ on near-ties.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator with the float rules of the published tables.

    A zero denominator gives signed infinity, 0/0 gives NULL, and a missing
    side gives NULL (Spark's ``/`` would raise under ANSI mode).
    """
    inf = F.lit(float("inf"))
    return (
        F.when(numerator.isNull() | denominator.isNull(), F.lit(None).cast("double"))
        .when((denominator == 0) & (numerator == 0), F.lit(None).cast("double"))
        .when((denominator == 0) & (numerator > 0), inf)
        .when((denominator == 0) & (numerator < 0), -inf)
        .otherwise(numerator / denominator)
    )


def diff_and_ratio(baseline: Column, latest: Column, decimals: int = 4) -> tuple[Column, Column]:
    """(latest - baseline, latest / baseline), both rounded half to even."""
    return (
        round_half_even(latest - baseline, decimals),
        round_half_even(ratio(latest, baseline), decimals),
    )


def ols_slope(x: str, y: str) -> Column:
    """Ordinary least-squares slope of y on x as one aggregate; NULL with < 2 distinct x."""
    return F.regr_slope(F.col(y), F.col(x))
