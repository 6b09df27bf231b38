"""Join helpers that decide replication from a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension that may be replicated to every executor. A row of the
# lookups joined this way is a few dozen bytes, so this stays well under the
# memory a broadcast may take.
BROADCAST_MAX_ROWS = 2_000_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: list[str] | str,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, replicating the dimension only when it is small.

    The dimension is counted first (it should be a stored stage table, so
    the count is cheap); above ``max_rows`` the join is left to Spark's
    planner, which shuffles both sides and lets AQE re-plan at run time.
    """
    n = dim.count()
    side = F.broadcast(dim) if n <= max_rows else dim
    return fact.join(side, on, how)
