"""Helpers to compare results with SQL over the same tables."""

from __future__ import annotations

import duckdb

TABLES = [
    "grid_weather",
    "grid_snow",
    "population_grid",
    "municipalities",
    "land_areas",
    "projection_areas",
    "projection_responses",
    "anomaly_files",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def approx_equal_rows(a: list[tuple], b: list[tuple], tol: float = 1e-9) -> bool:
    """Order-insensitive comparison with a float tolerance."""
    if len(a) != len(b):
        return False

    def key(r):
        return tuple((0, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in r)

    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not (u == v or abs(u - v) <= tol * max(1.0, abs(u), abs(v))):
                    return False
            elif u != v:
                return False
    return True
