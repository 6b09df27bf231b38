"""Queries that summarise stored series, cells and points, each against plain SQL over the same rows."""

from __future__ import annotations

import statistics

import pytest

from gridclimate.plans import cells, outlook, regions

DECADE = "CAST(year - year % 10 AS INTEGER)"


def change(source: str, keys: str, first: str, second: str, extra: str = "") -> str:
    """Period means compared, not rounded."""
    return f"""
    SELECT {keys}, {extra} b2 - b1, CASE WHEN b1 <> 0 THEN b2 / b1 WHEN b2 > 0 THEN 'inf'::DOUBLE WHEN b2 < 0 THEN '-inf'::DOUBLE END
    FROM (SELECT {keys}, avg(value) FILTER (year BETWEEN {first}) AS b1, avg(value) FILTER (year BETWEEN {second}) AS b2
          FROM {source} WHERE year BETWEEN {first} OR year BETWEEN {second} GROUP BY ALL)"""


NATIONAL = "(SELECT type, year, avg(value) AS value FROM series GROUP BY ALL)"
ON_LAND = "(SELECT m.* FROM metrics m SEMI JOIN land l ON m.x = l.x AND m.y = l.y)"
OLD, NEW = "1960 AND 1969", "2013 AND 2022"
NORMAL_OLD, NORMAL_NEW = "1961 AND 1990", "1991 AND 2020"


def test_positions_follow_the_change(spark, sf01):
    changes = [r for r in regions.region_changes(spark, sf01).collect() if r.diff_abs is not None]
    ranking = {(r.type, r.position): r.code for r in regions.region_change_ranking(spark, sf01).collect()}
    expected = {}
    for kind in {r.type for r in changes}:
        own = sorted((r for r in changes if r.type == kind), key=lambda r: (-r.diff_abs, r.code))
        expected.update({(kind, i + 1): r.code for i, r in enumerate(own)})
    assert ranking == expected


def test_nearest_present_climate(spark, sf01):
    rows = outlook.region_outlook(spark, sf01).collect()
    normals, futures = {}, {}
    for r in rows:
        normals.setdefault(r.region_code, {})[r.type] = r.normal
        if r.area is not None:
            futures.setdefault((r.region_code, r.scenario), {})[r.type] = r.outlook
    normals = {k: v for k, v in normals.items() if len(v) == 2 and None not in v.values()}
    spread = {t: statistics.pstdev(v[t] for v in normals.values()) for t in outlook.TYPES}
    got = {(r.region_code, r.scenario): r for r in outlook.climate_analogues(spark, sf01).collect()}
    for key, future in futures.items():
        if len(future) < 2 or None in future.values():
            assert key not in got
            continue
        distances = {
            code: sum(((future[t] - n[t]) / spread[t]) ** 2 for t in outlook.TYPES if spread[t]) ** 0.5 for code, n in normals.items()
        }
        nearest = min(distances.values())
        assert got[key].analogue_code == min(c for c, d in distances.items() if d < nearest + 1e-9)
        assert got[key].distance == pytest.approx(nearest)
