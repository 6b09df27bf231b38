"""Daily normals and surroundings against SQL and against a comparison of all points."""

from __future__ import annotations

import math
import random

from helpers import approx_equal_rows, duck, rows_of

from gridclimate.plans import grids, places, regions

DAY_NORMALS_SQL = f"""
WITH daily AS (
  SELECT time, x, y, 'temperature' AS type, tg AS value FROM ({grids.CLEAN_WEATHER_GRID_SQL}) a
  UNION ALL SELECT time, x, y, 'precipitation', rr FROM ({grids.CLEAN_WEATHER_GRID_SQL}) b
  UNION ALL SELECT time, x, y, 'snow_depth', snow_depth FROM ({grids.CLEAN_SNOW_GRID_SQL}) c),
dated AS (
  SELECT region_code, type, CAST(time AS DATE) AS date, first(value ORDER BY rank, x, y, time) AS value
  FROM daily JOIN lookup USING (x, y) WHERE value IS NOT NULL GROUP BY ALL)
SELECT region_code, type, month(date), day(date),
       avg(value) FILTER (WHERE year(date) BETWEEN 1991 AND 2020), count(*) FILTER (WHERE year(date) BETWEEN 1991 AND 2020),
       max(value), first(year(date) ORDER BY value DESC, date), min(value), first(year(date) ORDER BY value, date)
FROM dated GROUP BY ALL
"""


def test_day_normals_equal_sql(spark, sf001):
    con = duck(sf001)
    lookup = regions.region_point_lookup(spark, sf001).select("region_code", "rank", "x", "y").toPandas()
    con.register("lookup", lookup)
    expected = con.execute(DAY_NORMALS_SQL).fetchall()
    assert expected and approx_equal_rows(rows_of(places.day_normals(spark, sf001)), expected, 1e-6)


def test_day_normals_do_not_sort_daily_rows(spark, sf0001):
    plan = places.day_normals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    by_value = [line for line in plan.splitlines() if "Aggregate(" in line and "min_by(value#" in line]
    assert by_value and not any("SortAggregate" in line for line in by_value)


def test_nearest_points_equal_all_pairs(spark):
    draw = random.Random(4)
    points = {(draw.randrange(-40, 40) * 50.0, draw.randrange(-40, 40) * 50.0) for _ in range(300)}
    wanted = [(i, draw.randrange(-90, 90) * 25.0, draw.randrange(-90, 90) * 25.0) for i in range(300)]
    expected = []
    for i, px, py in wanted:
        away = {p: math.hypot(p[0] - px, p[1] - py) for p in points}
        least = min(away.values())
        if least <= 100:
            expected.append((i, px, py, *min(p for p in points if away[p] <= least + 0.001)))
    found = places.nearest_points(
        spark.createDataFrame(wanted, "id long, px double, py double"), spark.createDataFrame(list(points), "x double, y double"), 100.0
    )
    assert sorted(rows_of(found)) == expected
