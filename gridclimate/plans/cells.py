"""Population cells and municipalities: overlaps, exclusive cells and ranking.

A populated 1 km cell belongs to a municipality when its square and the
municipality's area share a point. Cells touching several municipalities
are dropped; the rest are ranked inside their municipality by population,
ties broken by cell id. Population cells (srid 32633) and boundaries (srid
25833) are both UTM zone 33 north and are compared as the same plane.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridclimate.functions.geometry import expect_srid, round_geometry
from gridclimate.functions.text import pad_code, preferred_name
from gridclimate.operators.spatial import points_in_polygons, polygons_intersect
from gridclimate.session import fresh_path, reuse_stage, store_and_reload
from gridclimate.sinks.files import geometry_json, write_geojson_features
from gridclimate.sources.tables import read_table

LAYER_SRID = BOUNDARY_SRID = 25833
CELL_SRID = 32633


def name_regions(municipalities: DataFrame) -> DataFrame:
    """Municipality rows with exact repeats removed; region_code and region_name added."""
    return municipalities.dropDuplicates().select(
        "kommunenummer",
        pad_code("kommunenummer").alias("region_code"),
        preferred_name("navn", "sprak").alias("region_name"),
        "navn",
        "sprak",
        expect_srid("omrade", BOUNDARY_SRID, "municipalities").alias("omrade"),
    )


def municipality_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct municipalities that have a boundary."""
    return name_regions(read_table(spark, data_dir, "municipalities")).where(F.col("omrade").isNotNull())


def countable_cells(population_grid: DataFrame) -> DataFrame:
    """Cells with a population count (suppressed cells dropped), renamed."""
    return population_grid.where(F.col("pop_tot").isNotNull()).select(
        F.col("ssbid_1000m").alias("cell_id"),
        F.col("pop_tot").alias("population"),
        F.col("pop_ave2").alias("average_age"),
        F.col("pop_mal").alias("population_male"),
        F.col("pop_fem").alias("population_female"),
        expect_srid("msgeometry", CELL_SRID, "population cells").alias("geom"),
    )


def populated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return countable_cells(read_table(spark, data_dir, "population_grid"))


def pair_cells(cells: DataFrame, munis: DataFrame) -> DataFrame:
    """(cell_id, kommunenummer, region_code, region_name, region_count) for every touching pair."""
    pairs = polygons_intersect(cells, ["cell_id"], "geom", munis, ["kommunenummer"], "omrade")
    with_attrs = pairs.join(munis.select("kommunenummer", "region_code", "region_name"), "kommunenummer")
    return with_attrs.withColumn("region_count", F.count("*").over(Window.partitionBy("cell_id")).cast("int"))


def cell_region_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every populated cell with every municipality it touches.

    Stored once per session and input state; ranking, overlaps, shared cells
    and region populations all read it.
    """

    def build() -> DataFrame:
        return pair_cells(populated_cells(spark, data_dir), municipality_areas(spark, data_dir))

    return reuse_stage(spark, "cell_region_pairs", data_dir, ["population_grid", "municipalities"], build)


def cell_region_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every populated cell with every municipality it touches and their number."""
    return cell_region_pairs(spark, data_dir).select("cell_id", "region_code", "region_count")


def rank_cells(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cells that touch one municipality only, ranked in it; keeps the cell geometry for later joins."""
    exclusive = pairs.where(F.col("region_count") == 1).select("cell_id", "region_code", "region_name")
    joined = exclusive.join(cells, "cell_id")
    # A region may hold a large share of all cells, so only cells of equal population are
    # numbered together, from the number of more populated cells in the region on.
    size = ["region_code", "population"]
    more = Window.partitionBy("region_code").orderBy(F.desc("population")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = joined.groupBy(*size).count().select(*size, F.coalesce(F.sum("count").over(more), F.lit(0)).alias("ahead"))
    position = F.row_number().over(Window.partitionBy(*size).orderBy("cell_id"))
    return joined.join(ahead, size).withColumn("rank", (F.col("ahead") + position).cast("int")).select(
        "cell_id",
        "region_code",
        "region_name",
        "population",
        "average_age",
        "population_male",
        "population_female",
        "rank",
        "geom",
    )


RANKED_COLUMNS = [
    "cell_id",
    "region_code",
    "region_name",
    "population",
    "average_age",
    "population_male",
    "population_female",
    "rank",
]


def ranked_cells_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked cells with geometry, stored once per input state as a stage table."""

    def build() -> DataFrame:
        return rank_cells(populated_cells(spark, data_dir), cell_region_pairs(spark, data_dir))

    return reuse_stage(spark, "ranked_cells", data_dir, ["population_grid", "municipalities"], build)


def ranked_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive populated cells with their municipality and population rank, also written as a map layer."""
    ranked = ranked_cells_stage(spark, data_dir)
    layer = ranked.withColumn("geom", round_geometry(F.col("geom"), 5, LAYER_SRID))
    write_geojson_features(layer, fresh_path(spark, "ranked_cells_layer"), geometry_json("geom"), RANKED_COLUMNS, LAYER_SRID)
    return ranked.select(*RANKED_COLUMNS)


def shared_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells touching two or more municipalities, with their sorted codes."""
    pairs = cell_region_pairs(spark, data_dir).where(F.col("region_count") >= 2)
    grouped = pairs.groupBy("cell_id").agg(
        F.count("*").cast("int").alias("region_count"),
        F.array_sort(F.collect_list("region_code")).alias("region_codes"),
    )
    pop = populated_cells(spark, data_dir).select("cell_id", "population")
    return grouped.join(pop, "cell_id").select("cell_id", "region_count", "region_codes", "population")


def region_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population of all touching cells and of exclusive cells per municipality."""
    pairs = cell_region_pairs(spark, data_dir).select("cell_id", "kommunenummer", "region_count")
    pop = populated_cells(spark, data_dir).select("cell_id", "population")
    per = pairs.join(pop, "cell_id").groupBy("kommunenummer").agg(
        F.sum("population").cast("long").alias("total_population"),
        F.count("*").cast("long").alias("cell_count"),
        F.sum(F.when(F.col("region_count") == 1, F.col("population"))).cast("long").alias("exclusive_population"),
        F.count_if(F.col("region_count") == 1).cast("long").alias("exclusive_cell_count"),
    )
    munis = municipality_areas(spark, data_dir).select("kommunenummer", "region_code").distinct()
    out = munis.join(per, "kommunenummer", "left")
    return out.select(
        "region_code",
        F.coalesce("total_population", F.lit(0)).cast("long").alias("total_population"),
        F.coalesce("cell_count", F.lit(0)).cast("long").alias("cell_count"),
        F.coalesce("exclusive_population", F.lit(0)).cast("long").alias("exclusive_population"),
        F.coalesce("exclusive_cell_count", F.lit(0)).cast("long").alias("exclusive_cell_count"),
    )


def region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded code, preferred Norwegian name and number of names per municipality."""
    m = read_table(spark, data_dir, "municipalities").dropDuplicates(["kommunenummer"])
    return m.select(
        pad_code("kommunenummer").alias("region_code"),
        preferred_name("navn", "sprak").alias("region_name"),
        F.size("navn").cast("int").alias("name_count"),
    )


def region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities with ranked cells: cell count, ranked population, top cell population."""
    r = ranked_cells_stage(spark, data_dir)
    return r.groupBy("region_code").agg(
        F.first("region_name").alias("region_name"),
        F.count("*").cast("long").alias("cell_count"),
        F.sum("population").cast("long").alias("population_total"),
        F.max(F.when(F.col("rank") == 1, F.col("population"))).cast("int").alias("top_population"),
    )


def top_k_cells(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most populated exclusive cells of each municipality."""
    r = ranked_cells_stage(spark, data_dir).where(F.col("rank") <= k)
    return r.select("cell_id", "region_code", "region_name", "population", "rank")


BOTH_GRIDS = ("grid_weather", "grid_snow")


def grid_points(spark: SparkSession, data_dir: str, grids: tuple[str, ...] = BOTH_GRIDS) -> DataFrame:
    """Distinct (x, y) over the rows of the chosen grids, re-issued files included.

    Stored once: the spatial joins read the points twice (their y values
    and the points themselves), and the scan behind them is the largest.
    """

    def build() -> DataFrame:
        # The weather grid names its axes X and Y; column names match in either case.
        points = [read_table(spark, data_dir, grid).select(F.col("x").alias("x"), F.col("y").alias("y")) for grid in grids]
        return reduce(DataFrame.unionByName, points).distinct()

    return reuse_stage(spark, "grid_points", data_dir, list(grids), build)


def cell_point_pairs(spark: SparkSession, data_dir: str, grids: tuple[str, ...] = BOTH_GRIDS) -> DataFrame:
    """(cell_id, region_code, region_name, rank, population, x, y) for points in or on ranked cells."""
    ranked = ranked_cells_stage(spark, data_dir)
    hits = points_in_polygons(grid_points(spark, data_dir, grids), ranked.select("cell_id", "geom"), ["cell_id"], "geom")
    attrs = ranked.select("cell_id", "region_code", "region_name", "rank", "population")
    return hits.join(attrs, "cell_id").select("cell_id", "region_code", "region_name", "rank", "population", "x", "y")


def cell_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid points in or on each ranked cell; a cell without points gives one NULL row."""
    ranked = ranked_cells_stage(spark, data_dir)
    pairs = cell_point_pairs(spark, data_dir).select("cell_id", "x", "y")
    cells = ranked.select("cell_id", "region_code", "rank")
    return cells.join(pairs, "cell_id", "left").select("cell_id", "region_code", "rank", "x", "y")


# DuckDB SQL stating what region_names returns (DuckDB lists are 1-based too).
REGION_NAMES_SQL = """
SELECT lpad(CAST(kommunenummer AS VARCHAR), 4, '0') AS region_code,
       CASE WHEN sprak[1] = 'nor' THEN navn[1] WHEN sprak[2] = 'nor' THEN navn[2] ELSE navn[1] END AS region_name,
       CAST(len(navn) AS INTEGER) AS name_count
FROM (SELECT DISTINCT kommunenummer, navn, sprak FROM municipalities) m
"""
