"""Map layers: centroids, sample points, boundaries and their web coordinates.

Geometry stays in the working plane (UTM zone 33 north) except where a layer
is published in longitude and latitude, which is converted with the
Transverse Mercator series column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.functions.crs import utm_to_lonlat
from gridclimate.functions.geometry import clean_ring, round_geometry
from gridclimate.functions.text import pad_code
from gridclimate.operators.measure import polygon_centroids
from gridclimate.operators.repair import valid_polygons
from gridclimate.plans import cells
from gridclimate.schemas import GEOM
from gridclimate.session import fresh_path, store_and_reload
from gridclimate.sinks.files import geometry_json, write_geojson_features
from gridclimate.sources.tables import read_table

WORKING_SRID = 25833
WEB_SRID = 4326

# Sample points around each top cell: distances in metres, and bearings in
# degrees counted anticlockwise from east with their labels.
SAMPLE_DISTANCES_M = [5000, 10000, 20000]
SAMPLE_BEARINGS = [(0, "right"), (90, "top"), (180, "left"), (270, "bottom")]


def with_lonlat(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    lon, lat = utm_to_lonlat(F.col(x), F.col(y))
    return df.withColumn("lon", lon).withColumn("lat", lat)


def region_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area centroid and net area of each municipality boundary."""
    munis = cells.municipality_areas(spark, data_dir).select("region_code", "omrade")
    return polygon_centroids(munis, ["region_code"], "omrade").select("region_code", "x", "y", "area")


def _cell_centroids(ranked: DataFrame) -> DataFrame:
    c = polygon_centroids(ranked.select("cell_id", "geom"), ["cell_id"], "geom").select(
        "cell_id", F.col("x").alias("cx"), F.col("y").alias("cy")
    )
    return ranked.drop("geom").join(c, "cell_id")


def central_points_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    top = cells.ranked_cells_stage(spark, data_dir).where(F.col("rank") == 1)
    top = _cell_centroids(top)
    centroid = top.select(
        "region_code",
        "region_name",
        F.lit("centroid").alias("point_type"),
        F.lit(None).cast("int").alias("distance"),
        F.lit(None).cast("int").alias("bearing"),
        F.col("population").cast("int").alias("population"),
        F.col("cell_id"),
        F.col("cx").alias("x"),
        F.col("cy").alias("y"),
    )
    offsets = F.array(
        *[
            F.struct(F.lit(d).alias("distance"), F.lit(a).alias("bearing"), F.lit(f"{d // 1000}km:{label}").alias("point_type"))
            for d in SAMPLE_DISTANCES_M
            for a, label in SAMPLE_BEARINGS
        ]
    )
    moved = top.select("region_code", "region_name", "cx", "cy", F.inline(offsets)).select(
        "region_code",
        "region_name",
        "point_type",
        F.col("distance").cast("int").alias("distance"),
        F.col("bearing").cast("int").alias("bearing"),
        F.lit(None).cast("int").alias("population"),
        F.lit(None).cast("string").alias("cell_id"),
        (F.col("cx") + F.col("distance") * F.cos(F.radians("bearing"))).alias("x"),
        (F.col("cy") + F.col("distance") * F.sin(F.radians("bearing"))).alias("y"),
    )
    return centroid.unionByName(moved)


def central_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid of each municipality's top cell plus twelve offset sample points, stored."""
    return store_and_reload(central_points_frame(spark, data_dir), spark, "central_points")


def top_cell_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's most populated cell, srid 25833, five coordinate decimals."""
    top = cells.ranked_cells_stage(spark, data_dir).where(F.col("rank") == 1)
    out = top.select(
        "population", "cell_id", "region_code", "region_name", round_geometry(F.col("geom"), 5, WORKING_SRID).alias("geom")
    )
    write_geojson_features(out, fresh_path(spark, "top_cell_layer"), geometry_json("geom"), ["population", "cell_id", "region_code", "region_name"], WORKING_SRID)
    return out


def top10_centroids_wgs84(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Longitude and latitude of the centroids of each municipality's k most populated cells."""
    top = _cell_centroids(cells.ranked_cells_stage(spark, data_dir).where(F.col("rank") <= k))
    return with_lonlat(top, "cx", "cy").select("population", "cell_id", "region_code", "region_name", "rank", "lon", "lat")


def boundary_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality boundaries with padded code and the whole name list, srid 25833."""
    m = read_table(spark, data_dir, "municipalities").dropDuplicates()
    out = m.select(
        pad_code("kommunenummer").alias("region_code"),
        F.col("navn").alias("region_names"),
        round_geometry(F.col("omrade"), 5, WORKING_SRID).alias("geom"),
    )
    write_geojson_features(out, fresh_path(spark, "boundary_layer"), geometry_json("geom"), ["region_code", "region_names"], WORKING_SRID)
    return out


def sample_points_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen sample points of every municipality in longitude and latitude."""
    pts = central_points_frame(spark, data_dir)
    out = with_lonlat(pts).select("region_code", "region_name", "point_type", "distance", "bearing", "lon", "lat")
    point = F.struct(F.lit("Point").alias("type"), F.array("x", "y").alias("coordinates"))
    write_geojson_features(pts, fresh_path(spark, "sample_points_utm"), point, ["region_code", "region_name", "point_type", "distance", "bearing"], WORKING_SRID)
    web = F.struct(F.lit("Point").alias("type"), F.array(F.round("lon", 5), F.round("lat", 5)).alias("coordinates"))
    write_geojson_features(
        with_lonlat(pts), fresh_path(spark, "sample_points_wgs84"), web, ["region_code", "region_name", "point_type", "distance", "bearing"], WEB_SRID
    )
    return out


def reproject_boundaries_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored boundary vertex with its position and its longitude and latitude."""
    m = cells.municipality_areas(spark, data_dir).select("region_code", "omrade")
    parts = m.select("region_code", F.posexplode("omrade.parts").alias("part", "rings"))
    rings = parts.select("region_code", "part", F.posexplode("rings").alias("ring", "verts"))
    verts = rings.select("region_code", "part", "ring", F.posexplode("verts").alias("vertex", "v"))
    out = with_lonlat(verts.select("region_code", "part", "ring", "vertex", F.col("v.x").alias("x"), F.col("v.y").alias("y")))
    return out.select(
        "region_code",
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("vertex").cast("int"),
        "lon",
        "lat",
    )


def _repair(geom: F.Column) -> F.Column:
    """Rings de-duplicated and closed, short rings dropped, parts without a shell dropped."""

    def part_fix(p):
        fixed = F.transform(p, lambda r: clean_ring(r))
        return F.struct(
            (F.size(F.get(fixed, 0)) >= 4).alias("ok"),
            F.filter(fixed, lambda r: F.size(r) >= 4).alias("rings"),
        )

    checked = F.transform(geom["parts"], part_fix)
    kept = F.transform(F.filter(checked, lambda p: F.coalesce(p["ok"], F.lit(False))), lambda p: p["rings"])
    return F.struct(F.lit(WORKING_SRID).alias("srid"), kept.alias("parts")).cast(GEOM)


def clean_boundaries_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "municipalities").dropDuplicates()
    fixed = m.select("kommunenummer", "omrade", F.when(F.col("omrade").isNotNull(), _repair(F.col("omrade"))).alias("geom"))
    reason = (
        F.when(F.col("omrade").isNull(), F.lit("missing_geometry"))
        .when(F.size("geom.parts") == 0, F.lit("no_valid_shell"))
    )
    return fixed.withColumn("reason", reason).withColumn(
        "repaired", F.col("geom.parts") != F.col("omrade.parts")
    )


def clean_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed, de-duplicated multipolygons; rows that cannot be repaired go to a rejects table."""
    checked = store_and_reload(clean_boundaries_frame(spark, data_dir), spark, "boundary_repairs")
    rejects = checked.where(F.col("reason").isNotNull()).select("kommunenummer", "reason", "omrade")
    store_and_reload(rejects, spark, "boundary_rejects")
    return checked.where(F.col("reason").isNull()).select("kommunenummer", "geom", F.col("repaired").cast("boolean"))


def valid_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every municipality boundary as a valid multipolygon, self-crossing rings included.

    Municipalities without a shape or without area go to a rejects table.
    """
    m = read_table(spark, data_dir, "municipalities").select("kommunenummer", "omrade").dropDuplicates()
    found = store_and_reload(valid_polygons(m, "kommunenummer", "omrade"), spark, "valid_boundaries")
    reason = F.when(F.col("omrade").isNull(), "missing_geometry").otherwise("no_area")
    rejects = m.join(found, "kommunenummer", "left_anti").select("kommunenummer", reason.alias("reason"))
    store_and_reload(rejects, spark, "invalid_boundaries")
    geom = F.struct(F.lit(WORKING_SRID).alias("srid"), "parts").cast(GEOM)
    return found.select("kommunenummer", geom.alias("geom"), F.size("parts").alias("part_count"), "area")


def lonlat_geometry(geom: F.Column) -> F.Column:
    """A geometry with its vertices as longitude and latitude."""

    def vertex(p: F.Column) -> F.Column:
        lon, lat = utm_to_lonlat(p["x"], p["y"])
        return F.struct(F.round(lon, 7).alias("x"), F.round(lat, 7).alias("y"))

    parts = F.transform(geom["parts"], lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))
    return F.when(geom.isNotNull(), F.struct(F.lit(WEB_SRID).alias("srid"), parts.alias("parts")))


def map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven map layers and return (layer, srid, features) for each."""
    ranked = cells.ranked_cells_stage(spark, data_dir)
    pts = central_points(spark, data_dir)
    base = "map_layers"
    props_cell = ["population", "cell_id", "region_code", "region_name"]
    top = ranked.where(F.col("rank") == 1).withColumn("geom", round_geometry(F.col("geom"), 5, WORKING_SRID))
    layers: list[tuple[str, int, DataFrame, F.Column, list[str]]] = []
    layers.append(("top_cells_utm33", WORKING_SRID, top, geometry_json("geom"), props_cell))
    top_web = ranked.where(F.col("rank") == 1).withColumn("geom", lonlat_geometry(F.col("geom")))
    web_point = F.struct(F.lit("Point").alias("type"), F.array(F.round("lon", 5), F.round("lat", 5)).alias("coordinates"))
    layers.append(("top_cells_wgs84", WEB_SRID, top_web, geometry_json("geom"), props_cell))
    all_cells = ranked.withColumn("geom", round_geometry(F.col("geom"), 5, WORKING_SRID))
    layers.append(("ranked_cells_utm33", WORKING_SRID, all_cells, geometry_json("geom"), props_cell + ["rank"]))
    top10 = with_lonlat(_cell_centroids(ranked.where(F.col("rank") <= 10)), "cx", "cy")
    layers.append(("top10_centroids_wgs84", WEB_SRID, top10, web_point, props_cell + ["rank"]))
    bounds = read_table(spark, data_dir, "municipalities").dropDuplicates().select(
        pad_code("kommunenummer").alias("region_code"), F.col("navn").alias("region_names"),
        round_geometry(F.col("omrade"), 5, WORKING_SRID).alias("geom"),
    )
    layers.append(("boundaries_utm33", WORKING_SRID, bounds, geometry_json("geom"), ["region_code", "region_names"]))
    utm_point = F.struct(F.lit("Point").alias("type"), F.array(F.round("x", 5), F.round("y", 5)).alias("coordinates"))
    props_pts = ["region_code", "region_name", "point_type", "distance", "bearing"]
    layers.append(("sample_points_utm33", WORKING_SRID, pts, utm_point, props_pts))
    layers.append(("sample_points_wgs84", WEB_SRID, with_lonlat(pts), web_point, props_pts))
    root = fresh_path(spark, base)
    counts = []
    for name, srid, df, geometry, props in layers:
        path = f"{root}/{name}"
        write_geojson_features(df, path, geometry, props, srid)
        written = spark.read.text(path).where(F.ltrim(F.col("value"), F.lit(",")).startswith('{"type":"Feature",'))
        counts.append(written.agg(F.count("*").cast("long").alias("features")).select(
            F.lit(name).alias("layer"), F.lit(srid).alias("srid"), "features"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
