"""Geometry column expressions over the nested ``GEOM`` struct.

A geometry is ``STRUCT<srid, parts ARRAY<ARRAY<ARRAY<STRUCT<x, y>>>>>``:
part, ring, vertex; ring 0 of a part is its shell, later rings are holes.
These helpers work on one ring or one edge at a time, after the geometry has
been exploded into rows, so the heavy work stays in ordinary Spark rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridclimate.schemas import GEOM


def drop_repeats(ring: Column) -> Column:
    """Collapse consecutive repeated vertices."""
    return F.filter(ring, lambda v, i: (i == 0) | (v != F.get(ring, i - 1)))


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the last one differs."""
    first = F.get(ring, 0)
    last = F.get(ring, F.size(ring) - 1)
    return F.when((F.size(ring) > 0) & (first != last), F.concat(ring, F.array(first))).otherwise(ring)


def clean_ring(ring: Column) -> Column:
    """A ring read as closed, with consecutive repeated vertices ignored."""
    return close_ring(drop_repeats(ring))


def ring_edges(ring: Column) -> Column:
    """Array of edges (x1, y1, x2, y2) between consecutive vertices."""
    m = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, m),
        F.slice(ring, 2, m),
        lambda a, b: F.struct(
            a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
        ),
    )


def explode_rings(df: DataFrame, geom_col: str, keep: list[str]) -> DataFrame:
    """One row per ring: keep..., part, ring, verts (vertex array as stored)."""
    parts = df.select(*keep, F.posexplode(F.col(geom_col)["parts"]).alias("part", "rings"))
    return parts.select(*keep, "part", F.posexplode("rings").alias("ring", "verts"))


def explode_edges(df: DataFrame, geom_col: str, keep: list[str]) -> DataFrame:
    """One row per edge of every cleaned ring: keep..., part, ring, x1, y1, x2, y2."""
    rings = explode_rings(df, geom_col, keep)
    return rings.select(*keep, "part", "ring", F.inline(ring_edges(clean_ring(F.col("verts")))))


def round_geometry(geom: Column, decimals: int = 5, srid: int | None = None) -> Column:
    """Every coordinate rounded half-up to ``decimals``; optionally a new srid; NULL stays NULL."""

    def rnd(v: Column) -> Column:
        return F.struct(F.round(v["x"], decimals).alias("x"), F.round(v["y"], decimals).alias("y"))

    parts = F.transform(geom["parts"], lambda p: F.transform(p, lambda r: F.transform(r, rnd)))
    srid_col = F.lit(srid).cast("int") if srid is not None else geom["srid"]
    return F.when(geom.isNotNull(), F.struct(srid_col.alias("srid"), parts.alias("parts"))).cast(GEOM)


def set_srid(geom: Column, srid: int) -> Column:
    """The same coordinates labelled with another coordinate system."""
    return F.when(geom.isNotNull(), F.struct(F.lit(srid).cast("int").alias("srid"), geom["parts"].alias("parts"))).cast(
        GEOM
    )


def expect_srid(geom: Column | str, srid: int, what: str) -> Column:
    """The geometry itself; a row in another coordinate system, or in none, stops the job that reads it."""
    g = F.col(geom) if isinstance(geom, str) else geom
    found = F.coalesce(g["srid"].cast("string"), F.lit("unknown"))
    stop = F.raise_error(F.concat(F.lit(f"{what}: coordinate system {srid} expected, found "), found))
    return F.when(g.isNull() | g["srid"].eqNullSafe(F.lit(srid)), g).otherwise(stop.cast(GEOM))
