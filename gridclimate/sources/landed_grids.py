"""Rows of binary grid files that were landed as table rows with their whole content.

The task that reads a file only cuts it into blocks of time steps, still
packed, and checks that it is complete. The blocks are dealt to all tasks,
which decode them into one row per time step and grid point in batches of
bounded size. A file is thus decoded by many tasks, and what is shuffled is a
few bytes a value.
"""

from __future__ import annotations

import io
import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.functions.text import base_name
from gridclimate.sources.grids import SNOW_VALUES, WEATHER_VALUES
from gridclimate.sources.netcdf import NC_TYPES, decode, decode_times, parse_header, read_slab
from gridclimate.sources.tables import read_table

BLOCK_VALUES = 500_000
BATCH_ROWS = 100_000
BLOCKS = "file_name string, first_step long, time binary, x binary, y binary, coding string, packed array<binary>"
CODING_ATTRIBUTES = ("_FillValue", "missing_value", "scale_factor", "add_offset")


def open_grid(name: str, content: bytes, variables: list[str]) -> dict:
    """The header of a grid file, with the names of its axes; raises if the file is cut off or lacks a variable."""
    try:
        header = parse_header(content)
    except (struct.error, IndexError, ValueError) as error:
        raise ValueError(f"{name} cannot be read: {error}") from error
    dims = header["dims"]
    for var in header["vars"].values():
        shape = [dims[d][1] for d in var["dims"]]
        size = np.dtype(NC_TYPES[var["type"]]).itemsize * int(np.prod([n for n in shape if n] or [1]))
        steps = header["numrecs"] - 1 if 0 in shape else 0
        if var["begin"] + steps * header["recsize"] + size > len(content) and steps >= 0:
            raise ValueError(f"{name} is cut off")
    missing = [v for v in ("time", *variables) if v not in header["vars"]]
    if missing:
        raise ValueError(f"{name} has no variable {', '.join(missing)}")
    _, header["y"], header["x"] = (dims[d][0] for d in header["vars"][variables[0]]["dims"])
    return header


def grid_blocks(name: str, content: bytes, variables: list[str]) -> Iterator[tuple]:
    """The file cut into blocks of time steps, in the columns of ``BLOCKS``."""
    header = open_grid(name, content, variables)
    file = io.BytesIO(content)
    axes = [read_slab(file, header, header[axis]).astype("<f8") for axis in ("x", "y")]
    times = decode_times(read_slab(file, header, "time"), header["vars"]["time"]["attrs"]["units"])
    # The file may keep its axes in either order.
    x_last = "x" in header["x"].lower()
    coding = []
    for v in variables:
        attrs = header["vars"][v]["attrs"]
        known = {key: np.asarray(attrs[key]).tolist() for key in CODING_ATTRIBUTES if key in attrs}
        coding.append([NC_TYPES[header["vars"][v]["type"]], known])
    if not x_last:
        axes.reverse()
    steps = max(1, BLOCK_VALUES // max(1, len(axes[0]) * len(axes[1])))
    for first in range(0, len(times), steps):
        packed = [read_slab(file, header, v, first, first + steps).tobytes() for v in variables]
        some = times[first : first + steps].astype("<i8")
        yield name, first, some.tobytes(), axes[0].tobytes(), axes[1].tobytes(), json.dumps([x_last, coding]), packed


def block_rows(time: bytes, x: bytes, y: bytes, coding: str, packed: list[bytes]) -> Iterator[tuple]:
    """(times, x, y, values of each variable) of a block, in pieces of bounded length."""
    x_last, codings = json.loads(coding)
    times, xs, ys = np.frombuffer(time, "<i8"), np.frombuffer(x, "<f8"), np.frombuffer(y, "<f8")
    raw = [np.frombuffer(data, dtype) for data, (dtype, _) in zip(packed, codings)]
    inner = len(xs) * len(ys)
    for start in range(0, len(times) * inner, BATCH_ROWS):
        at = np.arange(start, min(start + BATCH_ROWS, len(times) * inner))
        step, place = np.divmod(at, inner)
        slow, fast = np.divmod(place, len(xs) if x_last else len(ys))
        i, j = (fast, slow) if x_last else (slow, fast)
        yield times[step], xs[i], ys[j], [decode(r[at], attrs) for r, (_, attrs) in zip(raw, codings)]


def read_grid_contents(files: DataFrame, variables: list[str]) -> DataFrame:
    """(file_name, time, x, y, variables...) of files given as (file_name, content).

    Axes may be called x and y in either case and run either way. Missing
    values are null. A file that is cut off or lacks a variable stops the job.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in BLOCKS.split(", ")]
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                for block in grid_blocks(name, content.as_py(), variables):
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in block], names)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                name, _, *block = (column[row].as_py() for column in batch.columns)
                for time, x, y, values in block_rows(*block):
                    arrays = [pa.array([name] * len(time)), pa.array(time.view("M8[us]")), pa.array(x), pa.array(y)]
                    arrays += [pa.array(v, mask=np.isnan(v)) for v in values]
                    yield pa.RecordBatch.from_arrays(arrays, ["file_name", "time", "x", "y", *variables])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = files.select("file_name", "content").mapInArrow(cut, BLOCKS).repartition(parts, "file_name", "first_step")
    schema = "file_name string, time timestamp_ntz, x double, y double, " + ", ".join(f"{v} double" for v in variables)
    return blocks.mapInArrow(unpack, schema)


def landed_grid_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decoded rows of the landed weather files and snow files; re-issued and unfinished files are left out."""
    files = read_table(spark, data_dir, "grid_files").select(base_name("path").alias("file_name"), "content")
    used = files.where(F.col("file_name").endswith(".nc") & ~F.col("file_name").contains("_fixed"))
    snow = F.col("file_name").startswith("sd_")
    return read_grid_contents(used.where(~snow), WEATHER_VALUES), read_grid_contents(used.where(snow), SNOW_VALUES)
