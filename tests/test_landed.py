"""Files landed as table rows: grid files and map layers built here, and what the jobs make of them."""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest

from gridclimate.functions.geometry import expect_srid
from gridclimate.sources import landed_grids
from gridclimate.sources.grids import tag_rows


def _text(value: str) -> bytes:
    data = value.encode()
    return struct.pack(">i", len(data)) + data + bytes(-len(data) % 4)


def grid_file(times: list, xs: list, ys: list, values: dict, x_name: str = "X", y_name: str = "Y", unlimited: bool = True, units: str = "days since 1900-01-01") -> bytes:
    """A classic NetCDF file; ``values`` maps each variable to (16-bit numbers by time, y and x, attributes)."""
    variables = {"time": ([0], np.array(times, ">f8"), {"units": units}), y_name: ([1], np.array(ys, ">f8"), {}), x_name: ([2], np.array(xs, ">f8"), {})}
    variables |= {name: ([0, 1, 2], np.array(numbers, ">i2"), attrs) for name, (numbers, attrs) in values.items()}

    def attributes(attrs: dict) -> bytes:
        out = struct.pack(">ii", 12, len(attrs)) if attrs else bytes(8)
        for key, value in attrs.items():
            if isinstance(value, str):
                out += _text(key) + struct.pack(">i", 2) + _text(value)
            elif isinstance(value, int):
                out += _text(key) + struct.pack(">iih2x", 3, 1, value)
            else:
                out += _text(key) + struct.pack(">iid", 6, 1, value)
        return out

    def header(begins: list[int]) -> bytes:
        out = b"CDF\x01" + struct.pack(">iii", len(times) if unlimited else 0, 10, 3)
        for name, size in (("time", 0 if unlimited else len(times)), (y_name, len(ys)), (x_name, len(xs))):
            out += _text(name) + struct.pack(">i", size)
        out += bytes(8) + struct.pack(">ii", 11, len(variables))
        for (name, (dims, data, attrs)), begin in zip(variables.items(), begins):
            size = data.nbytes // (len(times) if unlimited and dims[0] == 0 else 1)
            kind = {">f8": 6, ">i2": 3}[data.dtype.str]
            out += _text(name) + struct.pack(f">{len(dims) + 1}i", len(dims), *dims) + attributes(attrs)
            out += struct.pack(">iii", kind, size + -size % 4, begin)
        return out

    at, begins = len(header([0] * len(variables))), []
    fixed, records = [], []
    for dims, data, _ in variables.values():
        (records if unlimited and dims[0] == 0 else fixed).append(data)
    places = {}
    for data in fixed:
        places[id(data)], at = at, at + data.nbytes + -data.nbytes % 4
    for data in records:
        size = data.nbytes // len(times)
        places[id(data)], at = at, at + size + -size % 4
    begins = [places[id(data)] for _, data, _ in variables.values()]
    out = header(begins) + b"".join(data.tobytes() + bytes(-data.nbytes % 4) for data in fixed)
    for step in range(len(times) if unlimited else 0):
        for data in records:
            out += data[step : step + 1].tobytes() + bytes(-data[step].nbytes % 4)
    return out


WEATHER = {
    "tg": ([[[10, -1, 30]], [[40, 50, 60]]], {"_FillValue": -1, "scale_factor": 0.1, "add_offset": 5.0}),
    "rr": ([[[0, 1, 2]], [[3, 4, 5]]], {"_FillValue": 0}),
}


def files(spark, contents: dict[str, bytes]):
    return spark.createDataFrame(list(contents.items()), "file_name string, content binary")


@pytest.mark.parametrize("unlimited", [True, False])
def test_grid_contents_are_decoded(spark, monkeypatch, unlimited):
    monkeypatch.setattr(landed_grids, "BLOCK_VALUES", 3)
    content = grid_file([43464, 43465.25], [500, 1500, 2500], [700], WEATHER, unlimited=unlimited)
    found = landed_grids.read_grid_contents(files(spark, {"w_2019.nc": content}), ["tg", "rr"]).orderBy("time", "x").collect()
    assert [(str(r.time), r.x, r.y) for r in found][::3] == [("2019-01-01 00:00:00", 500.0, 700.0), ("2019-01-02 06:00:00", 500.0, 700.0)]
    assert [r.tg for r in found] == pytest.approx([6.0, None, 8.0, 9.0, 10.0, 11.0])
    assert [r.rr for r in found] == [None, 1.0, 2.0, 3.0, 4.0, 5.0]


def test_grid_blocks_and_batches_are_bounded(monkeypatch):
    monkeypatch.setattr(landed_grids, "BLOCK_VALUES", 10)
    monkeypatch.setattr(landed_grids, "BATCH_ROWS", 4)
    numbers = np.arange(7 * 2 * 3).reshape(7, 2, 3)
    content = grid_file(list(range(7)), [1, 2, 3], [9, 8], {"snow_depth": (numbers, {})}, "x", "y", units="hours since 1970-01-01")
    blocks = list(landed_grids.grid_blocks("sd_1970.nc", content, ["snow_depth"]))
    pieces = [piece for _, _, *block in blocks for piece in landed_grids.block_rows(*block)]
    assert len(blocks) == 7 and max(len(time) for time, *_ in pieces) == 4
    assert np.concatenate([values[0] for *_, values in pieces]).tolist() == numbers.ravel().tolist()


def test_unusable_grid_files_stop_the_job():
    content = grid_file([0, 1], [500, 1500, 2500], [700], WEATHER)
    for broken, why in ((content[:-9], "cut off"), (content[:100], "cannot be read"), (b"", "cannot be read")):
        with pytest.raises(ValueError, match=why):
            list(landed_grids.grid_blocks("w_2019.nc", broken, ["tg", "rr"]))
    with pytest.raises(ValueError, match="no variable snow_depth"):
        list(landed_grids.grid_blocks("sd_2019.nc", content, ["snow_depth"]))


SQUARE = '<gml:Polygon srsName="urn:ogc:def:crs:EPSG::{srid}"><gml:exterior><gml:LinearRing><gml:posList>{x} 0 {x}.5 0\n{x}.5 1 {x} 0</gml:posList></gml:LinearRing></gml:exterior></gml:Polygon>'


def gml(tag: str, *features: str) -> bytes:
    body = "".join(f'<gml:featureMember><app:{tag} gml:id="{i}">{f}</app:{tag}></gml:featureMember>\n' for i, f in enumerate(features))
    return f'<?xml version="1.0"?><c xmlns:gml="g" xmlns:app="a">{body}</c>'.encode()


def test_guards_stop_jobs_that_read_wrong_inputs(spark):
    shape = spark.range(1).selectExpr("named_struct('srid', 4326, 'parts', array(array(array(named_struct('x', 1D, 'y', 2D))))) AS geom")
    with pytest.raises(Exception, match="coordinate system 25833 expected, found 4326"):
        shape.select(expect_srid("geom", 25833, "municipalities")).collect()
    assert shape.select(expect_srid("geom", 4326, "x").alias("g")).first().g.srid == 4326
    daily = spark.sql("SELECT 'grid.nc' AS file_name, TIMESTAMP_NTZ '2020-01-01' AS time, 1D AS x, 1D AS y, 2D AS tg")
    with pytest.raises(Exception, match="no year before .nc in the file name grid.nc"):
        tag_rows(daily, "x", "y", ["tg"]).collect()
