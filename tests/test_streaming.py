"""Streaming jobs end with the same tables as the batch jobs, whatever the batching."""

from __future__ import annotations

from pathlib import Path

import pytest
from helpers import approx_equal_rows, rows_of
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridclimate.plans import grids, regions
from gridclimate.schemas import GRID_SNOW, GRID_WEATHER
from gridclimate.session import work_dir
from gridclimate.sources.tables import read_table
from gridclimate.streaming import grids as streams


def land_in_pieces(spark, src, folder, name, schema, pieces=4):
    """Split a table into files arriving out of order, repeats of the last delivery landing last."""
    df = read_table(spark, src, name)
    with_piece = df.withColumn("piece", F.pmod(F.hash("time", *[c for c in df.columns if c in ("X", "x")]), F.lit(pieces)))
    for i in reversed(range(pieces)):
        with_piece.where(F.col("piece") == i).drop("piece").coalesce(1).write.mode("overwrite").parquet(f"{folder}/p{i}")
    repeats = df.where(F.col("file_name").contains("2026")).limit(50)
    repeats.coalesce(1).write.mode("overwrite").parquet(f"{folder}/late")
    return folder


def flatten(spark, folder, name, out):
    """Copy the pieces into one landing folder named like the table's files."""
    import glob
    import os
    import shutil

    os.makedirs(out, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(f"{folder}/*/part-*.parquet"))):
        shutil.copy(f, f"{out}/{name}_{i:03d}.parquet")
    return out


def test_streamed_yearly_metrics_equal_batch(spark, sf0001, tmp_path):
    w = land_in_pieces(spark, sf0001, str(tmp_path / "w"), "grid_weather", GRID_WEATHER)
    s = land_in_pieces(spark, sf0001, str(tmp_path / "s"), "grid_snow", GRID_SNOW)
    landing = str(tmp_path / "landing")
    flatten(spark, w, "grid_weather", landing)
    flatten(spark, s, "grid_snow", landing)
    out = streams.maintain_yearly_metrics(spark, landing, str(tmp_path / "state"), max_files=1)
    assert approx_equal_rows(rows_of(out), rows_of(grids.yearly_metrics_frame(spark, sf0001)))


def test_streamed_clean_weather_restart(spark, sf0001, tmp_path):
    w = land_in_pieces(spark, sf0001, str(tmp_path / "w"), "grid_weather", GRID_WEATHER)
    landing = flatten(spark, w, "grid_weather", str(tmp_path / "landing"))
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    streams.land_clean_weather(spark, landing, table, cp, max_files=2)
    # A restart from the same checkpoint finds nothing new and changes nothing.
    streams.land_clean_weather(spark, landing, table, cp, max_files=2)
    got = streams.read_daily(spark, table, streams.DAILY_WEATHER).select("time", "x", "y", "tg", "rr")
    assert approx_equal_rows(rows_of(got), rows_of(grids.clean_weather_frame(spark, sf0001)))


def test_landing_a_batch_keeps_no_second_copy_of_it(spark, sf0001, tmp_path):
    copies = Path(work_dir(spark).removeprefix("file:"))
    before = set(copies.glob("rdd-*"))
    streams.land_clean_weather(spark, sf0001, str(tmp_path / "table"), str(tmp_path / "progress"))
    assert set(copies.glob("rdd-*")) == before


def test_streamed_day_snapshot_equals_batch(spark, sf0001):
    got = streams.streamed_day_snapshot(spark, sf0001)
    assert approx_equal_rows(rows_of(got), rows_of(regions.day_snapshot_frame(spark, sf0001)))


def test_stream_reads_table_folders_and_keeps_its_progress(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "grid_snow").repartition(3).write.parquet(f"{tmp_path}/in/grid_snow.parquet")
    for name in ("population_grid", "municipalities"):
        read_table(spark, sf0001, name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    read_table(spark, sf0001, "grid_weather").write.parquet(f"{tmp_path}/in/grid_weather.parquet")
    expected = rows_of(regions.day_snapshot_frame(spark, sf0001))
    for _ in range(2):
        got = streams.maintain_day_snapshot(spark, f"{tmp_path}/in", f"{tmp_path}/state")
        assert approx_equal_rows(rows_of(got), expected)


def test_a_stop_between_the_writes_of_a_batch_loses_nothing(spark, sf0001, tmp_path, monkeypatch):
    read_table(spark, sf0001, "grid_weather").write.parquet(f"{tmp_path}/in/grid_weather.parquet")
    table, progress = f"{tmp_path}/table", f"{tmp_path}/progress"
    append = streams.append_new_steps

    def stopped(*args):
        append(*args)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(streams, "append_new_steps", stopped)
    with pytest.raises(StreamingQueryException):
        streams.land_clean_weather(spark, f"{tmp_path}/in", table, progress)
    monkeypatch.setattr(streams, "append_new_steps", append)
    streams.land_clean_weather(spark, f"{tmp_path}/in", table, progress)
    got = streams.read_daily(spark, table, streams.DAILY_WEATHER).select("time", "x", "y", "tg", "rr")
    assert approx_equal_rows(rows_of(got), rows_of(grids.clean_weather_frame(spark, sf0001)))
