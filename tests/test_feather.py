import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.feather as feather
from pyspark.sql import functions as F

from pitwall.plans import laps as lap_plan
from pitwall.plans.sinks import scan_lap_feather, season_sink, store_by_season
from pitwall.sources.feather import read_feather, write_feather

SCHEMA = "Season int, Driver string, LapTime bigint, Start timestamp_ntz, Fresh boolean"


def _rows():
    # Invented laps with a null season, a null driver, repeated rows and a missing time.
    t = dt.datetime(2024, 3, 2, 15, 0, 0)
    return [(2024, "AAA", 90_123_456, t, True), (2024, "AAA", 90_123_456, t, True),
            (2025, None, None, None, None), (None, "BBB", 88_000_001, t, False),
            (2025, "CCC", 91_000_000, t, False)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_round_trip_plain_and_partitioned(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    root = tempfile.mkdtemp(prefix="run-feather-")
    write_feather(df, f"{root}/plain")
    assert _same(read_feather(spark, f"{root}/plain", df.schema), df)
    write_feather(df, f"{root}/by_season", "Season")
    back = read_feather(spark, f"{root}/by_season", df.schema)
    assert _same(back, df)
    assert sorted(os.listdir(f"{root}/by_season")) == [
        "Season=2024", "Season=2025", "Season=__HIVE_DEFAULT_PARTITION__"]


def test_appending_adds_files(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    path = tempfile.mkdtemp(prefix="run-feather-") + "/t"
    write_feather(df, path)
    write_feather(df, path)
    assert read_feather(spark, path, df.schema).count() == 2 * df.count()
    assert not [n for n in os.listdir(path) if n.startswith("_attempt-")]


def test_reads_pandas_timedeltas_as_microseconds(spark):
    root = tempfile.mkdtemp(prefix="run-feather-")
    pdf = pd.DataFrame({"Driver": ["AAA", "BBB"],
                        "LapTime": pd.to_timedelta([90.123456789, None], unit="s")})
    feather.write_feather(pdf, f"{root}/a.feather")
    got = read_feather(spark, root, spark.createDataFrame([], "Driver string, LapTime bigint, Extra double").schema)
    rows = {r.Driver: (r.LapTime, r.Extra) for r in got.collect()}
    assert rows == {"AAA": (90_123_456, None), "BBB": (None, None)}


def test_reads_feather_v1(spark):
    root = tempfile.mkdtemp(prefix="run-feather-")
    table = pa.table({"Driver": ["AAA"], "LapTime": pa.array([5], pa.int64())})
    feather.write_feather(table, f"{root}/v1.feather", version=1)
    got = read_feather(spark, root, spark.createDataFrame([], "Driver string, LapTime bigint").schema)
    assert [tuple(r) for r in got.collect()] == [("AAA", 5)]


def test_empty_folder_reads_no_rows(spark):
    root = tempfile.mkdtemp(prefix="run-feather-")
    assert read_feather(spark, root, spark.createDataFrame([], SCHEMA).schema).count() == 0


def test_lap_scan_keeps_microseconds(spark, tiny_dir):
    from pitwall.sources.tables import read_table
    laps = read_table(spark, tiny_dir, "lap_times")
    path = tempfile.mkdtemp(prefix="run-feather-") + "/laps"
    write_feather(laps, path)
    assert _same(scan_lap_feather(spark, path), laps)


def test_season_store_counts_what_was_written(spark, small_dir):
    ingested = lap_plan.load_ingested(spark, small_dir)
    root = tempfile.mkdtemp(prefix="run-feather-")
    got = {(r.table, r.Season): r.rows for r in store_by_season({"laps": ingested}, root).collect()}
    want = {("laps", r.Season): r["count"] for r in ingested.groupBy("Season").count().collect()}
    assert got == want
    report = season_sink(spark, small_dir, min_races=1)
    assert report.columns == ["table", "Season", "rows"]
    tables = {r.table for r in report.collect()}
    assert tables == {"laps", "best_lap_telemetry"}
    assert report.filter(F.col("rows") <= 0).count() == 0


def test_file_scheme_paths_stay_absolute(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame(_rows(), SCHEMA)
    target = tmp_path / "t"
    monkeypatch.chdir(tmp_path)
    write_feather(df, f"file:{target}")
    assert any(n.endswith(".feather") for n in os.listdir(target))
    assert not (tmp_path / "file:").exists()
    assert _same(read_feather(spark, f"file://{target}", df.schema), df)
