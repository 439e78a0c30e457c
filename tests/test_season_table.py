"""Seasons are replaced in one step: readers see the old rows or the new ones, never a part."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.sources.season_table import SeasonTable

SCHEMA = "Season int, Driver string, LapNumber int"


def rows(df):
    return sorted((r.Season, r.Driver, r.LapNumber) for r in df.collect())


def laps(spark, seasons, driver, n=5):
    return spark.createDataFrame([(s, driver, i) for s in seasons for i in range(n)], SCHEMA)


@pytest.fixture(params=["parquet", "feather"])
def table(spark, request):
    return SeasonTable(spark, tempfile.mkdtemp(prefix="season-table-") + "/laps", spark.createDataFrame([], SCHEMA).schema, request.param)


def test_a_write_that_stops_halfway_changes_nothing(spark, table):
    table.replace(laps(spark, [2023, 2024], "AAA"))
    before = rows(table.read())
    # Made-up failure: the last lap can't be computed, after other tasks have written theirs.
    broken = laps(spark, [2024], "BBB", 40).repartition(8).withColumn(
        "LapNumber", F.when(F.col("LapNumber") == 39, F.raise_error(F.lit("stopped")).cast("int")).otherwise(F.col("LapNumber")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(broken)
    assert rows(table.read()) == before


def test_a_write_that_stops_before_the_switch_changes_nothing(spark, table, monkeypatch):
    table.replace(laps(spark, [2023, 2024], "AAA"))
    before = rows(table.read())
    with monkeypatch.context() as m:
        m.setattr(SeasonTable, "_switch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            table.replace(laps(spark, [2024], "BBB"))
    assert rows(table.read()) == before and len(table.unused_runs()) == 1


def test_only_the_given_seasons_change(spark, table):
    assert rows(table.read()) == []
    table.replace(laps(spark, [2022, 2023, 2024], "AAA"))
    opened = table.read()
    written = table.replace(laps(spark, [2023], "BBB"), emptied=[2024])
    assert rows(written) == rows(laps(spark, [2023], "BBB"))
    assert rows(table.read()) == rows(laps(spark, [2022], "AAA").union(laps(spark, [2023], "BBB")))
    # Whoever read before the switch still gets the rows of that time.
    assert rows(opened) == rows(laps(spark, [2022, 2023, 2024], "AAA"))


def test_a_table_can_be_rewritten_from_itself(spark, table):
    table.replace(laps(spark, [2023, 2024], "AAA"))
    table.replace(table.read().where("LapNumber < 2"))
    assert rows(table.read()) == rows(laps(spark, [2023, 2024], "AAA", 2))
    assert len(table.unused_runs()) == 1


def test_two_writers_keep_both_changes(spark, table, monkeypatch):
    table.replace(laps(spark, [2022], "AAA"))
    latest, calls = SeasonTable._latest, []

    def late(self):
        # The other writer switches after this one has read the manifest.
        found = latest(self)
        calls.append(found)
        if len(calls) == 1:
            table.replace(laps(spark, [2023], "BBB"))
        return found
    monkeypatch.setattr(SeasonTable, "_latest", late)
    table.replace(laps(spark, [2024], "CCC"))
    monkeypatch.undo()
    assert {(s, d) for s, d, _ in rows(table.read())} == {(2022, "AAA"), (2023, "BBB"), (2024, "CCC")}
    assert not glob.glob(f"{table.path}/_current/_*")
