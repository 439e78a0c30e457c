import os

import pytest

from pitwall.operators import cleaning as cl
from pitwall.plans import laps as plan

LAP_KEY = ["event_id", "Driver", "LapNumber"]

CASES = [
    ("basic_features", plan.basic_features, plan.BASIC_FEATURES_SQL, LAP_KEY),
    ("round_index", plan.round_index, plan.ROUND_INDEX_SQL, ["Season", "GrandPrix"]),
    ("stint_lap", plan.stint_lap, plan.STINT_LAP_SQL, LAP_KEY),
    ("race_pct", plan.race_pct, plan.RACE_PCT_SQL, LAP_KEY),
    ("track_status_flags", plan.track_status_flags, plan.TRACK_STATUS_FLAGS_SQL, LAP_KEY),
    ("drop_neutralised_and_pit", plan.drop_neutralised_and_pit, plan.DROP_NEUTRALISED_AND_PIT_SQL, LAP_KEY),
    ("quarantine_compound", plan.quarantine_compound, plan.QUARANTINE_COMPOUND_SQL, LAP_KEY),
    ("quarantine_lap_time", plan.quarantine_lap_time, plan.QUARANTINE_LAP_TIME_SQL, LAP_KEY),
    ("quarantine_position", plan.quarantine_position, plan.QUARANTINE_POSITION_SQL, LAP_KEY),
    ("drop_deleted_generated", plan.drop_deleted_generated, plan.DROP_DELETED_GENERATED_SQL, LAP_KEY),
    ("prune_columns", plan.prune_columns, plan.PRUNE_COLUMNS_SQL, LAP_KEY),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_step_matches_sql(spark, data_root, name, job, sql, key, folder):
    from tests.oracle import assert_same
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), sql, data_dir, key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stepwise_cleaning_equals_one_pass(spark, data_root, folder):
    annotated = plan.load_annotated(spark, os.path.join(data_root, folder))
    one_pass = cl.clean_laps(annotated)
    steps = cl.clean_stepwise(annotated)
    for part in ["clean", "compound_rejects", "lap_time_rejects", "position_rejects"]:
        a, b = getattr(one_pass, part), getattr(steps, part)
        assert a.columns == b.columns, part
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, part


def test_steps_on_small_rows(spark):
    from pyspark.sql import functions as F
    # Invented laps: a pit lap, a safety-car lap, a yellow-flag lap, a null compound,
    # a lap without time, a crash lap, a null Deleted flag beside a generated lap.
    schema = ("LapNumber int, TrackStatus string, PitInTime bigint, PitOutTime bigint, Compound string, "
              "LapTime bigint, Position int, Deleted boolean, FeedGenerated boolean")
    rows = [(1, "1", None, 5, "SOFT", 90, 1, False, False),
            (2, "14", None, None, "SOFT", 91, 1, False, False),
            (3, "12", None, None, "SOFT", 92, 1, None, False),
            (4, "1", None, None, None, 93, 1, False, False),
            (5, "1", None, None, "UNKNOWN", 94, 1, False, False),
            (6, "1", None, None, "HARD", None, 1, False, False),
            (7, None, None, None, "WET", 95, None, False, False),
            (8, "1", None, None, "MEDIUM", 96, 2, None, True),
            (9, "1", 7, None, "SOFT", 97, 2, True, None)]
    laps = cl.add_track_status_flags(spark.createDataFrame(rows, schema))

    def laps_of(df):
        return sorted(r.LapNumber for r in df.select("LapNumber").collect())

    assert laps_of(cl.drop_neutralised_and_pit(laps)) == [3, 4, 5, 6, 7, 8]
    kept, rejected = cl.split_compound(laps)
    assert laps_of(rejected) == [4, 5]
    assert laps_of(kept) == [1, 2, 3, 6, 7, 8, 9]
    assert laps_of(cl.split_missing(laps, "LapTime")[1]) == [6]
    assert laps_of(cl.split_missing(laps, "Position")[1]) == [7]
    assert laps_of(cl.drop_deleted_generated(laps)) == [1, 2, 3, 4, 5, 6, 7]
    pruned = cl.prune_columns(laps.withColumn("TS_9", F.lit(True)))
    assert "PitInTime" not in pruned.columns and "TS_2" in pruned.columns and "TS_9" in pruned.columns
    assert laps.filter(F.col("LapNumber") == 7).first().TS_1 is False
