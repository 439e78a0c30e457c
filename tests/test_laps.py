import pytest

from pitwall.plans import laps as plan

CASES = [
    ("season_ingest", plan.season_ingest, plan.SEASON_INGEST_SQL),
    ("annotated_laps", plan.annotated_laps, plan.ANNOTATED_LAPS_SQL),
    ("clean_laps", plan.clean_laps, plan.CLEAN_LAPS_SQL),
    ("drop_slow_outliers", plan.drop_slow_outliers, plan.DROP_SLOW_OUTLIERS_SQL),
    ("lap_state", plan.lap_state, plan.LAP_STATE_SQL),
    ("long_stints", plan.long_stints, plan.LONG_STINTS_SQL),
    ("lap_features", plan.lap_features, plan.LAP_FEATURES_SQL),
    ("scaled_lap_time", plan.scaled_lap_time, plan.SCALED_LAP_TIME_SQL),
    ("gap_to_best", plan.gap_to_best, plan.GAP_TO_BEST_SQL),
    ("recent_pace", plan.recent_pace, plan.RECENT_PACE_SQL),
    ("recent_pace_by_date", plan.recent_pace_by_date, plan.RECENT_PACE_BY_DATE_SQL),
    ("dirty_air", plan.dirty_air, plan.DIRTY_AIR_SQL),
    ("prev_lap_delta", plan.prev_lap_delta, plan.PREV_LAP_DELTA_SQL),
    ("pack_count", plan.pack_count, plan.PACK_COUNT_SQL),
    ("gap_to_leader", plan.gap_to_leader, plan.GAP_TO_LEADER_SQL),
    ("lag_features", plan.lag_features, plan.LAG_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lap_chain_matches_sql(spark, data_root, name, job, sql, folder):
    import os
    from tests.oracle import assert_same
    data_dir = os.path.join(data_root, folder)
    df = job(spark, data_dir)
    key = ["event_id", "Driver", "LapNumber"]
    n = assert_same(df, sql, data_dir, key)
    assert n > 0


def test_cleaning_audit(spark, small_dir):
    from tests.oracle import assert_same
    df = plan.cleaning_audit(spark, small_dir)
    assert_same(df, plan.CLEANING_AUDIT_SQL, small_dir, ["rule"])
    total = sum(r.rows for r in df.collect())
    assert total == plan.annotated_laps(spark, small_dir).count()


def test_recent_pace_across_races_of_a_season(spark, data_root):
    import os
    from tests.oracle import assert_same
    data_dir = os.path.join(data_root, "sf0.1")
    assert assert_same(plan.recent_pace(spark, data_dir), plan.RECENT_PACE_SQL, data_dir,
                       ["event_id", "Driver", "LapNumber"]) > 10000


def test_recent_pace_carries_over_short_races(spark):
    from pitwall.operators.features import recent_pace
    # A driver with one lap in each of four races of a season, then a new season.
    rows = [(2020, "A", 1, 1, 0.1), (2020, "B", 2, 1, 0.2), (2020, "C", 3, 5, 0.3),
            (2020, "C", 3, 6, 0.4), (2020, "D", 4, 2, 0.5), (2021, "A", 1, 1, 0.6),
            (2021, "A", 1, 2, 0.7)]
    df = spark.createDataFrame([(s, g, "X", r, lap, y) for s, g, r, lap, y in rows],
                               "Season int, GrandPrix string, Driver string, Round int, LapNumber int, y double")
    got = {(r.Season, r.LapNumber, r.GrandPrix): r.LastRacePace for r in recent_pace(df).collect()}
    expected = {(2020, 1, "A"): None, (2020, 1, "B"): 0.1, (2020, 5, "C"): 0.15, (2020, 6, "C"): 0.2,
                (2020, 2, "D"): 0.3, (2021, 1, "A"): 0.4, (2021, 2, "A"): 0.5}
    for key, value in expected.items():
        assert (got[key] is None and value is None) or abs(got[key] - value) < 1e-12, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_missing_events(spark, data_root, folder):
    import os
    from tests.oracle import assert_same
    data_dir = os.path.join(data_root, folder)
    n = assert_same(plan.cleaning_rejects(spark, data_dir), plan.CLEANING_REJECTS_SQL, data_dir,
                    ["event_id", "Driver", "LapNumber"])
    assert n > 0
    assert_same(plan.events_without_laps(spark, data_dir), plan.EVENTS_WITHOUT_LAPS_SQL, data_dir, ["event_id"])
