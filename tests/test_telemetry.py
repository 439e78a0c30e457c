import os

import pytest

from pitwall.plans import telemetry as plan
from tests.oracle import assert_same

R = ["Season", "GrandPrix"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fastest_laps(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(plan.fastest_laps(spark, d), plan.FASTEST_LAPS_SQL, d, R + ["Driver"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lap_telemetry_interval_join(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    n = assert_same(plan.lap_telemetry(spark, d), plan.LAP_TELEMETRY_SQL, d,
                    ["event_id", "Driver", "LapNumber", "SessionTime"])
    assert n > 0


# At these scales no driver reaches fifteen races in a season, so the chain is
# also checked with a threshold of one race, where every driver is regular.
@pytest.mark.parametrize("min_races", [15, 1])
def test_style_chain_matches_sql(spark, small_dir, min_races):
    checks = [
        (plan.regular_drivers, plan.regular_drivers_sql, ["event_id", "Driver", "LapNumber"]),
        (plan.complete_races, plan.complete_races_sql, ["event_id", "Driver", "LapNumber"]),
        (plan.best_lap_telemetry, plan.best_lap_telemetry_sql, R + ["Driver"]),
        (plan.cohort_telemetry, plan.cohort_telemetry_sql, R + ["Driver"]),
        (plan.race_zscores, plan.race_zscores_sql, R + ["Driver"]),
        (plan.driver_style, plan.driver_style_sql, ["Season", "Driver"]),
    ]
    for job, sql, key in checks:
        n = assert_same(job(spark, small_dir, min_races=min_races), sql(min_races), small_dir, key)
        if min_races == 1:
            assert n > 0, job.__name__


def test_bucket_width_does_not_change_result(spark, tiny_dir):
    from pitwall.operators import telemetry as tm
    laps = plan.load_ingested(spark, tiny_dir)
    samples = plan._telemetry(spark, tiny_dir)
    a = tm.lap_telemetry(laps, samples, bucket_micros=60_000_000)
    b = tm.lap_telemetry(laps, samples, bucket_micros=7_000_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
