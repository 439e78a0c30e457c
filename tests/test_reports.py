import os

import pytest

from pitwall.plans import reports as plan
from tests.oracle import assert_same

SD = ["Season", "Driver"]
R = ["Season", "GrandPrix"]
CASES = [
    ("participation", plan.participation, plan.PARTICIPATION_SQL, SD),
    ("laps_lost", plan.laps_lost, plan.LAPS_LOST_SQL, SD),
    ("final_laps", plan.final_laps, plan.FINAL_LAPS_SQL, R + ["Driver"]),
    ("finishing_order", plan.finishing_order, plan.FINISHING_ORDER_SQL, R + ["Driver"]),
    ("average_finish", plan.average_finish, plan.AVERAGE_FINISH_SQL, SD),
    ("pace_percentiles", plan.pace_percentiles, plan.PACE_PERCENTILES_SQL, SD),
    ("percentile_leaders", plan.percentile_leaders, plan.PERCENTILE_LEADERS_SQL, ["Season", "percentile"]),
    ("driver_consistency", plan.driver_consistency, plan.DRIVER_CONSISTENCY_SQL, SD),
    ("stint_variability", plan.stint_variability, plan.STINT_VARIABILITY_SQL, SD),
    ("compound_distribution", plan.compound_distribution, plan.COMPOUND_DISTRIBUTION_SQL, ["Compound"]),
    ("stint_length", plan.stint_length, plan.STINT_LENGTH_SQL, ["Compound"]),
    ("race_summary", plan.race_summary, plan.RACE_SUMMARY_SQL, R + ["Driver"]),
    ("race_roster", plan.race_roster, plan.RACE_ROSTER_SQL, R + ["Driver"]),
    ("neutralised_spans", plan.neutralised_spans, plan.NEUTRALISED_SPANS_SQL, R + ["start_lap"]),
    ("head_to_head", plan.head_to_head, plan.HEAD_TO_HEAD_SQL, R + ["Driver", "LapNumber"]),
    ("rubber_in", plan.rubber_in, plan.RUBBER_IN_SQL, R),
    ("pit_stops", plan.pit_stops, plan.PIT_STOPS_SQL, R + ["Driver", "LapNumber"]),
    ("pit_by_team", plan.pit_by_team, plan.PIT_BY_TEAM_SQL, ["Season", "Team"]),
    ("pit_by_race", plan.pit_by_race, plan.PIT_BY_RACE_SQL, R),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, job, sql, key, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), sql, data_dir, key)


def test_head_to_head_filters_select_a_subset(spark, small_dir):
    from pyspark.sql import functions as F

    from pitwall.operators import reports as rp
    from pitwall.plans.laps import load_annotated
    annotated = load_annotated(spark, small_dir)
    everything = rp.head_to_head(annotated)
    race = everything.select("Season", "GrandPrix").first()
    pair = [r.Driver for r in everything.filter((F.col("Season") == race.Season)
                                                & (F.col("GrandPrix") == race.GrandPrix))
            .select("Driver").distinct().orderBy("Driver").limit(2).collect()]
    chosen = rp.head_to_head(annotated, (race.Season, race.GrandPrix), tuple(pair))
    expected = everything.filter((F.col("Season") == race.Season) & (F.col("GrandPrix") == race.GrandPrix)
                                 & F.col("Driver").isin(pair))
    assert chosen.count() > 0
    assert chosen.exceptAll(expected).count() == 0 and expected.exceptAll(chosen).count() == 0
