import os

import pytest

from pitwall.operators import profile as pf
from pitwall.plans import profiling as plan
from pitwall.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_null_fractions_and_overview(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(plan.null_fractions(spark, d), plan.NULL_FRACTIONS_SQL, d, ["column"]) == 32
    over = plan.table_overview(spark, d)
    assert_same(over.drop("type"), plan.TABLE_OVERVIEW_SQL, d, ["column"])
    types = {r.column: r.type for r in over.collect()}
    assert types["LapStartDate"] == "timestamp_ntz" and types["event_id"] == "bigint"


def test_distinct_values_match_per_column_counts(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = plan.distinct_values(spark, d).toPandas()
    for col in ["Driver", "Compound", "TrackStatus", "Position", "Deleted", "DeletedReason", "LapTime"]:
        want = duck(f"SELECT count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) AS n "
                    f"FROM lap_times", d).n[0]
        sub = got[got.column == col]
        assert len(sub) == want and (sub.n_distinct == want).all(), col
        assert sub.value.isna().sum() == (1 if duck(f"SELECT count(*) - count({col}) AS k FROM lap_times",
                                                    d).k[0] else 0)
    excluded = pf.distinct_values(read_table(spark, d, "lap_times"), exclude=["Time", "LapTime"])
    assert set(excluded.select("column").distinct().toPandas().column) == set(got.column) - {"Time", "LapTime"}
