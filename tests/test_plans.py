"""Physical-plan checks: lap-level jobs stay partitioned and inside the JVM."""

import pytest

from pitwall.plans import laps, models, reports, seasons, telemetry

JOBS = [
    laps.annotated_laps, laps.cleaning_audit, laps.drop_slow_outliers, laps.lap_state, laps.long_stints,
    laps.scaled_lap_time, laps.recent_pace, laps.dirty_air, laps.lag_features,
    reports.participation, reports.laps_lost, reports.finishing_order, reports.driver_consistency,
    reports.stint_variability, reports.stint_length, reports.race_summary, reports.neutralised_spans,
    reports.head_to_head, reports.rubber_in, reports.pit_stops, reports.pit_by_race,
    telemetry.fastest_laps, telemetry.lap_telemetry, telemetry.best_lap_telemetry,
    models.fuel_slope, models.fuel_adjusted_laps, models.compound_deltas, models.degradation_slopes,
    models.track_degradation, models.compound_anova, models.driver_mixed_model, models.pace_trend,
    reports.pace_percentiles, reports.compound_distribution, laps.basic_features, laps.stint_lap,
    laps.race_pct, laps.quarantine_compound, laps.drop_deleted_generated,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_single_partition_and_no_row_udf(spark, small_dir, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    from pitwall.sources.tables import read_table
    df = read_table(spark, small_dir, "car_telemetry").filter("Speed > 100").select("event_id", "Speed")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(Speed), GreaterThan(Speed,100.0)]" in plan
    assert "ReadSchema: struct<event_id:bigint,Speed:double>" in plan


def _nodes(df) -> list[str]:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode).split("\n\n")


@pytest.mark.parametrize("load", [laps.load_annotated, laps.load_features])
def test_laps_are_shuffled_once(spark, small_dir, load):
    """From the scan to the features, full-width laps move once, by race; other shuffles carry a row per race or driver."""
    nodes = _nodes(load(spark, small_dir))
    shuffles = [n for n in nodes if ") Exchange" in n.split("\n")[0] and "SpeedST#" in n]
    assert len(shuffles) == 1 and "hashpartitioning(Season#" in shuffles[0] and "REPARTITION_BY_COL" in shuffles[0]


def test_forecast_frame_moves_stored_laps_twice(spark, small_dir):
    """Once by lap number and once by driver; columns that no feature needs are not stored."""
    nodes = _nodes(seasons.forecast_frame(spark, small_dir))
    shuffles = [n for n in nodes if ") Exchange" in n.split("\n")[0] and "Team#" in n]
    assert len(shuffles) == 2 and "LapNumber#" in shuffles[0].split("hashpartitioning")[1] and "Driver#" in shuffles[1].split("hashpartitioning")[1]
    assert not any("SpeedST#" in n for n in nodes)


def test_unused_lap_columns_are_not_read(spark, small_dir):
    """Repeats are told by the lap key, so a job reads only its own columns."""
    plan = _plan(laps.race_pct(spark, small_dir))
    assert "Sector1Time" not in plan and "DeletedReason" not in plan


@pytest.mark.parametrize("job", [models.fuel_slope, models.compound_anova, reports.rubber_in],
                         ids=["fuel_slope", "compound_anova", "rubber_in"])
def test_scaled_pace_jobs_skip_the_feature_table(spark, small_dir, job):
    """Jobs that read only the scaled lap time build no traffic gaps and no recent-pace carry."""
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "LastRacePace" not in plan and "_carry" not in plan and "GapAhead_S1" not in plan


def test_feather_scan_has_one_partition_per_file(spark, tiny_dir):
    import tempfile
    from pitwall.sources.feather import read_feather, write_feather
    from pitwall.sources.tables import read_table
    laps = read_table(spark, tiny_dir, "lap_times").repartition(5)
    path = tempfile.mkdtemp(prefix="run-plan-") + "/laps"
    write_feather(laps, path)
    scanned = read_feather(spark, path, laps.schema)
    assert scanned.rdd.getNumPartitions() == 5
    assert "BatchEvalPython" not in _plan(scanned.filter("LapNumber > 3"))
