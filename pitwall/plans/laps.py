"""Jobs of the lap chain: ingest, annotation, cleaning and per-lap features."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import cleaning as cl
from pitwall.operators import features as ft
from pitwall.session import materialize, persist_partitioned, scratch_path
from pitwall.sources import season_store as store
from pitwall.sources.season_store import ingest_laps, run_season_ingest
from pitwall.sources.tables import read_inputs, table_path

# ---------------------------------------------------------------- loaders


def load_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    laps, calendar = read_inputs(spark, data_dir, "lap_times", "race_calendar")
    return ingest_laps(laps, calendar)


def load_annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.annotate_laps(load_ingested(spark, data_dir))


def load_cleaning(spark: SparkSession, data_dir: str) -> cl.CleaningResult:
    """Cleaning result whose rule-tagged laps are checkpointed once and shared by every branch."""
    result = cl.clean_laps(load_annotated(spark, data_dir))
    return cl.cleaning_from_tagged(materialize(result.tagged))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean laps, still partitioned by race."""
    return cl.clean_laps(load_annotated(spark, data_dir)).clean


def load_features(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clean laps with all features.

    Two passes read the clean laps: recent pace first collects each driver's last laps
    of every race, then all features follow. A job that needs only some lap ``columns``
    names them, and the laps are kept with these columns, partitioned by race, so that
    the second pass does not read and clean them again.
    """
    clean = load_clean(spark, data_dir)
    return ft.lap_features(clean.select(*columns).cache() if columns else clean)


def load_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean laps with the scaled lap time y only: one race window, for jobs that need no other feature."""
    return ft.scaled_lap_time(load_clean(spark, data_dir))


# ---------------------------------------------------------------- jobs


def season_ingest(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Validate lap files, ingest every season and store it partitioned by Season.

    Rejected files, events without laps and rows per season are written to a new
    folder under ``<store>-reports`` on each run.
    """
    path = store_path or scratch_path(spark, "season_store")
    result = run_season_ingest(spark, table_path(data_dir, "lap_times"), table_path(data_dir, "race_calendar"), path)
    run = f"{path}-reports/{uuid.uuid4().hex[:12]}"
    for name in ("rejected_files", "events_without_laps", "season_counts"):
        result[name].write.parquet(f"{run}/{name}")
    return result["store"]


def annotated_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested laps with Round, stint_lap, RacePct and track-status flags."""
    return load_annotated(spark, data_dir)


def clean_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean laps, persisted together with the three quarantine tables."""
    tagged = cl.tag_cleaning_rule(load_annotated(spark, data_dir))
    stored = persist_partitioned(tagged, scratch_path(spark, "cleaning"), partition_by="rule")
    return cl.cleaning_from_tagged(stored).clean


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three quarantine tables as one: every annotated lap set aside, with its rule."""
    return cl.quarantined(cl.tag_cleaning_rule(load_annotated(spark, data_dir)))


def events_without_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-testing calendar events whose sessions yielded no lap rows."""
    laps, calendar = read_inputs(spark, data_dir, "lap_times", "race_calendar")
    return store.events_without_laps(laps, calendar)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule, and rows kept."""
    return cl.cleaning_audit(cl.tag_cleaning_rule(load_annotated(spark, data_dir)))


def drop_slow_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated laps without laps far slower than their stint's median."""
    return cl.drop_slow_outliers(load_annotated(spark, data_dir))


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested laps with Round, stint_lap and RacePct (lap time in seconds comes with ingest)."""
    return cl.add_basic_features(load_ingested(spark, data_dir))


def round_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race with its Round: the rank of its name within the season."""
    return cl.race_rounds(load_ingested(spark, data_dir))


def rounds_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race with its Round in the order in which the season was raced."""
    return cl.race_rounds(load_ingested(spark, data_dir), by="date")


def stint_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every ingested lap within its tyre stint."""
    laps = load_ingested(spark, data_dir)
    return laps.select(*ft.LAP_KEY, "Season", "GrandPrix", "Stint", cl.stint_lap().alias("stint_lap"))


def race_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the race completed at every ingested lap."""
    laps = load_ingested(spark, data_dir)
    return laps.select(*ft.LAP_KEY, "Season", "GrandPrix", cl.race_pct().alias("RacePct"))


def track_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track-status string of every ingested lap split into seven flags."""
    laps = load_ingested(spark, data_dir).select(*ft.LAP_KEY, "TrackStatus")
    return cl.add_track_status_flags(laps)


def drop_neutralised_and_pit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated laps without neutralised laps and without in- and out-laps."""
    return cl.drop_neutralised_and_pit(load_annotated(spark, data_dir))


def _stepwise_rejects(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    return getattr(cl.clean_stepwise(load_annotated(spark, data_dir)), which)


def quarantine_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps that reach the compound rule on an unknown or missing compound."""
    return _stepwise_rejects(spark, data_dir, "compound_rejects")


def quarantine_lap_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps that reach the lap-time rule without a lap time."""
    return _stepwise_rejects(spark, data_dir, "lap_time_rejects")


def quarantine_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps that reach the position rule without a position (crash laps)."""
    return _stepwise_rejects(spark, data_dir, "position_rejects")


def drop_deleted_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated laps without steward-deleted and feed-generated laps."""
    return cl.drop_deleted_generated(load_annotated(spark, data_dir))


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated laps without the columns that only the cleaning rules read."""
    return cl.prune_columns(load_annotated(spark, data_dir))


def lap_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every annotated lap labelled pit, crash or its compound."""
    return cl.lap_state(load_annotated(spark, data_dir))


def long_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean laps of stints at least ten clean laps long."""
    return cl.long_stints(load_clean(spark, data_dir))


def lap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-lap feature table, persisted partitioned by Season and read back."""
    return persist_partitioned(load_features(spark, data_dir), scratch_path(spark, "lap_features"))


def scaled_lap_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lap time scaled to 0..1 within its race."""
    return load_scaled(spark, data_dir).select(*ft.LAP_KEY, "y")


def gap_to_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds slower than the driver's best clean lap of the race."""
    return ft.gap_to_best(load_clean(spark, data_dir)).select(*ft.LAP_KEY, "GapToBest_s")


def recent_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scaled pace of the driver's three preceding clean laps."""
    narrow = load_scaled(spark, data_dir).select(*ft.LAP_KEY, "Season", "GrandPrix", "Round", "y")
    return ft.recent_pace(narrow).select(*ft.LAP_KEY, "LastRacePace")


def recent_pace_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scaled pace of the driver's three clean laps before, with races in the order in which they were run."""
    clean = cl.clean_laps(cl.annotate_laps(load_ingested(spark, data_dir), rounds_by="date")).clean
    narrow = ft.scaled_lap_time(clean).select(*ft.LAP_KEY, "Season", "GrandPrix", "Round", "y")
    return ft.recent_pace(narrow).select(*ft.LAP_KEY, "LastRacePace")


def dirty_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap to the car ahead at each sector line, and the traffic flag."""
    return ft.dirty_air(load_clean(spark, data_dir)).select(*ft.LAP_KEY, "GapAhead_S1", "GapAhead_S2", "GapAhead_S3", "DirtyAir")


def prev_lap_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the driver's previous clean lap in the race."""
    return ft.prev_lap_delta(load_clean(spark, data_dir)).select(*ft.LAP_KEY, "PrevLapDT")


def pack_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars in traffic at the third sector line on each lap number."""
    return ft.pack_count(ft.dirty_air(load_clean(spark, data_dir))).select(*ft.LAP_KEY, "PackCount_S3")


def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest clean time on each lap number, and each lap's gap to it."""
    return ft.gap_to_leader(load_clean(spark, data_dir)).select(*ft.LAP_KEY, "LeadLapTime", "GapToLeader")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous clean laps' time, tyre age and traffic flag."""
    laps = ft.lag_features(ft.dirty_air(load_clean(spark, data_dir)))
    return laps.select(*ft.LAP_KEY, "LapTime_lag1", "LapTime_lag2", "LapTime_lag3", "TyreLife_lag1", "DirtyAir_lag1")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views lap_times, race_calendar and car_telemetry that
# state what the jobs above return. The common table expressions build on one
# another in the order of the lap chain.

INGESTED_CTE = """
ingested AS (
  SELECT l.event_id, c.Season, c.RoundNumber, c.EventName AS GrandPrix, l.Driver, l.DriverNumber,
         l.LapNumber, l.Time, l.LapTime, l.LapTime / 1e6 AS LapTimeSeconds, l.Stint,
         l.PitOutTime, l.PitInTime, l.Sector1Time, l.Sector2Time, l.Sector3Time,
         l.Sector1SessionTime, l.Sector2SessionTime, l.Sector3SessionTime,
         l.SpeedI1, l.SpeedI2, l.SpeedFL, l.SpeedST, l.IsPersonalBest, l.Compound, l.TyreLife,
         l.FreshTyre, l.Team, l.LapStartTime, l.LapStartDate, l.TrackStatus, l.Position,
         l.Deleted, l.DeletedReason, l.FeedGenerated, l.IsAccurate
  FROM (SELECT DISTINCT * FROM lap_times) l
  JOIN race_calendar c ON l.event_id = c.event_id
  WHERE c.EventFormat <> 'testing'
)"""

ROUNDS_BY_NAME = """
  SELECT Season, GrandPrix, dense_rank() OVER (PARTITION BY Season ORDER BY GrandPrix) AS Round
  FROM (SELECT DISTINCT Season, GrandPrix FROM ingested)"""
ROUNDS_BY_DATE = """
  SELECT Season, GrandPrix, row_number() OVER (PARTITION BY Season ORDER BY min(LapStartDate) NULLS LAST, GrandPrix)::INT AS Round
  FROM ingested GROUP BY Season, GrandPrix"""
ANNOTATED_CTE = INGESTED_CTE + f""",
rounds AS ({ROUNDS_BY_NAME}
),""" + """
annotated AS (
  SELECT i.*, r.Round::INT AS Round,
         (CASE WHEN i.Stint IS NOT NULL THEN row_number() OVER (
            PARTITION BY i.Season, i.GrandPrix, i.Driver, i.Stint ORDER BY i.LapNumber) END)::INT AS stint_lap,
         i.LapNumber / max(i.LapNumber) OVER (PARTITION BY i.Season, i.GrandPrix) AS RacePct,
         coalesce(contains(i.TrackStatus, '1'), false) AS TS_1,
         coalesce(contains(i.TrackStatus, '2'), false) AS TS_2,
         coalesce(contains(i.TrackStatus, '3'), false) AS TS_3,
         coalesce(contains(i.TrackStatus, '4'), false) AS TS_4,
         coalesce(contains(i.TrackStatus, '5'), false) AS TS_5,
         coalesce(contains(i.TrackStatus, '6'), false) AS TS_6,
         coalesce(contains(i.TrackStatus, '7'), false) AS TS_7
  FROM ingested i JOIN rounds r ON i.Season = r.Season AND i.GrandPrix = r.GrandPrix
)"""

TAGGED_CTE = ANNOTATED_CTE + """,
survival AS (
  SELECT *, NOT (TS_4 OR TS_5 OR TS_6 OR TS_7 OR PitInTime IS NOT NULL OR PitOutTime IS NOT NULL
                 OR Compound IS NULL OR Compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
                 OR LapTime IS NULL OR Position IS NULL) AS survives
  FROM annotated
),
tagged AS (
  SELECT * EXCLUDE (survives, med), CASE
    WHEN TS_4 OR TS_5 OR TS_6 OR TS_7 OR PitInTime IS NOT NULL OR PitOutTime IS NOT NULL THEN 'neutralised_or_pit'
    WHEN Compound IS NULL OR Compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') THEN 'compound'
    WHEN LapTime IS NULL THEN 'lap_time'
    WHEN Position IS NULL THEN 'position'
    WHEN Stint IS NOT NULL AND LapTimeSeconds > 1.10 * med THEN 'slow_outlier'
    WHEN coalesce(Deleted, false) OR coalesce(FeedGenerated, false) THEN 'deleted_or_generated'
    ELSE 'kept' END AS rule
  FROM (SELECT *, median(CASE WHEN survives THEN LapTimeSeconds END) OVER (
          PARTITION BY Season, GrandPrix, Driver, Stint) AS med FROM survival)
)"""

CLEAN_CTE = TAGGED_CTE + """,
clean AS (
  SELECT * EXCLUDE (PitOutTime, PitInTime, Deleted, DeletedReason, FeedGenerated,
                    TS_3, TS_4, TS_5, TS_6, TS_7, rule)
  FROM tagged WHERE rule = 'kept'
)"""

FEATURES_CTE = CLEAN_CTE + """,
f1 AS (
  SELECT *,
    (LapTimeSeconds - min(LapTimeSeconds) OVER race) / CASE
       WHEN max(LapTimeSeconds) OVER race = min(LapTimeSeconds) OVER race THEN 1.0
       ELSE max(LapTimeSeconds) OVER race - min(LapTimeSeconds) OVER race END AS y,
    LapTimeSeconds - min(LapTimeSeconds) OVER (PARTITION BY Season, GrandPrix, Driver) AS GapToBest_s,
    CASE WHEN Sector1SessionTime IS NULL OR lag(Sector1SessionTime) OVER s1 IS NULL THEN 'Infinity'::DOUBLE
         ELSE (Sector1SessionTime - lag(Sector1SessionTime) OVER s1) / 1e6 END AS GapAhead_S1,
    CASE WHEN Sector2SessionTime IS NULL OR lag(Sector2SessionTime) OVER s2 IS NULL THEN 'Infinity'::DOUBLE
         ELSE (Sector2SessionTime - lag(Sector2SessionTime) OVER s2) / 1e6 END AS GapAhead_S2,
    CASE WHEN Sector3SessionTime IS NULL OR lag(Sector3SessionTime) OVER s3 IS NULL THEN 'Infinity'::DOUBLE
         ELSE (Sector3SessionTime - lag(Sector3SessionTime) OVER s3) / 1e6 END AS GapAhead_S3,
    coalesce(LapTimeSeconds - lag(LapTimeSeconds) OVER rd, 0.0) AS PrevLapDT,
    min(LapTimeSeconds) OVER (PARTITION BY Season, GrandPrix, LapNumber) AS LeadLapTime,
    lag(LapTimeSeconds, 1) OVER rd AS LapTime_lag1,
    lag(LapTimeSeconds, 2) OVER rd AS LapTime_lag2,
    lag(LapTimeSeconds, 3) OVER rd AS LapTime_lag3,
    lag(TyreLife, 1) OVER rd AS TyreLife_lag1
  FROM clean
  WINDOW race AS (PARTITION BY Season, GrandPrix),
         rd AS (PARTITION BY Season, GrandPrix, Driver ORDER BY LapNumber),
         s1 AS (PARTITION BY Season, GrandPrix, LapNumber ORDER BY Sector1SessionTime ASC NULLS LAST, Driver),
         s2 AS (PARTITION BY Season, GrandPrix, LapNumber ORDER BY Sector2SessionTime ASC NULLS LAST, Driver),
         s3 AS (PARTITION BY Season, GrandPrix, LapNumber ORDER BY Sector3SessionTime ASC NULLS LAST, Driver)
),
f2 AS (
  SELECT *,
    (GapAhead_S1 <= 2.0 OR GapAhead_S2 <= 2.0 OR GapAhead_S3 <= 2.0)::INT AS DirtyAir,
    (count(*) FILTER (WHERE GapAhead_S3 <= 2.0) OVER (PARTITION BY Season, GrandPrix, LapNumber))::INT AS PackCount_S3,
    LapTimeSeconds - LeadLapTime AS GapToLeader,
    avg(y) OVER (PARTITION BY Driver ORDER BY Season, Round, LapNumber
                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS LastRacePace
  FROM f1
),
features AS (
  SELECT *, lag(DirtyAir, 1) OVER (PARTITION BY Season, GrandPrix, Driver ORDER BY LapNumber) AS DirtyAir_lag1
  FROM f2
)"""

LAP_KEY_SQL = "event_id, Driver, LapNumber"

SEASON_INGEST_SQL = f"WITH {INGESTED_CTE} SELECT * FROM ingested"
ANNOTATED_LAPS_SQL = f"WITH {ANNOTATED_CTE} SELECT * FROM annotated"
CLEAN_LAPS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"
CLEANING_AUDIT_SQL = f"""WITH {TAGGED_CTE},
rules(rule) AS (VALUES ('neutralised_or_pit'), ('compound'), ('lap_time'), ('position'),
                       ('slow_outlier'), ('deleted_or_generated'), ('kept'))
SELECT r.rule, coalesce(count(t.rule), 0)::BIGINT AS rows
FROM rules r LEFT JOIN tagged t ON r.rule = t.rule GROUP BY r.rule"""
DROP_SLOW_OUTLIERS_SQL = f"""WITH {ANNOTATED_CTE}
SELECT * EXCLUDE (med) FROM (
  SELECT *, median(LapTimeSeconds) OVER (PARTITION BY Season, GrandPrix, Driver, Stint) AS med FROM annotated)
WHERE NOT coalesce(Stint IS NOT NULL AND LapTimeSeconds > 1.10 * med, false)"""
LAP_STATE_SQL = f"""WITH {ANNOTATED_CTE}
SELECT event_id, Season, GrandPrix, Driver, LapNumber, LapTimeSeconds,
  CASE WHEN PitInTime IS NOT NULL OR PitOutTime IS NOT NULL THEN 'pit'
       WHEN Position IS NULL THEN 'crash'
       WHEN Compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') THEN Compound END AS state
FROM annotated"""
LONG_STINTS_SQL = f"""WITH {CLEAN_CTE}
SELECT * EXCLUDE (longest) FROM (
  SELECT *, max(stint_lap) OVER (PARTITION BY Season, GrandPrix, Driver, Stint) AS longest
  FROM clean WHERE Stint IS NOT NULL) WHERE longest >= 10"""
LAP_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT * EXCLUDE (y, GapToBest_s, LastRacePace, GapAhead_S1, GapAhead_S2, GapAhead_S3, DirtyAir,
                  PrevLapDT, PackCount_S3, LeadLapTime, GapToLeader, LapTime_lag1, LapTime_lag2,
                  LapTime_lag3, TyreLife_lag1, DirtyAir_lag1),
       y, GapToBest_s, LastRacePace, GapAhead_S1, GapAhead_S2, GapAhead_S3, DirtyAir, PrevLapDT,
       PackCount_S3, LeadLapTime, GapToLeader, LapTime_lag1, LapTime_lag2, LapTime_lag3,
       TyreLife_lag1, DirtyAir_lag1
FROM features"""
SCALED_LAP_TIME_SQL = f"WITH {FEATURES_CTE} SELECT {LAP_KEY_SQL}, y FROM features"
GAP_TO_BEST_SQL = f"WITH {FEATURES_CTE} SELECT {LAP_KEY_SQL}, GapToBest_s FROM features"
RECENT_PACE_SQL = f"WITH {FEATURES_CTE} SELECT {LAP_KEY_SQL}, LastRacePace FROM features"
RECENT_PACE_BY_DATE_SQL = RECENT_PACE_SQL.replace(ROUNDS_BY_NAME, ROUNDS_BY_DATE)
DIRTY_AIR_SQL = (f"WITH {FEATURES_CTE} SELECT {LAP_KEY_SQL}, GapAhead_S1, GapAhead_S2, GapAhead_S3, "
                 "DirtyAir FROM features")
PREV_LAP_DELTA_SQL = f"WITH {FEATURES_CTE} SELECT {LAP_KEY_SQL}, PrevLapDT FROM features"
PACK_COUNT_SQL = f"WITH {FEATURES_CTE} SELECT {LAP_KEY_SQL}, PackCount_S3 FROM features"
GAP_TO_LEADER_SQL = f"WITH {FEATURES_CTE} SELECT {LAP_KEY_SQL}, LeadLapTime, GapToLeader FROM features"
LAG_FEATURES_SQL = (f"WITH {FEATURES_CTE} SELECT {LAP_KEY_SQL}, LapTime_lag1, LapTime_lag2, LapTime_lag3, "
                    "TyreLife_lag1, DirtyAir_lag1 FROM features")

CLEANING_REJECTS_SQL = f"""WITH {TAGGED_CTE}
SELECT * EXCLUDE (rule), rule FROM tagged WHERE rule IN ('compound', 'lap_time', 'position')"""
EVENTS_WITHOUT_LAPS_SQL = """
SELECT event_id, Season, RoundNumber, EventName AS GrandPrix FROM race_calendar
WHERE EventFormat <> 'testing' AND event_id NOT IN (SELECT event_id FROM lap_times)"""

BASIC_FEATURES_SQL = f"""WITH {ANNOTATED_CTE}
SELECT * EXCLUDE (TS_1, TS_2, TS_3, TS_4, TS_5, TS_6, TS_7) FROM annotated"""
ROUND_INDEX_SQL = f"WITH {ANNOTATED_CTE} SELECT Season, GrandPrix, Round FROM rounds"
ROUNDS_BY_DATE_SQL = f"WITH {INGESTED_CTE} {ROUNDS_BY_DATE}"
STINT_LAP_SQL = f"WITH {ANNOTATED_CTE} SELECT {LAP_KEY_SQL}, Season, GrandPrix, Stint, stint_lap FROM annotated"
RACE_PCT_SQL = f"WITH {ANNOTATED_CTE} SELECT {LAP_KEY_SQL}, Season, GrandPrix, RacePct FROM annotated"
TRACK_STATUS_FLAGS_SQL = f"""WITH {ANNOTATED_CTE}
SELECT {LAP_KEY_SQL}, TrackStatus, TS_1, TS_2, TS_3, TS_4, TS_5, TS_6, TS_7 FROM annotated"""
DROP_NEUTRALISED_AND_PIT_SQL = f"""WITH {ANNOTATED_CTE}
SELECT * FROM annotated
WHERE NOT (TS_4 OR TS_5 OR TS_6 OR TS_7 OR PitInTime IS NOT NULL OR PitOutTime IS NOT NULL)"""
QUARANTINE_COMPOUND_SQL = f"""WITH {TAGGED_CTE}
SELECT * EXCLUDE (rule) FROM tagged WHERE rule = 'compound'"""
QUARANTINE_LAP_TIME_SQL = f"""WITH {TAGGED_CTE}
SELECT * EXCLUDE (rule) FROM tagged WHERE rule = 'lap_time'"""
QUARANTINE_POSITION_SQL = f"""WITH {TAGGED_CTE}
SELECT * EXCLUDE (rule) FROM tagged WHERE rule = 'position'"""
DROP_DELETED_GENERATED_SQL = f"""WITH {ANNOTATED_CTE}
SELECT * FROM annotated WHERE NOT (coalesce(Deleted, false) OR coalesce(FeedGenerated, false))"""
PRUNE_COLUMNS_SQL = f"""WITH {ANNOTATED_CTE}
SELECT * EXCLUDE (PitOutTime, PitInTime, Deleted, DeletedReason, FeedGenerated, TS_3, TS_4, TS_5, TS_6, TS_7)
FROM annotated"""
