"""Jobs of the telemetry chain: cohort selection, interval join and style vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import telemetry as tm
from pitwall.plans.laps import INGESTED_CTE, load_cleaning, load_ingested
from pitwall.session import persist_partitioned, scratch_path
from pitwall.sources.tables import read_table


def _telemetry(spark, data_dir):
    return read_table(spark, data_dir, "car_telemetry")


def regular_drivers(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    """Ingested laps of drivers with at least ``min_races`` races in the season."""
    return tm.regular_drivers(load_ingested(spark, data_dir), min_races)


def complete_races(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    """Regular drivers' laps in races that every regular driver entered."""
    return tm.complete_races(tm.regular_drivers(load_ingested(spark, data_dir), min_races), min_races)


def fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's fastest lap of each race, whole row."""
    return tm.fastest_laps(load_ingested(spark, data_dir))


def lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lap's telemetry samples."""
    return tm.lap_telemetry(load_ingested(spark, data_dir), _telemetry(spark, data_dir))


def load_best_lap_telemetry(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    return tm.best_lap_telemetry(load_ingested(spark, data_dir), _telemetry(spark, data_dir), min_races)


def best_lap_telemetry(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    """Style measures of regular drivers' fastest laps, written partitioned by Season."""
    path = scratch_path(spark, "best_lap_telemetry")
    return persist_partitioned(load_best_lap_telemetry(spark, data_dir, min_races), path)


def load_cohort_telemetry(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    ingested = load_ingested(spark, data_dir)
    clean = load_cleaning(spark, data_dir).clean
    summaries = tm.best_lap_telemetry(ingested, _telemetry(spark, data_dir), min_races)
    return tm.cohort_telemetry(summaries, clean, min_races)


def cohort_telemetry(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    """Best-lap summaries restricted to the clean cohort's (race, driver) pairs."""
    return load_cohort_telemetry(spark, data_dir, min_races)


def race_zscores(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    """Style measures standardised within each race."""
    return tm.race_zscores(load_cohort_telemetry(spark, data_dir, min_races))


def load_driver_style(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    return tm.driver_style(tm.race_zscores(load_cohort_telemetry(spark, data_dir, min_races)))


def driver_style(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    """One style vector per driver and season."""
    return load_driver_style(spark, data_dir, min_races)


# ---------------------------------------------------------------- reference SQL

def cohort_sql(min_races: int) -> str:
    """Common table expressions of the telemetry chain for a given ``min_races``."""
    from pitwall.plans.laps import CLEAN_CTE
    return CLEAN_CTE + f""",
samples AS (
  SELECT DISTINCT * FROM car_telemetry
  WHERE Speed IS NOT NULL AND Throttle IS NOT NULL AND Brake IS NOT NULL AND nGear IS NOT NULL
),
reg AS (
  SELECT Season, Driver FROM ingested GROUP BY ALL HAVING count(DISTINCT GrandPrix) >= {min_races}
),
reg_laps AS (SELECT i.* FROM ingested i SEMI JOIN reg USING (Season, Driver)),
complete AS (
  SELECT p.Season, p.GrandPrix FROM (SELECT DISTINCT Season, GrandPrix, Driver FROM reg_laps) p
  SEMI JOIN (SELECT Season, Driver FROM reg_laps GROUP BY ALL
             HAVING count(DISTINCT GrandPrix) >= {min_races}) r USING (Season, Driver)
  GROUP BY p.Season, p.GrandPrix
  HAVING count(*) = (SELECT count(*) FROM (SELECT Season, Driver FROM reg_laps GROUP BY ALL
                       HAVING count(DISTINCT GrandPrix) >= {min_races}) r2 WHERE r2.Season = p.Season)
),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (PARTITION BY Season, GrandPrix, Driver ORDER BY LapTimeSeconds, LapNumber) AS rn
    FROM reg_laps l SEMI JOIN complete USING (Season, GrandPrix) WHERE LapTimeSeconds IS NOT NULL)
  WHERE rn = 1
),
summaries AS (
  SELECT b.Season, b.GrandPrix, b.Driver, b.LapNumber, any_value(b.LapTimeSeconds) AS LapTimeSeconds,
         avg(s.Brake::INT) AS MeanBrake, avg(s.Throttle) AS MeanThrottle, avg(s.nGear) AS AvgGear,
         avg(CASE WHEN s.Throttle > 0 AND s.Speed < 150 THEN s.Speed END) AS CornerExitSpd
  FROM best b JOIN samples s ON b.event_id = s.event_id AND b.Driver = s.Driver
   AND s.SessionTime BETWEEN b.LapStartTime AND b.Time
  GROUP BY b.Season, b.GrandPrix, b.Driver, b.LapNumber
),
creg AS (SELECT Season, Driver FROM clean GROUP BY ALL HAVING count(DISTINCT GrandPrix) >= {min_races}),
creg_laps AS (SELECT c.* FROM clean c SEMI JOIN creg USING (Season, Driver)),
creg2 AS (SELECT Season, Driver FROM creg_laps GROUP BY ALL HAVING count(DISTINCT GrandPrix) >= {min_races}),
ccomplete AS (
  SELECT p.Season, p.GrandPrix FROM (SELECT DISTINCT Season, GrandPrix, Driver FROM creg_laps) p
  SEMI JOIN creg2 USING (Season, Driver) GROUP BY p.Season, p.GrandPrix
  HAVING count(*) = (SELECT count(*) FROM creg2 WHERE creg2.Season = p.Season)
),
cohort AS (
  SELECT s.* FROM summaries s SEMI JOIN (
    SELECT DISTINCT Season, GrandPrix, Driver FROM creg_laps SEMI JOIN ccomplete USING (Season, GrandPrix)) k
  USING (Season, GrandPrix, Driver)
),
zs AS (
  SELECT Season, GrandPrix, Driver,
    CASE WHEN MeanBrake IS NULL THEN NULL WHEN stddev_pop(MeanBrake) OVER r = 0 THEN 0.0
         ELSE (MeanBrake - avg(MeanBrake) OVER r) / stddev_pop(MeanBrake) OVER r END AS MeanBrake_z,
    CASE WHEN MeanThrottle IS NULL THEN NULL WHEN stddev_pop(MeanThrottle) OVER r = 0 THEN 0.0
         ELSE (MeanThrottle - avg(MeanThrottle) OVER r) / stddev_pop(MeanThrottle) OVER r END AS MeanThrottle_z,
    CASE WHEN AvgGear IS NULL THEN NULL WHEN stddev_pop(AvgGear) OVER r = 0 THEN 0.0
         ELSE (AvgGear - avg(AvgGear) OVER r) / stddev_pop(AvgGear) OVER r END AS AvgGear_z,
    CASE WHEN CornerExitSpd IS NULL THEN NULL WHEN stddev_pop(CornerExitSpd) OVER r = 0 THEN 0.0
         ELSE (CornerExitSpd - avg(CornerExitSpd) OVER r) / stddev_pop(CornerExitSpd) OVER r END AS CornerExitSpd_z
  FROM cohort WINDOW r AS (PARTITION BY Season, GrandPrix)
),
style AS (
  SELECT Season, Driver, avg(MeanBrake_z) AS MeanBrake, avg(MeanThrottle_z) AS MeanThrottle,
         avg(AvgGear_z) AS AvgGear, avg(CornerExitSpd_z) AS CornerExitSpd
  FROM zs GROUP BY ALL
)"""


def regular_drivers_sql(min_races: int) -> str:
    return f"WITH {cohort_sql(min_races)} SELECT * FROM reg_laps"


def complete_races_sql(min_races: int) -> str:
    return f"WITH {cohort_sql(min_races)} SELECT * FROM reg_laps SEMI JOIN complete USING (Season, GrandPrix)"


def best_lap_telemetry_sql(min_races: int) -> str:
    return f"WITH {cohort_sql(min_races)} SELECT * FROM summaries"


def cohort_telemetry_sql(min_races: int) -> str:
    return f"WITH {cohort_sql(min_races)} SELECT * FROM cohort"


def race_zscores_sql(min_races: int) -> str:
    return f"WITH {cohort_sql(min_races)} SELECT * FROM zs"


def driver_style_sql(min_races: int) -> str:
    return f"WITH {cohort_sql(min_races)} SELECT * FROM style"


REGULAR_DRIVERS_SQL = regular_drivers_sql(15)
COMPLETE_RACES_SQL = complete_races_sql(15)
BEST_LAP_TELEMETRY_SQL = best_lap_telemetry_sql(15)
COHORT_TELEMETRY_SQL = cohort_telemetry_sql(15)
RACE_ZSCORES_SQL = race_zscores_sql(15)
DRIVER_STYLE_SQL = driver_style_sql(15)

FASTEST_LAPS_SQL = f"""WITH {INGESTED_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Season, GrandPrix, Driver ORDER BY LapTimeSeconds, LapNumber) AS rn
  FROM ingested WHERE LapTimeSeconds IS NOT NULL) WHERE rn = 1"""

LAP_TELEMETRY_SQL = f"""WITH {INGESTED_CTE},
samples AS (
  SELECT DISTINCT * FROM car_telemetry
  WHERE Speed IS NOT NULL AND Throttle IS NOT NULL AND Brake IS NOT NULL AND nGear IS NOT NULL
)
SELECT l.event_id, l.Season, l.GrandPrix, l.Driver, l.LapNumber, s.SessionTime, s.Speed, s.Throttle, s.Brake, s.nGear
FROM ingested l JOIN samples s ON l.event_id = s.event_id AND l.Driver = s.Driver
 AND s.SessionTime >= l.LapStartTime AND s.SessionTime <= l.Time"""
