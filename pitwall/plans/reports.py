"""Jobs of the season and race reports, and pit-stop summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import pits as pt
from pitwall.operators import reports as rp
from pitwall.plans.laps import (ANNOTATED_CTE, CLEAN_CTE, FEATURES_CTE, load_annotated, load_cleaning,
                                load_ingested, load_scaled)
from pitwall.sources.schemas import ANNOTATED_COLUMNS
from pitwall.operators.features import scaled_lap_time


def _scaled(clean: DataFrame) -> DataFrame:
    """Clean laps with the scaled lap time y (the only feature the season reports read)."""
    return scaled_lap_time(clean)


def participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds with clean laps per driver and the part-season flag."""
    return rp.participation(load_cleaning(spark, data_dir).clean)


def laps_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed laps removed by cleaning per driver and season."""
    return rp.laps_lost(load_ingested(spark, data_dir), load_cleaning(spark, data_dir).clean)


def final_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's last lap of each race."""
    return rp.final_laps(load_annotated(spark, data_dir))


def finishing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified finishing positions of drivers covering 90% of the race."""
    return rp.finishing_order(rp.final_laps(load_annotated(spark, data_dir)))


def average_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean classified finish per driver and season."""
    result = load_cleaning(spark, data_dir)
    annotated = result.tagged.select(*ANNOTATED_COLUMNS)
    return rp.average_finish(rp.finishing_order(rp.final_laps(annotated)), rp.participation(result.clean))


def pace_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled-pace percentiles per driver and season."""
    clean = load_cleaning(spark, data_dir).clean
    return rp.pace_percentiles(_scaled(clean), rp.participation(clean))


def percentile_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest P10, P25 and P50 per season and their holders."""
    return rp.percentile_leaders(pace_percentiles(spark, data_dir))


def driver_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean within-stint coefficient of variation per driver."""
    clean = load_cleaning(spark, data_dir).clean
    return rp.driver_consistency(clean, rp.participation(clean))


def stint_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of scaled pace around stint medians per driver."""
    clean = load_cleaning(spark, data_dir).clean
    return rp.stint_variability(_scaled(clean), rp.participation(clean))


def compound_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of scaled pace per slick compound."""
    return rp.compound_distribution(load_scaled(spark, data_dir))


def stint_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stint length per slick compound."""
    return rp.stint_length(load_cleaning(spark, data_dir).clean)


def race_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team, fastest lap and tyre stints per driver and race."""
    return rp.race_summary(load_annotated(spark, data_dir))


def race_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races and the drivers in each."""
    return rp.race_roster(load_annotated(spark, data_dir))


def neutralised_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of neutralised lap numbers per race."""
    return rp.neutralised_spans(load_annotated(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lap-to-lap trace segments of every driver in every race."""
    return rp.head_to_head(load_annotated(spark, data_dir))


def rubber_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track speed-up from lap 2 to the penultimate clean lap per race."""
    return rp.rubber_in(load_scaled(spark, data_dir))


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pit stop and its pit-lane duration."""
    return pt.pit_stops(load_annotated(spark, data_dir))


def pit_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of pit-stop durations per team and season."""
    return pt.pit_by_team(pt.pit_stops(load_annotated(spark, data_dir)))


def pit_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pit-stop duration per race."""
    return pt.pit_by_race(pt.pit_stops(load_annotated(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL

PARTICIPATION_CTE = """,
participation AS (
  SELECT d.Season, d.Driver, d.rounds, m.max_round, d.rounds <= 2 / 3 * m.max_round AS part_season,
         CASE WHEN d.rounds <= 2 / 3 * m.max_round THEN d.Driver || '*' ELSE d.Driver END AS label
  FROM (SELECT Season, Driver, count(DISTINCT Round)::BIGINT AS rounds FROM clean GROUP BY ALL) d
  JOIN (SELECT Season, max(Round) AS max_round FROM clean GROUP BY ALL) m USING (Season)
)"""

PARTICIPATION_SQL = f"WITH {CLEAN_CTE}{PARTICIPATION_CTE} SELECT * FROM participation"

LAPS_LOST_SQL = f"""WITH {CLEAN_CTE}
SELECT t.Season, t.Driver, t.total_laps, coalesce(c.n, 0)::BIGINT AS clean_laps,
       (t.total_laps - coalesce(c.n, 0))::BIGINT AS lost_laps,
       CASE WHEN t.total_laps > 0 THEN 100.0 * (t.total_laps - coalesce(c.n, 0)) / t.total_laps END AS pct_lost
FROM (SELECT Season, Driver, count(LapTime)::BIGINT AS total_laps FROM ingested GROUP BY ALL) t
LEFT JOIN (SELECT Season, Driver, count(LapTime) AS n FROM clean GROUP BY ALL) c USING (Season, Driver)"""

FINAL_LAPS_CTE = """,
final_laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Season, GrandPrix, Driver ORDER BY LapNumber DESC) AS rn
    FROM annotated) WHERE rn = 1
),
finishing AS (
  SELECT Season, GrandPrix, Driver, LapNumber,
         (row_number() OVER (PARTITION BY Season, GrandPrix
                             ORDER BY LapNumber DESC, LapStartTime ASC NULLS LAST, Driver))::INT AS FinalPos
  FROM final_laps WHERE RacePct >= 0.90
)"""

FINAL_LAPS_SQL = f"WITH {ANNOTATED_CTE}{FINAL_LAPS_CTE} SELECT * FROM final_laps"
FINISHING_ORDER_SQL = f"WITH {ANNOTATED_CTE}{FINAL_LAPS_CTE} SELECT * FROM finishing"
AVERAGE_FINISH_SQL = f"""WITH {CLEAN_CTE}{FINAL_LAPS_CTE}{PARTICIPATION_CTE}
SELECT f.Season, f.Driver, avg(f.FinalPos) AS avg_finish, count(*)::BIGINT AS races, any_value(p.part_season) AS part_season
FROM finishing f LEFT JOIN participation p USING (Season, Driver) GROUP BY f.Season, f.Driver"""

PACE_PERCENTILES_CTE = """,
pace AS (
  SELECT f.Season, f.Driver,
         quantile_cont(y, 0.10) AS P10, quantile_cont(y, 0.25) AS P25,
         quantile_cont(y, 0.50) AS P50, quantile_cont(y, 0.90) AS P90
  FROM features f GROUP BY f.Season, f.Driver
)"""

PACE_PERCENTILES_SQL = f"""WITH {FEATURES_CTE}{PARTICIPATION_CTE}{PACE_PERCENTILES_CTE}
SELECT pace.*, p.part_season FROM pace LEFT JOIN participation p USING (Season, Driver)"""

PERCENTILE_LEADERS_SQL = f"""WITH {FEATURES_CTE}{PACE_PERCENTILES_CTE},
long AS (
  SELECT Season, Driver, P50, 'P10' AS percentile, P10 AS value FROM pace
  UNION ALL SELECT Season, Driver, P50, 'P25', P25 FROM pace
  UNION ALL SELECT Season, Driver, P50, 'P50', P50 FROM pace
)
SELECT Season, percentile, value, Driver FROM (
  SELECT *, row_number() OVER (PARTITION BY Season, percentile ORDER BY value, P50, Driver) AS rn FROM long)
WHERE rn = 1"""

DRIVER_CONSISTENCY_SQL = f"""WITH {CLEAN_CTE}{PARTICIPATION_CTE},
stints AS (
  SELECT Season, Driver, 100.0 * stddev_samp(LapTimeSeconds) / avg(LapTimeSeconds) AS cv
  FROM clean WHERE Stint IS NOT NULL GROUP BY Season, GrandPrix, Driver, Stint
  HAVING count(LapTimeSeconds) >= 2
)
SELECT s.Season, s.Driver, avg(cv) AS mean_cv, count(*)::BIGINT AS stints, any_value(p.part_season) AS part_season
FROM stints s LEFT JOIN participation p USING (Season, Driver) GROUP BY s.Season, s.Driver"""

STINT_VARIABILITY_SQL = f"""WITH {FEATURES_CTE}{PARTICIPATION_CTE},
devs AS (
  SELECT Season, Driver, y - median(y) OVER (PARTITION BY Season, GrandPrix, Driver, Stint) AS dev
  FROM features WHERE Stint IS NOT NULL
)
SELECT d.Season, d.Driver, stddev_samp(dev) AS std_scaled, count(*)::BIGINT AS n, any_value(p.part_season) AS part_season
FROM devs d LEFT JOIN participation p USING (Season, Driver) GROUP BY d.Season, d.Driver"""

BOX_SQL = """
SELECT {keys}, count(*)::BIGINT AS n, any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS whisker_low,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM (SELECT *, quantile_cont(v, 0.25) OVER g AS q1, quantile_cont(v, 0.5) OVER g AS med,
             quantile_cont(v, 0.75) OVER g AS q3
      FROM vals WINDOW g AS (PARTITION BY {keys}))
GROUP BY {keys}"""

COMPOUND_DISTRIBUTION_SQL = f"""WITH {FEATURES_CTE},
vals AS (SELECT Compound, y AS v FROM features WHERE Compound IN ('SOFT', 'MEDIUM', 'HARD') AND y IS NOT NULL)
{BOX_SQL.format(keys='Compound')}"""

STINT_LENGTH_SQL = f"""WITH {CLEAN_CTE},
lengths AS (SELECT Compound, max(stint_lap) AS len FROM clean WHERE Stint IS NOT NULL
            GROUP BY Season, GrandPrix, Driver, Stint, Compound),
slicks(Compound) AS (VALUES ('SOFT'), ('MEDIUM'), ('HARD'))
SELECT s.Compound, avg(l.len) AS avg_stint_laps, count(l.len)::BIGINT AS stints
FROM slicks s LEFT JOIN lengths l USING (Compound) GROUP BY s.Compound"""

RACE_SUMMARY_SQL = f"""WITH {ANNOTATED_CTE},
stints AS (
  SELECT Season, GrandPrix, Driver, Stint,
         coalesce(arg_min_null(Compound, LapNumber), 'None') || '(' || count(*) || ' laps)' AS entry
  FROM annotated WHERE Stint IS NOT NULL GROUP BY ALL
),
joined AS (
  SELECT Season, GrandPrix, Driver, string_agg(entry, '; ' ORDER BY Stint) AS stints FROM stints GROUP BY ALL
),
drivers AS (
  SELECT Season, GrandPrix, Driver, max(LapNumber) AS last_lap, arg_min(Team, LapNumber) AS Team,
         min(LapTimeSeconds) AS fastest_s
  FROM annotated GROUP BY ALL
)
SELECT d.Season, d.GrandPrix, d.Driver, (max(d.last_lap) OVER (PARTITION BY d.Season, d.GrandPrix))::INT AS race_laps,
       d.Team, d.fastest_s, coalesce(j.stints, '') AS stints
FROM drivers d LEFT JOIN joined j USING (Season, GrandPrix, Driver)"""

RACE_ROSTER_SQL = f"WITH {ANNOTATED_CTE} SELECT DISTINCT Season, GrandPrix, Driver FROM annotated"

NEUTRALISED_SPANS_SQL = f"""WITH {ANNOTATED_CTE},
laps AS (SELECT Season, GrandPrix, LapNumber FROM annotated GROUP BY ALL
         HAVING bool_or(TS_4 OR TS_5 OR TS_6 OR TS_7))
SELECT Season, GrandPrix, min(LapNumber) AS start_lap, max(LapNumber) AS end_lap
FROM (SELECT *, LapNumber - row_number() OVER (PARTITION BY Season, GrandPrix ORDER BY LapNumber) AS island FROM laps)
GROUP BY Season, GrandPrix, island"""

HEAD_TO_HEAD_SQL = f"""WITH {ANNOTATED_CTE},
seg AS (
  SELECT *, lead(LapNumber) OVER o AS next_lap, lead(LapTimeSeconds) OVER o AS next_t,
         lead(PitOutTime) OVER o AS next_out
  FROM annotated WINDOW o AS (PARTITION BY Season, GrandPrix, Driver ORDER BY LapNumber)
)
SELECT Season, GrandPrix, Driver, LapNumber, LapTimeSeconds AS t, next_lap, next_t,
  CASE WHEN PitInTime IS NOT NULL AND next_out IS NOT NULL THEN 'pit'
       WHEN PitInTime IS NOT NULL OR PitOutTime IS NOT NULL THEN 'pit'
       WHEN Position IS NULL THEN 'crash'
       WHEN Compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') THEN Compound END AS state
FROM seg WHERE next_lap IS NOT NULL"""

RUBBER_IN_SQL = f"""WITH {FEATURES_CTE},
per_lap AS (SELECT Season, GrandPrix, LapNumber, avg(y) AS m FROM features GROUP BY ALL),
marked AS (SELECT *, max(LapNumber) OVER (PARTITION BY Season, GrandPrix) AS L FROM per_lap)
SELECT Season, GrandPrix,
       CASE WHEN count(*) >= 3 THEN max(CASE WHEN LapNumber = 2 THEN m END)
                                    - max(CASE WHEN LapNumber = L - 1 THEN m END) END AS delta_scaled
FROM marked GROUP BY Season, GrandPrix"""

PIT_STOPS_CTE = """,
stops AS (
  SELECT Season, GrandPrix, Driver, LapNumber, Team, duration_s FROM (
    SELECT a.Season, a.GrandPrix, a.Driver, a.LapNumber, a.Team,
           (b.PitOutTime - a.PitInTime) / 1e6 AS duration_s
    FROM annotated a JOIN annotated b
      ON a.Season = b.Season AND a.GrandPrix = b.GrandPrix AND a.Driver = b.Driver
     AND b.LapNumber = a.LapNumber + 1
    WHERE a.PitInTime IS NOT NULL AND b.PitOutTime IS NOT NULL
      AND NOT (a.TS_4 OR a.TS_5 OR a.TS_6 OR a.TS_7) AND NOT (b.TS_4 OR b.TS_5 OR b.TS_6 OR b.TS_7))
  WHERE duration_s > 0 AND duration_s < 60
)"""

PIT_STOPS_SQL = f"WITH {ANNOTATED_CTE}{PIT_STOPS_CTE} SELECT * FROM stops"
PIT_BY_TEAM_SQL = f"""WITH {ANNOTATED_CTE}{PIT_STOPS_CTE},
vals AS (SELECT Season, Team, duration_s AS v FROM stops)
{BOX_SQL.format(keys='Season, Team')}"""
PIT_BY_RACE_SQL = f"""WITH {ANNOTATED_CTE}{PIT_STOPS_CTE}
SELECT Season, GrandPrix, median(duration_s) AS median_s, count(*)::BIGINT AS stops FROM stops GROUP BY ALL"""
