"""Jobs of the tyre, fuel and statistical model reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import stats as st
from pitwall.operators import tyres as ty
from pitwall.operators.cleaning import long_stints as _long_stints
from pitwall.plans.laps import FEATURES_CTE, load_scaled
from pitwall.session import stored


def _long_features(spark, data_dir):
    return _long_stints(load_scaled(spark, data_dir))


def fuel_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race, OLS slope of scaled pace on race progress over long stints."""
    return ty.fuel_slope(_long_features(spark, data_dir))


def fuel_adjusted_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slick long-stint laps with the race's fuel effect removed."""
    laps = _long_features(spark, data_dir)
    return ty.fuel_adjusted_laps(laps, ty.fuel_slope(laps))


def compound_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race, soft-medium and medium-hard gaps of fuel-adjusted pace."""
    laps = _long_features(spark, data_dir)
    return ty.compound_deltas(ty.fuel_adjusted_laps(laps, ty.fuel_slope(laps)))


def median_compound_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race, soft-medium and medium-hard gaps between the median fuel-adjusted laps."""
    laps = _long_features(spark, data_dir)
    return ty.compound_deltas(ty.fuel_adjusted_laps(laps, ty.fuel_slope(laps)), F.median)


def degradation_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Huber tyre-degradation slope per race, driver and slick compound."""
    return ty.degradation_slopes(load_scaled(spark, data_dir))


def track_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race x compound median degradation slopes."""
    return ty.track_degradation(stored(degradation_slopes(spark, data_dir), "slopes"))


def driver_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver x compound median degradation slopes per season."""
    return ty.driver_degradation(stored(degradation_slopes(spark, data_dir), "slopes"))


def compound_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type II ANOVA of scaled pace on compound and tyre age."""
    return st.compound_anova(load_scaled(spark, data_dir))


def driver_mixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """REML mixed model of scaled pace on tyre age with driver intercepts."""
    return st.driver_mixed_model(load_scaled(spark, data_dir))


def pace_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOWESS curve of scaled pace against race progress."""
    return st.pace_trend(load_scaled(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

LONG_FEATURES_CTE = FEATURES_CTE + """,
long_feat AS (
  SELECT * EXCLUDE (longest) FROM (
    SELECT *, max(stint_lap) OVER (PARTITION BY Season, GrandPrix, Driver, Stint) AS longest
    FROM features WHERE Stint IS NOT NULL) WHERE longest >= 10
),
slopes AS (
  SELECT Season, GrandPrix, regr_slope(y, RacePct) AS slope, count(*)::BIGINT AS n FROM long_feat GROUP BY ALL
),
adjusted AS (
  SELECT l.event_id, l.Season, l.GrandPrix, l.Driver, l.LapNumber, l.Compound, l.y, l.RacePct,
         l.y - s.slope * l.RacePct AS adjusted
  FROM long_feat l LEFT JOIN slopes s USING (Season, GrandPrix)
  WHERE l.Compound IN ('SOFT', 'MEDIUM', 'HARD')
)"""

FUEL_SLOPE_SQL = f"""WITH {LONG_FEATURES_CTE}
SELECT Season, GrandPrix, CASE WHEN var_pop(RacePct) > 0 THEN regr_slope(y, RacePct) END AS slope,
       count(*)::BIGINT AS n
FROM long_feat GROUP BY ALL"""
FUEL_ADJUSTED_LAPS_SQL = f"WITH {LONG_FEATURES_CTE} SELECT * FROM adjusted"
COMPOUND_DELTAS_SQL = f"""WITH {LONG_FEATURES_CTE}
SELECT Season, GrandPrix, SOFT, MEDIUM, HARD, SOFT - MEDIUM AS soft_minus_medium, MEDIUM - HARD AS medium_minus_hard
FROM (SELECT Season, GrandPrix,
             min(adjusted) FILTER (WHERE Compound = 'SOFT') AS SOFT,
             min(adjusted) FILTER (WHERE Compound = 'MEDIUM') AS MEDIUM,
             min(adjusted) FILTER (WHERE Compound = 'HARD') AS HARD
      FROM adjusted GROUP BY ALL)"""
MEDIAN_COMPOUND_DELTAS_SQL = COMPOUND_DELTAS_SQL.replace("min(adjusted)", "median(adjusted)")
