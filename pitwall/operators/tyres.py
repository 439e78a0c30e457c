"""Tyre and fuel effects: fuel-burn slope, fuel-adjusted pace, compound gaps, degradation.

The degradation slope is a Huber regression per (race, driver, compound).
Reweighted least squares has no built-in aggregate, so each group (at most one
race long) is fitted with NumPy in a grouped pandas function; everything
around it is built-in aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import RACE, SLICKS
from pitwall.session import ship_package

HUBER_T = 1.345          # Huber tuning constant
MAD_NORMAL = 0.67449     # median absolute deviation of a standard normal
PINV_CUTOFF = 1e-10      # relative singular-value cut-off of every least-squares solve


def fuel_slope(long_stint_features: DataFrame) -> DataFrame:
    """OLS slope of scaled pace on race progress per race; null for constant progress."""
    return long_stint_features.groupBy(*RACE).agg(
        F.regr_slope(F.col("y"), F.col("RacePct")).alias("slope"), F.count(F.lit(1)).alias("n"))


def fuel_adjusted_laps(long_stint_features: DataFrame, slopes: DataFrame) -> DataFrame:
    """Slick laps with the race's fuel effect removed: adjusted = y - slope * RacePct."""
    slick = long_stint_features.filter(F.col("Compound").isin(SLICKS))
    return (slick.join(slopes.select(*RACE, "slope"), RACE, "left")
            .withColumn("adjusted", F.col("y") - F.col("slope") * F.col("RacePct"))
            .select("event_id", "Season", "GrandPrix", "Driver", "LapNumber", "Compound", "y", "RacePct",
                    "adjusted"))


def compound_deltas(adjusted: DataFrame, pace: Callable[[str], Column] = F.min) -> DataFrame:
    """Fuel-adjusted pace per slick and race; SOFT - MEDIUM and MEDIUM - HARD.

    ``pace`` sums up the laps on a tyre: ``F.min`` compares the best laps,
    ``F.median`` the usual ones, which one quick lap does not move.
    """
    wide = adjusted.groupBy(*RACE).pivot("Compound", SLICKS).agg(pace("adjusted"))
    return wide.select(*RACE, *SLICKS,
                       (F.col("SOFT") - F.col("MEDIUM")).alias("soft_minus_medium"),
                       (F.col("MEDIUM") - F.col("HARD")).alias("medium_minus_hard"))


def _lstsq(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(x, rcond=PINV_CUTOFF) @ y


def _huber_loss(u: np.ndarray, c: float) -> float:
    a = np.abs(u)
    return float(np.sum(np.where(a <= c, 0.5 * u * u, c * a - 0.5 * c * c)))


def huber_fit(x: np.ndarray, y: np.ndarray, c: float = HUBER_T, max_iter: int = 50,
              tol: float = 1e-8) -> np.ndarray:
    """Huber M-estimate by iteratively reweighted minimum-norm least squares."""
    beta = _lstsq(x, y)
    prev_loss = None
    for _ in range(max_iter):
        r = y - x @ beta
        s = float(np.median(np.abs(r))) / MAD_NORMAL
        if s == 0.0:
            break
        a = np.abs(r)
        wts = np.minimum(1.0, np.divide(c * s, a, out=np.ones_like(a), where=a > 0))
        sw = np.sqrt(wts)
        beta = _lstsq(x * sw[:, None], y * sw)
        loss = _huber_loss((y - x @ beta) / s, c)
        if prev_loss is not None and abs(loss - prev_loss) < tol:
            break
        prev_loss = loss
    return beta


def design_rank(x: np.ndarray) -> int:
    if x.size == 0:
        return 0
    sv = np.linalg.svd(x, compute_uv=False)
    return int(np.sum(sv > PINV_CUTOFF * sv.max())) if sv.max() > 0 else 0


SLOPE_SCHEMA = ("Season int, GrandPrix string, Driver string, Compound string, slope double, "
                "N bigint, rank_deficient boolean")


def _fit_group(min_rows: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        known = pdf.dropna(subset=["TyreLife", "RacePct", "y"])
        x = np.column_stack([np.ones(len(known)), known["TyreLife"].to_numpy(float), known["RacePct"].to_numpy(float)])
        slope = float(huber_fit(x, known["y"].to_numpy(float))[1]) if len(pdf) >= min_rows and len(known) else None
        first = pdf.iloc[0]
        return pd.DataFrame([{
            "Season": int(first["Season"]), "GrandPrix": first["GrandPrix"], "Driver": first["Driver"],
            "Compound": first["Compound"], "slope": slope, "N": len(pdf), "rank_deficient": design_rank(x) < 3,
        }])
    return fit


def degradation_slopes(features: DataFrame, min_rows: int = 8, max_stint_lap: int = 50) -> DataFrame:
    """Huber TyreLife slope of scaled pace per (race, driver, slick compound).

    Uses laps with 2 <= stint_lap < ``max_stint_lap``. N counts all of them;
    the fit leaves out those with a null TyreLife. The slope is null for groups
    of fewer than ``min_rows`` laps and for groups without any TyreLife.
    """
    ship_package(features.sparkSession)
    laps = (features.filter(F.col("Compound").isin(SLICKS)
                            & (F.col("stint_lap") >= 2) & (F.col("stint_lap") < max_stint_lap))
            .select("Season", "GrandPrix", "Driver", "Compound", "TyreLife", "RacePct", "y"))
    return laps.groupBy("Season", "GrandPrix", "Driver", "Compound").applyInPandas(
        _fit_group(min_rows), SLOPE_SCHEMA)


def _slick_cells(keys: DataFrame) -> DataFrame:
    return keys.withColumn("Compound", F.explode(F.array(*[F.lit(c) for c in SLICKS])))


def track_degradation(slopes: DataFrame) -> DataFrame:
    """Race x slick table of median slope and the laps behind each cell."""
    cells = _slick_cells(slopes.select(*RACE).distinct())
    agg = slopes.groupBy(*RACE, "Compound").agg(F.median("slope").alias("median_slope"),
                                                F.sum("N").alias("N"))
    return (cells.join(agg, RACE + ["Compound"], "left")
            .select(*RACE, "Compound", "median_slope", F.coalesce("N", F.lit(0)).cast("bigint").alias("N")))


def driver_degradation(slopes: DataFrame) -> DataFrame:
    """Driver x slick table of median slope per season, with the driver's season average."""
    keys = ["Season", "Driver"]
    cells = _slick_cells(slopes.select(*keys).distinct())
    agg = slopes.groupBy(*keys, "Compound").agg(F.median("slope").alias("median_slope"),
                                                F.sum("N").alias("N"))
    out = (cells.join(agg, keys + ["Compound"], "left")
           .withColumn("N", F.coalesce("N", F.lit(0)).cast("bigint")))
    totals = out.groupBy(*keys).agg(F.sum("N").alias("total_N"), F.avg("median_slope").alias("season_avg"))
    return (out.join(totals, keys)
            .select("Season", "Driver", "Compound", "median_slope", "N",
                    F.col("total_N").cast("bigint").alias("total_N"), "season_avg")
            .orderBy(F.col("season_avg").asc_nulls_last(), "Driver", "Compound", "Season"))
