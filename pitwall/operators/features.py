"""Per-lap features of clean laps: scaled pace, gaps, traffic and lags.

All windows are keyed by a race (or race and driver, or race and lap number),
so they share one hash partitioning on the race. The only feature that spans
races, ``LastRacePace``, is built from small per-(race, driver) and
per-(season, driver) tables of each driver's last three scaled laps, carried
forward and joined back: no window ever holds a driver's whole career.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import RACE, RACE_DRIVER, RACE_LAP, w
from pitwall.session import materialize
from pitwall.sources.schemas import CLEAN_COLUMNS

INF = float("inf")
FEATURE_COLUMNS = [
    "y", "GapToBest_s", "LastRacePace", "GapAhead_S1", "GapAhead_S2", "GapAhead_S3",
    "DirtyAir", "PrevLapDT", "PackCount_S3", "LeadLapTime", "GapToLeader",
    "LapTime_lag1", "LapTime_lag2", "LapTime_lag3", "TyreLife_lag1", "DirtyAir_lag1",
]
LAP_KEY = ["event_id", "Driver", "LapNumber"]
def _t() -> Column:
    return F.col("LapTimeSeconds")


def _by_lap() -> Window:
    return w(RACE_DRIVER, "LapNumber")


def scaled_lap_time(laps: DataFrame) -> DataFrame:
    """y = (t - race min) / (race max - race min); a zero range divides by 1."""
    lo, hi = F.min(_t()).over(w(RACE)), F.max(_t()).over(w(RACE))
    span = hi - lo
    return laps.withColumn("y", (_t() - lo) / F.when(span == 0, F.lit(1.0)).otherwise(span))


def gap_to_best(laps: DataFrame) -> DataFrame:
    """Seconds slower than the driver's best clean lap of the race."""
    return laps.withColumn("GapToBest_s", _t() - F.min(_t()).over(w(RACE_DRIVER)))


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Fastest clean time on the lap number, and the gap to it."""
    return (laps.withColumn("LeadLapTime", F.min(_t()).over(w(RACE_LAP)))
            .withColumn("GapToLeader", _t() - F.col("LeadLapTime")))


def _sector_gap(k: int) -> Column:
    s = F.col(f"Sector{k}SessionTime")
    order = w(RACE_LAP, s.asc_nulls_last(), F.col("Driver"))
    prev = F.lag(s).over(order)
    return F.when(s.isNull() | prev.isNull(), F.lit(INF)).otherwise((s - prev) / F.lit(1_000_000.0))


def dirty_air(laps: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Gap to the car ahead at each sector line on the same lap number, and a traffic flag."""
    out = laps.withColumns({f"GapAhead_S{k}": _sector_gap(k) for k in (1, 2, 3)})
    close = (F.col("GapAhead_S1") <= threshold) | (F.col("GapAhead_S2") <= threshold) | \
            (F.col("GapAhead_S3") <= threshold)
    return out.withColumn("DirtyAir", close.cast("int"))


def pack_count(laps_with_gaps: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Cars on the lap number within ``threshold`` of the car ahead at sector 3."""
    return laps_with_gaps.withColumn(
        "PackCount_S3", F.count_if(F.col("GapAhead_S3") <= threshold).over(w(RACE_LAP)).cast("int"))


def prev_lap_delta(laps: DataFrame) -> DataFrame:
    """t minus the driver's previous clean lap time in the race; 0 on the first."""
    return laps.withColumn("PrevLapDT", F.coalesce(_t() - F.lag(_t()).over(_by_lap()), F.lit(0.0)))


def lag_features(laps_with_dirty_air: DataFrame) -> DataFrame:
    """Lap time of the previous three clean laps, tyre age and traffic of the previous one."""
    order = _by_lap()
    return laps_with_dirty_air.withColumns({
        "LapTime_lag1": F.lag(_t(), 1).over(order),
        "LapTime_lag2": F.lag(_t(), 2).over(order),
        "LapTime_lag3": F.lag(_t(), 3).over(order),
        "TyreLife_lag1": F.lag("TyreLife", 1).over(order),
        "DirtyAir_lag1": F.lag("DirtyAir", 1).over(order),
    })


def _last(values: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of them when shorter)."""
    return F.slice(values, F.greatest(F.size(values) - F.lit(n - 1), F.lit(1)), n)


def _carry(tails: DataFrame, keys: list[str], order: str, laps_back: int) -> Column:
    """Concatenated tails of the previous ``laps_back`` rows of ``tails`` within ``keys``."""
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(-laps_back, -1)
    return F.flatten(F.collect_list("_tail").over(frame))


def recent_pace(scaled: DataFrame, laps_back: int = 3) -> DataFrame:
    """Mean y of the driver's previous ``laps_back`` clean laps, across races and seasons.

    Laps are ordered per driver by (Season, Round, LapNumber). Inside a race the
    previous laps come from ``lag``. Earlier laps are carried in two levels, so
    no window spans a driver's career of races: each race's last ``laps_back``
    values are carried over the previous races of the same season, and each
    season's last values over the driver's previous seasons (one row per
    season). Every race and season with clean laps has at least one, so the
    previous ``laps_back`` of them always suffice.
    """
    order = _by_lap()
    empty = F.array().cast("array<double>")
    laps = scaled.withColumns({
        "_in_race": F.array(*[F.lag("y", i).over(order) for i in range(laps_back, 0, -1)]),
        "_from_end": F.row_number().over(w(RACE_DRIVER, F.col("LapNumber").desc())),
    })
    race_tails = (laps.filter(F.col("_from_end") <= laps_back)
                  .groupBy(*RACE_DRIVER, "Round")
                  .agg(F.sort_array(F.collect_list(F.struct("LapNumber", "y"))).alias("_tail"))
                  .withColumn("_tail", F.col("_tail.y")))
    # One small row per race and driver, read by two branches below: store it once so
    # neither branch re-runs the race windows over every clean lap.
    race_tails = materialize(race_tails)
    in_season = race_tails.withColumn("_season_carry", _carry(race_tails, ["Driver", "Season"], "Round", laps_back))
    season_tails = (in_season.withColumn("_last_round", F.max("Round").over(Window.partitionBy("Driver", "Season")))
                    .filter(F.col("Round") == F.col("_last_round"))
                    .select("Driver", "Season",
                            _last(F.concat(F.coalesce("_season_carry", empty), "_tail"), laps_back).alias("_tail")))
    earlier = season_tails.withColumn("_career", _carry(season_tails, ["Driver"], "Season", laps_back)) \
        .select("Driver", "Season", "_career")
    # One row per race with a map by driver: joined by race, it comes to the laps and leaves them where they are.
    carry = (in_season.join(earlier, ["Driver", "Season"], "left").groupBy(*RACE)
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 "Driver", F.concat(F.coalesce("_career", empty), F.coalesce("_season_carry", empty))))).alias("_carry")))
    joined = laps.join(carry, RACE, "left")
    own = F.try_element_at("_carry", F.col("Driver"))
    prev = F.filter(F.concat(F.coalesce(own, empty), F.col("_in_race")), lambda v: v.isNotNull())
    last = _last(prev, laps_back)
    total = F.aggregate(last, F.lit(0.0), lambda acc, v: acc + v)
    pace = F.when(F.size(last) > 0, total / F.size(last))
    return joined.withColumn("LastRacePace", pace).drop("_in_race", "_from_end", "_carry")


def lap_features(clean: DataFrame, threshold: float = 2.0) -> DataFrame:
    """All per-lap features of clean laps; one output row per clean lap.

    Lap columns that no feature reads may be missing, and are then missing in the output.
    """
    # The race window of the scaled lap time comes first; all later windows reuse its partitioning.
    laps = scaled_lap_time(clean)
    laps = gap_to_best(laps)
    laps = dirty_air(laps, threshold)
    laps = prev_lap_delta(laps)
    laps = pack_count(laps, threshold)
    laps = gap_to_leader(laps)
    laps = lag_features(laps)
    laps = recent_pace(laps)
    return laps.select(*[c for c in CLEAN_COLUMNS if c in clean.columns], *FEATURE_COLUMNS)
