"""Season and race reports over annotated, clean and feature laps.

Each report returns the table behind a chart: one row per driver, race or
compound. Per-driver reports carry the part-season flag from ``participation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import (NEUTRALISING_FLAGS, RACE, RACE_DRIVER, RACE_DRIVER_STINT,
                                       SLICKS, any_flag, w)
from pitwall.functions.quantiles import box_stats, distributed_quantiles
from pitwall.operators.cleaning import lap_state_label

SEASON_DRIVER = ["Season", "Driver"]


def _with_part_season(report: DataFrame, participation_df: DataFrame) -> DataFrame:
    flags = participation_df.select(*SEASON_DRIVER, "part_season")
    return report.join(flags, SEASON_DRIVER, "left")


def participation(clean: DataFrame) -> DataFrame:
    """Rounds with clean laps per driver and season, and the part-season flag."""
    per_driver = (clean.select("Season", "Driver", "Round").distinct()
                  .groupBy(*SEASON_DRIVER).agg(F.count(F.lit(1)).alias("rounds")))
    max_round = clean.groupBy("Season").agg(F.max("Round").alias("max_round"))
    part = F.col("rounds") <= F.lit(2.0 / 3.0) * F.col("max_round")
    return (per_driver.join(max_round, "Season")
            .withColumn("part_season", part)
            .withColumn("label", F.when(F.col("part_season"), F.concat("Driver", F.lit("*")))
                        .otherwise(F.col("Driver")))
            .select("Season", "Driver", "rounds", "max_round", "part_season", "label"))


def laps_lost(ingested: DataFrame, clean: DataFrame) -> DataFrame:
    """Timed laps per driver and season before and after cleaning, and the share lost."""
    total = ingested.groupBy(*SEASON_DRIVER).agg(F.count("LapTime").alias("total_laps"))
    kept = clean.groupBy(*SEASON_DRIVER).agg(F.count("LapTime").alias("clean_laps"))
    out = (total.join(kept, SEASON_DRIVER, "left")
           .withColumn("clean_laps", F.coalesce("clean_laps", F.lit(0)).cast("bigint"))
           .withColumn("lost_laps", F.col("total_laps") - F.col("clean_laps"))
           .withColumn("pct_lost", F.try_divide(F.lit(100.0) * F.col("lost_laps"), F.col("total_laps"))))
    return (out.select("Season", "Driver", "total_laps", "clean_laps", "lost_laps", "pct_lost")
            .orderBy(F.col("pct_lost").desc_nulls_last(), "Driver", "Season"))


def final_laps(annotated: DataFrame) -> DataFrame:
    """Each driver's highest-numbered lap of each race, all columns."""
    rn = F.row_number().over(w(RACE_DRIVER, F.col("LapNumber").desc()))
    return annotated.withColumn("_rn", rn).filter(F.col("_rn") == 1).drop("_rn")


def finishing_order(final: DataFrame, min_race_pct: float = 0.90,
                    time_col: str = "LapStartTime") -> DataFrame:
    """Classified order of drivers who covered ``min_race_pct`` of the race distance.

    More laps rank first, then the earlier start of the final lap; penalties
    are ignored.
    """
    order = w(RACE, F.col("LapNumber").desc(), F.col(time_col).asc_nulls_last(), F.col("Driver"))
    return (final.filter(F.col("RacePct") >= min_race_pct)
            .withColumn("FinalPos", F.row_number().over(order).cast("int"))
            .select("Season", "GrandPrix", "Driver", "LapNumber", "FinalPos"))


def average_finish(finishing: DataFrame, participation_df: DataFrame) -> DataFrame:
    """Mean classified position per driver and season, best first."""
    out = finishing.groupBy(*SEASON_DRIVER).agg(F.avg("FinalPos").alias("avg_finish"),
                                                 F.count(F.lit(1)).alias("races"))
    return (_with_part_season(out, participation_df)
            .select("Season", "Driver", "avg_finish", "races", "part_season")
            .orderBy("avg_finish", "Driver", "Season"))


def pace_percentiles(features: DataFrame, participation_df: DataFrame) -> DataFrame:
    """P10, P25, P50 and P90 of each driver's scaled pace over a season.

    A driver's season may be a large share of all laps, so the exact quantiles
    are computed without holding the group in one task.
    """
    q = distributed_quantiles(features, SEASON_DRIVER, "y", [0.10, 0.25, 0.50, 0.90],
                              ["P10", "P25", "P50", "P90"])
    return (_with_part_season(q, participation_df)
            .select("Season", "Driver", "P10", "P25", "P50", "P90", "part_season")
            .orderBy("P50", "Driver", "Season"))


def percentile_leaders(percentiles: DataFrame) -> DataFrame:
    """Holder of the lowest P10, P25 and P50 in each season; ties go to the lower P50."""
    long = percentiles.select(
        "Season", "Driver", "P50",
        F.explode(F.array(*[F.struct(F.lit(p).alias("percentile"), F.col(p).alias("value"))
                            for p in ("P10", "P25", "P50")])).alias("_e"))
    best = (long.groupBy("Season", "_e.percentile")
            .agg(F.min(F.struct(F.col("_e.value"), F.col("P50"), F.col("Driver"))).alias("_b")))
    return best.select("Season", "percentile", F.col("_b.value").alias("value"),
                       F.col("_b.Driver").alias("Driver"))


def driver_consistency(clean: DataFrame, participation_df: DataFrame) -> DataFrame:
    """Mean within-stint coefficient of variation of lap time per driver, least consistent first."""
    t = F.col("LapTimeSeconds")
    stints = (clean.filter(F.col("Stint").isNotNull())
              .groupBy(*RACE_DRIVER_STINT)
              .agg(F.count(t).alias("_n"), F.stddev_samp(t).alias("_sd"), F.avg(t).alias("_mean"))
              .filter(F.col("_n") >= 2)
              .withColumn("cv", F.lit(100.0) * F.col("_sd") / F.col("_mean")))
    out = stints.groupBy(*SEASON_DRIVER).agg(F.avg("cv").alias("mean_cv"), F.count(F.lit(1)).alias("stints"))
    return (_with_part_season(out, participation_df)
            .select("Season", "Driver", "mean_cv", "stints", "part_season")
            .orderBy(F.col("mean_cv").desc(), "Driver", "Season"))


def stint_variability(features: DataFrame, participation_df: DataFrame) -> DataFrame:
    """Spread of scaled pace around each stint's median, most consistent first."""
    dev = F.col("y") - F.median("y").over(w(RACE_DRIVER_STINT))
    out = (features.filter(F.col("Stint").isNotNull()).withColumn("_dev", dev)
           .groupBy(*SEASON_DRIVER)
           .agg(F.stddev_samp("_dev").alias("std_scaled"), F.count(F.lit(1)).alias("n")))
    return (_with_part_season(out, participation_df)
            .select("Season", "Driver", "std_scaled", "n", "part_season")
            .orderBy(F.col("std_scaled").asc_nulls_last(), "Driver", "Season"))


def _slick_frame(spark) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(SLICKS)], "Compound string, _ord int")


def compound_distribution(features: DataFrame) -> DataFrame:
    """Box statistics of scaled pace per slick compound over all seasons.

    A compound group spans a third of all laps, so its quartiles are found by
    counting, which moves no lap.
    """
    slick = features.filter(F.col("Compound").isin(SLICKS)).select("Compound", "y")
    return box_stats(slick, ["Compound"], "y", few_groups=True)


def stint_length(clean: DataFrame) -> DataFrame:
    """Mean stint length (longest stint_lap) per slick compound; always three rows."""
    lengths = (clean.filter(F.col("Stint").isNotNull())
               .groupBy(*RACE_DRIVER_STINT, "Compound").agg(F.max("stint_lap").alias("_len")))
    per = lengths.groupBy("Compound").agg(F.avg("_len").alias("avg_stint_laps"),
                                          F.count(F.lit(1)).alias("stints"))
    return (F.broadcast(_slick_frame(clean.sparkSession)).join(per, "Compound", "left")
            .select("Compound", "avg_stint_laps", F.coalesce("stints", F.lit(0)).cast("bigint").alias("stints"),
                    "_ord")
            .orderBy("_ord").drop("_ord"))


def race_summary(annotated: DataFrame) -> DataFrame:
    """Per driver and race: race length, team, fastest lap and the tyre stints in order."""
    stints = (annotated.filter(F.col("Stint").isNotNull())
              .groupBy(*RACE_DRIVER, "Stint")
              .agg(F.min_by("Compound", "LapNumber").alias("_c"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_entry", F.format_string("%s(%d laps)", F.coalesce("_c", F.lit("None")), "_n"))
              .groupBy(*RACE_DRIVER)
              .agg(F.sort_array(F.collect_list(F.struct("Stint", "_entry"))).alias("_s"))
              .select(*RACE_DRIVER, F.array_join(F.col("_s._entry"), "; ").alias("stints")))
    drivers = (annotated.groupBy(*RACE_DRIVER)
               .agg(F.max("LapNumber").alias("_last"), F.min_by("Team", "LapNumber").alias("Team"),
                    F.min("LapTimeSeconds").alias("fastest_s"))
               .withColumn("race_laps", F.max("_last").over(w(RACE)).cast("int")))
    return (drivers.join(stints, RACE_DRIVER, "left")
            .select("Season", "GrandPrix", "Driver", "race_laps", "Team", "fastest_s",
                    F.coalesce("stints", F.lit("")).alias("stints")))


def race_roster(annotated: DataFrame) -> DataFrame:
    """Distinct (race, driver) pairs in binary order."""
    return annotated.select(*RACE_DRIVER).distinct().orderBy(*RACE_DRIVER)


def neutralised_spans(annotated: DataFrame) -> DataFrame:
    """Maximal runs of consecutive neutralised lap numbers per race (one set per race)."""
    laps = (annotated.groupBy(*RACE, "LapNumber")
            .agg(F.max(any_flag(NEUTRALISING_FLAGS).cast("int")).alias("_neutral"))
            .filter(F.col("_neutral") == 1))
    island = F.col("LapNumber") - F.row_number().over(w(RACE, "LapNumber"))
    return (laps.withColumn("_island", island)
            .groupBy(*RACE, "_island")
            .agg(F.min("LapNumber").alias("start_lap"), F.max("LapNumber").alias("end_lap"))
            .select("Season", "GrandPrix", "start_lap", "end_lap"))


def head_to_head(annotated: DataFrame, race: tuple[int, str] | None = None,
                 drivers: tuple[str, ...] | None = None) -> DataFrame:
    """Lap-to-next-lap segments of each driver's race trace, labelled for charts."""
    laps = annotated
    if race is not None:
        laps = laps.filter((F.col("Season") == race[0]) & (F.col("GrandPrix") == race[1]))
    if drivers:
        laps = laps.filter(F.col("Driver").isin(list(drivers)))
    order = w(RACE_DRIVER, "LapNumber")
    seg = laps.withColumns({
        "next_lap": F.lead("LapNumber").over(order),
        "next_t": F.lead("LapTimeSeconds").over(order),
        "_next_out": F.lead("PitOutTime").over(order),
    }).filter(F.col("next_lap").isNotNull())
    pit = F.col("PitInTime").isNotNull() & F.col("_next_out").isNotNull()
    return seg.select("Season", "GrandPrix", "Driver", "LapNumber", F.col("LapTimeSeconds").alias("t"),
                      "next_lap", "next_t", F.when(pit, F.lit("pit")).otherwise(lap_state_label()).alias("state"))


def rubber_in(features: DataFrame) -> DataFrame:
    """Mean scaled pace on lap 2 minus that on the penultimate clean lap, per race."""
    per_lap = features.groupBy(*RACE, "LapNumber").agg(F.avg("y").alias("_m"))
    per_lap = per_lap.withColumn("_L", F.max("LapNumber").over(w(RACE)))
    out = per_lap.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("_laps"),
        F.max(F.when(F.col("LapNumber") == 2, F.col("_m"))).alias("_first"),
        F.max(F.when(F.col("LapNumber") == F.col("_L") - 1, F.col("_m"))).alias("_last"))
    delta = F.when(F.col("_laps") >= 3, F.col("_first") - F.col("_last"))
    return out.select("Season", "GrandPrix", delta.alias("delta_scaled"))
