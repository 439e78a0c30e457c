"""Pit stops: in-lap paired with the next lap's pit exit, and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import RACE, RACE_DRIVER, neutralised, w
from pitwall.functions.quantiles import box_stats


def pit_stops(annotated: DataFrame, max_seconds: float = 60.0) -> DataFrame:
    """Every pit stop with its pit-lane duration in seconds.

    The in-lap (PitInTime set) pairs with the same driver's lap number + 1,
    which must carry a PitOutTime; neither lap may be neutralised.
    """
    order = w(RACE_DRIVER, "LapNumber")
    laps = annotated.withColumns({
        "_neutral": neutralised(),
    }).withColumns({
        "_next_lap": F.lead("LapNumber").over(order),
        "_next_out": F.lead("PitOutTime").over(order),
        "_next_neutral": F.lead("_neutral").over(order),
    })
    duration = (F.col("_next_out") - F.col("PitInTime")) / F.lit(1_000_000.0)
    stops = laps.filter(F.col("PitInTime").isNotNull() & (F.col("_next_lap") == F.col("LapNumber") + 1)
                        & F.col("_next_out").isNotNull() & ~F.col("_neutral") & ~F.col("_next_neutral"))
    return (stops.withColumn("duration_s", duration)
            .filter((F.col("duration_s") > 0) & (F.col("duration_s") < max_seconds))
            .select("Season", "GrandPrix", "Driver", "LapNumber", "Team", "duration_s"))


def pit_by_team(stops: DataFrame) -> DataFrame:
    """Box statistics of stop durations per team and season, quickest crews first."""
    return box_stats(stops, ["Season", "Team"], "duration_s", distributed=True).orderBy("median", "Team", "Season")


def pit_by_race(stops: DataFrame) -> DataFrame:
    """Median stop duration and stop count per race, quickest first."""
    return (stops.groupBy(*RACE).agg(F.median("duration_s").alias("median_s"),
                                     F.count(F.lit(1)).alias("stops"))
            .orderBy("median_s", "Season", "GrandPrix"))
