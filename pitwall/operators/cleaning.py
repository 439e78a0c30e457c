"""Annotation and cleaning of ingested laps.

Cleaning applies six rules in a fixed order and tags each lap with the first
rule it fails. One tagged frame then yields the clean laps, the three
quarantine tables and the audit counts, so the stint-median window behind the
slow-lap rule is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import (RACE, RACE_DRIVER_STINT, RACING_COMPOUNDS, flag,
                                       neutralised, w)
from pitwall.sources.schemas import ANNOTATED_COLUMNS, CLEAN_COLUMNS, CLEANING_DROPPED

RULES = ["neutralised_or_pit", "compound", "lap_time", "position", "slow_outlier",
         "deleted_or_generated", "kept"]
SLOW_FACTOR = 1.10


def race_rounds(laps: DataFrame, by: str = "name") -> DataFrame:
    """Round of each race: its 1-based place within the season.

    ``by="name"`` ranks the names in binary order, ``by="date"`` the starts of
    the races' first laps. Races without a start come last; ties go by name.
    """
    if by == "name":
        races, order = laps.select(*RACE).distinct(), [F.col("GrandPrix")]
    elif by == "date":
        races = laps.groupBy(*RACE).agg(F.min("LapStartDate").alias("_start"))
        order = [F.col("_start").asc_nulls_last(), F.col("GrandPrix")]
    else:
        raise ValueError(f"races are ordered by name or date, not by {by!r}")
    return races.withColumn("Round", F.row_number().over(Window.partitionBy("Season").orderBy(*order))).select(*RACE, "Round")


def add_track_status_flags(laps: DataFrame, status_col: str = "TrackStatus") -> DataFrame:
    """TS_1..TS_7: the status string contains that digit; a null status sets none."""
    return laps.withColumns({
        f"TS_{d}": F.coalesce(F.col(status_col).contains(str(d)), F.lit(False)) for d in range(1, 8)
    })


def stint_lap() -> F.Column:
    """1-based position of the lap within its stint; null when the stint is unknown."""
    return F.when(F.col("Stint").isNotNull(),
                  F.row_number().over(w(RACE_DRIVER_STINT, "LapNumber"))).cast("int")


def race_pct() -> F.Column:
    """Lap number over the race's last lap number: how far into the race (the fuel proxy)."""
    return F.col("LapNumber") / F.max("LapNumber").over(w(RACE))


def add_basic_features(ingested: DataFrame, rounds_by: str = "name") -> DataFrame:
    """Add Round, stint_lap and RacePct to ingested laps (lap time in seconds is set at ingest).

    The race window comes first: laps that are not yet partitioned by race get
    so for it, and the stint window and the join to the rounds find them ready.
    """
    laps = ingested.withColumn("RacePct", race_pct()).withColumn("stint_lap", stint_lap())
    return laps.join(race_rounds(ingested, rounds_by), RACE, "left")


def annotate_laps(ingested: DataFrame, rounds_by: str = "name") -> DataFrame:
    """Add Round, stint_lap, RacePct and track-status flags to every ingested lap."""
    return add_track_status_flags(add_basic_features(ingested, rounds_by)).select(*ANNOTATED_COLUMNS)


# ------------------------------------------------------------ single cleaning steps
# Each step is a plain DataFrame -> DataFrame (or (kept, rejected)) function, so a
# caller can compose any subset with ``df.transform``. ``clean_stepwise`` applies
# them in the cleaning order; ``tag_cleaning_rule`` computes the same result in one
# pass and is what the jobs use.

def _pit_lap() -> F.Column:
    return F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull()


def _racing_compound() -> F.Column:
    return F.coalesce(F.col("Compound").isin(RACING_COMPOUNDS), F.lit(False))


def drop_neutralised_and_pit(laps: DataFrame) -> DataFrame:
    """Drop laps run under safety car, red flag or virtual safety car, and in- and out-laps.

    Yellow-flag laps (status 2) stay.
    """
    return laps.filter(~(neutralised() | _pit_lap()))


def split_compound(laps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): laps on a racing compound, and the rest including a null compound."""
    ok = _racing_compound()
    return laps.filter(ok), laps.filter(~ok)


def split_missing(laps: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): laps with a value in ``col``, and laps without one."""
    return laps.filter(F.col(col).isNotNull()), laps.filter(F.col(col).isNull())


def drop_deleted_generated(laps: DataFrame) -> DataFrame:
    """Drop laps deleted by the stewards or generated by the timing feed; a null flag is false."""
    return laps.filter(~(flag("Deleted") | flag("FeedGenerated")))


def prune_columns(laps: DataFrame) -> DataFrame:
    """Drop the columns the cleaning rules have used up; names not present are ignored."""
    return laps.drop(*CLEANING_DROPPED)


def clean_stepwise(annotated: DataFrame, factor: float = SLOW_FACTOR) -> CleaningResult:
    """The cleaning rules applied one after another, each on the survivors of the last.

    The slow-lap median therefore sees deleted laps, and a lap enters only the
    first quarantine it fails. Equal to ``clean_laps``, which does it in one pass.
    """
    laps = drop_neutralised_and_pit(annotated)
    laps, compound_rejects = split_compound(laps)
    laps, lap_time_rejects = split_missing(laps, "LapTime")
    laps, position_rejects = split_missing(laps, "Position")
    laps = drop_deleted_generated(drop_slow_outliers(laps, factor))
    return CleaningResult(clean=prune_columns(laps).select(*CLEAN_COLUMNS),
                          compound_rejects=compound_rejects, lap_time_rejects=lap_time_rejects,
                          position_rejects=position_rejects, tagged=None)


def _stint_median(col: str, keep: F.Column | None = None) -> F.Column:
    value = F.col(col) if keep is None else F.when(keep, F.col(col))
    return F.median(value).over(w(RACE_DRIVER_STINT))


def drop_slow_outliers(laps: DataFrame, factor: float = SLOW_FACTOR) -> DataFrame:
    """Drop laps strictly slower than ``factor`` x their stint's median lap time.

    Rows with a null time or a null stint always stay.
    """
    med = _stint_median("LapTimeSeconds")
    slow = F.col("Stint").isNotNull() & (F.col("LapTimeSeconds") > F.lit(factor) * F.col("_med"))
    return laps.withColumn("_med", med).filter(~F.coalesce(slow, F.lit(False))).drop("_med")


def tag_cleaning_rule(annotated: DataFrame, factor: float = SLOW_FACTOR) -> DataFrame:
    """Annotated laps plus ``rule``: the first cleaning rule each lap fails, or 'kept'."""
    r1 = neutralised() | _pit_lap()
    r2 = ~_racing_compound()
    r3 = F.col("LapTime").isNull()
    r4 = F.col("Position").isNull()
    survivors = ~(r1 | r2 | r3 | r4)
    med = _stint_median("LapTimeSeconds", survivors)
    r5 = F.coalesce(F.col("Stint").isNotNull() & (F.col("LapTimeSeconds") > F.lit(factor) * med),
                    F.lit(False))
    r6 = flag("Deleted") | flag("FeedGenerated")
    rule = (F.when(r1, "neutralised_or_pit").when(r2, "compound").when(r3, "lap_time")
            .when(r4, "position").when(r5, "slow_outlier").when(r6, "deleted_or_generated")
            .otherwise("kept"))
    return annotated.withColumn("rule", rule)


@dataclass
class CleaningResult:
    """Clean laps, the three quarantine tables and the rule-tagged frame (None when built step by step)."""
    clean: DataFrame
    compound_rejects: DataFrame
    lap_time_rejects: DataFrame
    position_rejects: DataFrame
    tagged: DataFrame | None


def clean_laps(annotated: DataFrame, factor: float = SLOW_FACTOR) -> CleaningResult:
    """Reduce annotated laps to representative racing laps, with quarantines."""
    return cleaning_from_tagged(tag_cleaning_rule(annotated, factor))


def cleaning_from_tagged(tagged: DataFrame) -> CleaningResult:
    """Split rule-tagged laps (possibly read back from storage) into the cleaning outputs."""
    def rejects(rule: str) -> DataFrame:
        return tagged.filter(F.col("rule") == rule).select(*ANNOTATED_COLUMNS)

    return CleaningResult(
        clean=tagged.filter(F.col("rule") == "kept").select(*CLEAN_COLUMNS),
        compound_rejects=rejects("compound"),
        lap_time_rejects=rejects("lap_time"),
        position_rejects=rejects("position"),
        tagged=tagged,
    )


QUARANTINE_RULES = ["compound", "lap_time", "position"]


def quarantined(tagged: DataFrame) -> DataFrame:
    """Rows of the three quarantine tables, each with the rule that set it aside."""
    return tagged.filter(F.col("rule").isin(QUARANTINE_RULES)).select(*ANNOTATED_COLUMNS, "rule")


def cleaning_audit(tagged: DataFrame) -> DataFrame:
    """Rows removed by each rule (first failing rule only) and rows kept."""
    spark = tagged.sparkSession
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(RULES)], "rule string, ord int")
    counts = tagged.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))
    return (F.broadcast(rules).join(counts, "rule", "left")
            .select("rule", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "ord")
            .orderBy("ord").drop("ord"))


def lap_state_label() -> F.Column:
    """Chart label of a lap: pit, then crash, then a racing compound, else null."""
    return (F.when(F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull(), "pit")
            .when(F.col("Position").isNull(), "crash")
            .when(F.col("Compound").isin(RACING_COMPOUNDS), F.col("Compound")))


def lap_state(annotated: DataFrame) -> DataFrame:
    """Every lap with its chart label."""
    return annotated.select("event_id", "Season", "GrandPrix", "Driver", "LapNumber",
                            "LapTimeSeconds", lap_state_label().alias("state"))


def long_stints(laps: DataFrame, min_stint_len: int = 10) -> DataFrame:
    """Laps of stints whose longest surviving stint_lap reaches ``min_stint_len``."""
    longest = F.max("stint_lap").over(w(RACE_DRIVER_STINT))
    return (laps.filter(F.col("Stint").isNotNull())
            .withColumn("_longest", longest)
            .filter(F.col("_longest") >= min_stint_len).drop("_longest"))
