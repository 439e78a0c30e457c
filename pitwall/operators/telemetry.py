"""Telemetry: attach car samples to laps and summarise driving style.

Samples join laps by (event, driver) and a session-clock interval. A plain
equi-join on (event, driver) would pair every sample with every lap of that
driver's race, and put one driver's whole session into one task. Instead each
lap interval is expanded into the fixed-width time buckets it overlaps, the
samples get their bucket, and the join key is (event, driver, bucket): each
sample meets at most the two laps around its bucket, and a driver with a
high sample rate is spread over many buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import RACE, RACE_DRIVER, w

STYLE_MEASURES = ["MeanBrake", "MeanThrottle", "AvgGear", "CornerExitSpd"]
CHANNELS = ["Speed", "Throttle", "Brake", "nGear"]
DEFAULT_BUCKET_MICROS = 60_000_000
SAMPLE_KEY = ["event_id", "Driver", "_bucket"]


def regular_drivers(laps: DataFrame, min_races: int = 15) -> DataFrame:
    """Laps of drivers with at least ``min_races`` distinct races in the season."""
    regular = (laps.select("Season", "Driver", "GrandPrix").distinct()
               .groupBy("Season", "Driver").agg(F.count(F.lit(1)).alias("_races"))
               .filter(F.col("_races") >= min_races).select("Season", "Driver"))
    return laps.join(regular, ["Season", "Driver"], "left_semi")


def complete_races(laps: DataFrame, min_races: int = 15) -> DataFrame:
    """Laps of races in which every regular driver of the season took part."""
    pairs = laps.select(*RACE_DRIVER).distinct()
    regular = (pairs.groupBy("Season", "Driver").agg(F.count(F.lit(1)).alias("_races"))
               .filter(F.col("_races") >= min_races).select("Season", "Driver"))
    cohort = regular.groupBy("Season").agg(F.count(F.lit(1)).alias("_cohort"))
    present = (pairs.join(regular, ["Season", "Driver"], "left_semi")
               .groupBy(*RACE).agg(F.count(F.lit(1)).alias("_present")))
    complete = (present.join(cohort, "Season")
                .filter(F.col("_present") == F.col("_cohort")).select(*RACE))
    return laps.join(complete, RACE, "left_semi")


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Whole row of each driver's fastest timed lap per race; the lowest lap number wins ties."""
    order = w(RACE_DRIVER, F.col("LapTimeSeconds").asc(), F.col("LapNumber").asc())
    return (laps.filter(F.col("LapTimeSeconds").isNotNull())
            .withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).drop("_rn"))


def _samples_in_laps(laps: DataFrame, samples: DataFrame, bucket_micros: int) -> DataFrame:
    """Bucketed samples with the lap whose interval holds them."""
    b = F.lit(bucket_micros)
    intervals = (laps.filter(F.col("Time").isNotNull() & F.col("LapStartTime").isNotNull()
                             & (F.col("Time") >= F.col("LapStartTime")))
                 .select("event_id", "Season", "GrandPrix", "Driver", "LapNumber", "LapStartTime", "Time")
                 .withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("LapStartTime") / b),
                                                             F.floor(F.col("Time") / b)))))
    joined = samples.join(intervals, SAMPLE_KEY)
    inside = (F.col("SessionTime") >= F.col("LapStartTime")) & (F.col("SessionTime") <= F.col("Time"))
    return joined.filter(inside).select("event_id", "Season", "GrandPrix", "Driver", "LapNumber",
                                        "SessionTime", *CHANNELS)


def _bucketed(telemetry: DataFrame, bucket_micros: int) -> DataFrame:
    """Samples with every channel present, and the time bucket they fall into."""
    return telemetry.dropna(subset=CHANNELS).withColumn("_bucket", F.floor(F.col("SessionTime") / F.lit(bucket_micros)))


def lap_telemetry(laps: DataFrame, telemetry: DataFrame,
                  bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Distinct samples recorded while each lap was driven: LapStartTime <= SessionTime <= Time.

    Samples with a missing channel are left out. A sample on a shared boundary
    belongs to both laps; laps without an end time match nothing. Samples are
    shuffled once, by the join key: repeats share it, so they meet there too.
    """
    samples = _bucketed(telemetry, bucket_micros).repartition(*SAMPLE_KEY).dropDuplicates()
    return _samples_in_laps(laps, samples, bucket_micros)


def summarise_lap_samples(lap_samples: DataFrame, laps: DataFrame) -> DataFrame:
    """Four style measures per lap; every distinct sample weighs once."""
    per_lap = lap_samples.groupBy("event_id", "Driver", "LapNumber").agg(
        F.avg(F.col("Brake").cast("double")).alias("MeanBrake"),
        F.avg("Throttle").alias("MeanThrottle"),
        F.avg("nGear").alias("AvgGear"),
        F.avg(F.when((F.col("Throttle") > 0) & (F.col("Speed") < 150), F.col("Speed"))).alias("CornerExitSpd"))
    keys = laps.select("event_id", "Season", "GrandPrix", "Driver", "LapNumber", "LapTimeSeconds")
    return (keys.join(per_lap, ["event_id", "Driver", "LapNumber"])
            .select("Season", "GrandPrix", "Driver", "LapNumber", "LapTimeSeconds", *STYLE_MEASURES))


def best_lap_telemetry(ingested: DataFrame, telemetry: DataFrame, min_races: int = 15,
                       bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Style measures of each regular driver's fastest lap in each complete race.

    Repeated samples are removed after the few wanted laps have picked theirs.
    """
    best = fastest_laps(complete_races(regular_drivers(ingested, min_races), min_races))
    samples = _samples_in_laps(best, _bucketed(telemetry, bucket_micros), bucket_micros).dropDuplicates()
    return summarise_lap_samples(samples, best)


def cohort_telemetry(summaries: DataFrame, clean: DataFrame, min_races: int = 15) -> DataFrame:
    """Summaries whose (race, driver) belongs to the clean cohort of regular drivers."""
    cohort = complete_races(regular_drivers(clean, min_races), min_races).select(*RACE_DRIVER).distinct()
    return summaries.join(cohort, RACE_DRIVER, "left_semi")


def race_zscores(summaries: DataFrame) -> DataFrame:
    """Population z-scores of the style measures within each race; a constant column gives 0."""
    cols = {}
    for m in STYLE_MEASURES:
        mean, sd = F.avg(m).over(w(RACE)), F.stddev_pop(m).over(w(RACE))
        cols[f"{m}_z"] = F.when(F.col(m).isNull(), F.lit(None).cast("double")) \
            .when(sd == 0, F.lit(0.0)).otherwise((F.col(m) - mean) / sd)
    return summaries.withColumns(cols).select(*RACE_DRIVER, *[f"{m}_z" for m in STYLE_MEASURES])


def driver_style(zscores: DataFrame) -> DataFrame:
    """One style vector per driver and season: mean race z-score of each measure."""
    return zscores.groupBy("Season", "Driver").agg(*[F.avg(f"{m}_z").alias(m) for m in STYLE_MEASURES])
