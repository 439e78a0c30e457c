"""Season ingest: lap records of every race, tagged with their race, stored by season.

The store is a Parquet table partitioned by ``Season``. Re-running a season replaces
its partition in one step instead of appending it twice, while other seasons stay
untouched; until the new laps are complete, readers see the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import RACE, micros_to_seconds
from pitwall.sources.schemas import CALENDAR_SCHEMA, INGESTED_COLUMNS, INGESTED_SCHEMA, LAP_SCHEMA
from pitwall.sources.season_table import SeasonTable
from pitwall.sources.tables import accepted_files, check_file_schemas

LAP_KEY = ["event_id", "Driver", "LapNumber"]


def race_events(calendar: DataFrame) -> DataFrame:
    """Non-testing events of the calendar with their race name (GrandPrix)."""
    return (calendar.filter(F.col("EventFormat") != F.lit("testing"))
            .select("event_id", "Season", "RoundNumber", F.col("EventName").alias("GrandPrix")))


def ingest_laps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per distinct lap of a non-testing calendar event, partitioned by race.

    The calendar is a small dimension table joined by event id. Laps are then
    shuffled once, by race: copies of a lap meet there, and every later window
    over a race finds its laps together. Rows that share a lap key are copies,
    so the key alone tells them, and columns that a job does not use are never read.
    """
    tagged = laps.join(race_events(calendar), "event_id", "inner").repartition(*RACE)
    keys = [*RACE, *LAP_KEY]
    single = tagged.groupBy(*keys).agg(*[F.first(c).alias(c) for c in tagged.columns if c not in keys])
    return single.withColumn("LapTimeSeconds", micros_to_seconds("LapTime")).select(*INGESTED_COLUMNS)


def events_without_laps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Non-testing calendar events that yielded no lap rows (failed sessions)."""
    with_laps = laps.select("event_id").distinct()
    return race_events(calendar).join(with_laps, "event_id", "left_anti")


def season_row_counts(store: DataFrame) -> DataFrame:
    """Rows per season of an ingested table."""
    return store.groupBy("Season").agg(F.count(F.lit(1)).alias("rows")).orderBy("Season")


def season_store(spark: SparkSession, path: str) -> SeasonTable:
    return SeasonTable(spark, path, INGESTED_SCHEMA)


def write_season_store(df: DataFrame, path: str) -> DataFrame:
    """Write laps partitioned by Season; a season present in ``df`` replaces its partition. Return them as stored."""
    return season_store(df.sparkSession, path).replace(df)


def read_season_store(spark: SparkSession, path: str) -> DataFrame:
    return season_store(spark, path).read()


def refresh_season(laps: DataFrame, calendar: DataFrame, store_path: str, year: int) -> DataFrame:
    """Put the laps of one season in place of those the store holds for it; return that season as stored.

    A season that has no laps any more ends up empty.
    """
    season = ingest_laps(laps, calendar.filter(F.col("Season") == year))
    return season_store(laps.sparkSession, store_path).replace(season, emptied=[year])


def run_season_ingest(spark: SparkSession, lap_path: str, calendar_path: str, store_path: str) -> dict:
    """Validate lap files, ingest them, write the season store and report.

    Returns a dict with the rejected files, the events that gave no laps and the
    row count per season, each as a DataFrame.
    """
    checks = check_file_schemas(spark, lap_path, LAP_SCHEMA).cache()
    files = accepted_files(checks)
    calendar = spark.read.schema(CALENDAR_SCHEMA).parquet(calendar_path)
    if files:
        laps = spark.read.schema(LAP_SCHEMA).parquet(*files)
    else:
        laps = spark.createDataFrame([], LAP_SCHEMA)
    written = write_season_store(ingest_laps(laps, calendar), store_path)
    store = read_season_store(spark, store_path)
    return {
        "rejected_files": checks.filter(~F.col("ok")),
        # Of the stored laps this reads one column, of the input nothing.
        "events_without_laps": events_without_laps(written, calendar),
        "season_counts": season_row_counts(store),
        "store": store,
    }
