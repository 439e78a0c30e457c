"""Streaming season ingest: lap files read as they arrive, appended to the season store.

The source is a folder of lap Parquet files read with the declared schema. The
calendar is a static table joined to each micro-batch. Repeats, early or late,
are removed by streaming de-duplication on the lap key, whose state lives in
the checkpoint; the Parquet sink commits each batch through its own log, so a
stopped and restarted stream neither loses nor repeats rows.

The de-duplication state holds every lap key seen. On a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider
before the first start so that state is kept on local disk, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.columns import micros_to_seconds
from pitwall.sources.schemas import INGESTED_COLUMNS, INGESTED_SCHEMA, LAP_SCHEMA
from pitwall.sources.season_store import LAP_KEY, race_events


def lap_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw lap rows from the files under ``source``."""
    reader = spark.readStream.schema(LAP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_stream(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tag streamed laps with their race and drop every repeat of a lap key."""
    # The calendar is a static table: the planner broadcasts it when its size is under the
    # broadcast threshold and falls back to a shuffled join otherwise.
    tagged = laps.join(race_events(calendar), "event_id", "inner")
    # A repeat may arrive at any lateness, so the seen keys cannot be dropped by a watermark;
    # the state is one small key per lap, spread over tasks by key hash and kept in RocksDB.
    return (tagged.dropDuplicates(LAP_KEY)
            .withColumn("LapTimeSeconds", micros_to_seconds("LapTime"))
            .select(*INGESTED_COLUMNS))


def start_stream_ingest(spark: SparkSession, source: str, calendar: DataFrame, store_path: str,
                        checkpoint_path: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once every present file is read."""
    out = ingest_stream(lap_stream(spark, source, max_files_per_trigger), calendar)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).partitionBy("Season"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(store_path)


def read_stream_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Committed rows of the streamed season store."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(store_path).select(*INGESTED_COLUMNS)
