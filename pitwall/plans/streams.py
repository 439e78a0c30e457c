"""Job running the streaming lap ingest over a data folder until it has read every file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import scratch_path
from pitwall.sources.tables import read_table, table_glob
from pitwall.streaming.lap_stream import read_stream_store, start_stream_ingest


def lap_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lap files of ``data_dir`` into a fresh season store and return its rows."""
    root = scratch_path(spark, "lap_stream")
    store, checkpoint = os.path.join(root, "store"), os.path.join(root, "checkpoint")
    query = start_stream_ingest(spark, table_glob(data_dir, "lap_times"), read_table(spark, data_dir, "race_calendar"), store, checkpoint)
    query.awaitTermination()
    return read_stream_store(spark, store)
