import os
import tempfile

import pyarrow.parquet as pq

from pitwall.plans import laps as lap_plan
from pitwall.plans import streams
from pitwall.sources.tables import read_table
from pitwall.streaming.lap_stream import read_stream_store, start_stream_ingest


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_ingest(spark, small_dir):
    streamed = streams.lap_stream_ingest(spark, small_dir)
    assert _same_rows(streamed, lap_plan.season_ingest(spark, small_dir))


def test_restart_adds_late_files_without_repeats(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(data_dir, "lap_times.parquet"))
    src = tempfile.mkdtemp(prefix="laps-src-")
    work = tempfile.mkdtemp(prefix="laps-out-")
    n = table.num_rows
    chunks = [table.slice(i * n // 5, n // 5 + 1) for i in range(5)]
    calendar = read_table(spark, data_dir, "race_calendar")
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    # First run sees three files, then stops.
    for i in range(3):
        pq.write_table(chunks[i], os.path.join(src, f"part-{i}.parquet"))
    start_stream_ingest(spark, src, calendar, store, ckpt, max_files_per_trigger=1).awaitTermination()
    first = read_stream_store(spark, store).count()
    # Later files arrive, one repeating early rows (a re-exported session).
    for i in range(3, 5):
        pq.write_table(chunks[i], os.path.join(src, f"part-{i}.parquet"))
    pq.write_table(chunks[0], os.path.join(src, "part-9-repeat.parquet"))
    start_stream_ingest(spark, src, calendar, store, ckpt, max_files_per_trigger=2).awaitTermination()
    start_stream_ingest(spark, src, calendar, store, ckpt).awaitTermination()
    final = read_stream_store(spark, store)
    assert first < final.count()
    assert _same_rows(final, lap_plan.season_ingest(spark, data_dir))
