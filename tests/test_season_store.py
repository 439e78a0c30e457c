import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pitwall.plans import laps as lap_plan
from pitwall.sources.season_store import run_season_ingest


def test_ingest_job_rejects_bad_files_reports_and_replaces(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    src = tempfile.mkdtemp(prefix="lap-files-")
    table = pq.read_table(os.path.join(data_dir, "lap_times.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "a.parquet"))
    pq.write_table(table.slice(half), os.path.join(src, "b.parquet"))
    # A made-up file whose LapTime column has the wrong type.
    bad = pa.table({"event_id": pa.array([1], pa.int64()), "LapTime": pa.array(["90.1"])})
    pq.write_table(bad, os.path.join(src, "broken.parquet"))
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "laps")
    calendar = os.path.join(data_dir, "race_calendar.parquet")

    report = run_season_ingest(spark, src, calendar, store)
    rejected = [os.path.basename(r.path) for r in report["rejected_files"].collect()]
    assert rejected == ["broken.parquet"]
    expected = lap_plan.season_ingest(spark, data_dir)
    stored = report["store"]
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    counts = {r.Season: r.rows for r in report["season_counts"].collect()}
    assert sum(counts.values()) == expected.count()
    cal = pq.read_table(calendar).to_pandas()
    with_laps = set(table.column("event_id").to_pylist())
    want_missing = sorted(e for e, f in zip(cal.event_id, cal.EventFormat) if f != "testing" and e not in with_laps)
    assert sorted(r.event_id for r in report["events_without_laps"].collect()) == want_missing

    # A rerun replaces each season's partition instead of appending it again.
    again = run_season_ingest(spark, src, calendar, store)
    assert again["store"].count() == expected.count()
    assert {r.Season: r.rows for r in again["season_counts"].collect()} == counts
