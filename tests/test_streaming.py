"""Streaming ingest of version reports: independent of batch size, arrival order and restarts."""

import os

from driftkit.operators.inventory import latest_reports
from driftkit.sources.tables import SCHEMAS, table_path
from driftkit.streaming.version_reports import read_latest_reports, report_stream, start_ingest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resume_and_replay_match_batch(spark, odd, scratch_dir):
    reports = spark.read.parquet(table_path(odd, "version_reports"))
    cols = SCHEMAS["version_reports"].fieldNames()
    expected = _rows(latest_reports(reports).select(*cols))
    # Arrival order reversed against reported_at, in six files.
    ordered = reports.orderBy(reports.reported_at.desc()).coalesce(1)
    parts = ordered.randomSplit([1.0] * 6, seed=7)
    source, table, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/cp"
    for i, part in enumerate(parts[:3]):
        part.write.parquet(f"{source}/p{i}")
    start_ingest(report_stream(spark, f"{source}/*", max_files_per_trigger=1), table, checkpoint).awaitTermination()
    for i, part in enumerate(parts[3:], start=3):
        part.write.parquet(f"{source}/p{i}")
    start_ingest(report_stream(spark, f"{source}/*", max_files_per_trigger=2), table, checkpoint).awaitTermination()
    assert _rows(read_latest_reports(spark, table)) == expected


def test_replayed_batch_is_not_applied_twice(spark, odd, scratch_dir):
    """A batch replayed after a failure finds its committed folder and writes nothing more."""
    from driftkit.streaming.version_reports import _upsert_into

    reports = latest_reports(spark.read.parquet(table_path(odd, "version_reports")))
    table = f"{scratch_dir}/table"
    upsert = _upsert_into(table)
    upsert(reports, 4)
    files = sorted(os.listdir(f"{table}/batch_id=000000000004"))
    upsert(reports, 4)
    assert sorted(os.listdir(f"{table}/batch_id=000000000004")) == files
    assert spark.read.parquet(table).count() == reports.count()
