"""Keep the newest version report per file, fed continuously from arriving reports.

Reports arrive out of ``reported_at`` order and some arrive more than once.
The stream is aggregated by file key with the newest report as the state
(``max`` of a struct led by ``reported_at``), so a late report carrying an
older timestamp never replaces a newer one, and an exact repeat can never be
newer than itself: repeats are dropped by the aggregation.  Ties on
``reported_at`` resolve to the greatest remaining values, which makes the
result independent of batch sizes and arrival order.

Each micro-batch upserts the files whose state changed into the keyed table
at ``table_dir``: it appends one batch folder, and readers resolve the newest
row per key (``read_latest_reports``).

The state and the source offsets live in the checkpoint folder; after a stop
or a failure the query resumes from its last committed batch.  A replayed batch whose folder was already
committed is skipped, so no update is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftkit.operators.inventory import latest_reports
from driftkit.sources import store
from driftkit.sources.tables import SCHEMAS

BATCH_PREFIX = "batch_id="


def report_stream(
    spark: SparkSession,
    source_dir: str,
    *,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Version reports arriving as parquet files in ``source_dir``, read with the fixed schema."""
    reader = spark.readStream.schema(SCHEMAS["version_reports"]).format("parquet")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def _upsert_into(table_dir: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = f"{table_dir}/{BATCH_PREFIX}{batch_id:012d}"
        if store.path_exists(spark, f"{out}/_SUCCESS"):
            return
        batch.write.mode("append").parquet(out)

    return upsert


def start_ingest(
    reports: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``table_dir`` at the newest report per file.

    By default it processes everything available and stops; give
    ``processing_time`` (e.g. ``"1 minute"``) to keep it running.
    """
    newest = latest_reports(reports)
    writer = (
        newest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_upsert_into(table_dir))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: one row per file with all columns of its newest report."""
    schema = SCHEMAS["version_reports"]
    return latest_reports(spark.read.schema(schema).parquet(table_dir)).select(*schema.fieldNames())


def ingest_version_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the ``version_reports`` of a folder of tables as a stream; return the keyed table.

    The table may be one ``version_reports.parquet`` file or a folder of that
    name holding part files.

    ``out_dir`` holds the table and the checkpoint; running again with the
    same ``out_dir`` resumes where the previous run stopped.
    """
    out_dir = out_dir or store.new_run_dir(spark, "version_reports")
    table = f"{tables_dir.rstrip('/')}/version_reports.parquet"
    if store.is_dir(spark, table):
        stream = report_stream(spark, table, name_glob="*.parquet")
    else:
        stream = report_stream(spark, tables_dir, name_glob="version_reports.parquet")
    query = start_ingest(stream, f"{out_dir}/table", f"{out_dir}/checkpoint")
    query.awaitTermination()
    return read_latest_reports(spark, f"{out_dir}/table")
