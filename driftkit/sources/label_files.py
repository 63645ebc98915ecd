"""Label files on disk, and the tab-separated label export.

``scan_label_files`` reads the files below a version-control root straight
from storage into ``(path, line_no, line)`` rows, the same shape as a
``label_lines`` table, so every label job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftkit.sources import store

EXPORT_HEADER = ("Branch", "Label", "Contents")

_TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_label_files(
    spark: SparkSession, root: str, prefix: str = "ABC", lang: str = "*", numbered: bool = True
) -> DataFrame:
    """``(path, line_no, line)`` for every line of the label files below ``root``.

    Files are named ``ax<prefix><lang>.ald`` (case counts; ``lang="*"`` takes
    every language) and are found at any depth.  Lines end at ``\\n``,
    ``\\r\\n`` or a lone ``\\r``, as a text-mode reader splits them, and a
    UTF-8 byte order mark at the start of a file is removed.  ``line_no``
    counts from 1 within each file.  Paths are decoded, so a folder named
    ``rel 6.3+cu8`` keeps its space and ``+``.

    Files are read in splits like any text input, so a large file is spread
    over many tasks.  A line's number is its position within its split plus
    the number of lines of the file's earlier splits: positions come from a
    window over one split (never more than a split's rows), and the counts
    per split from an aggregation that combines map-side.  Jobs that don't need
    the numbers leave them out with ``numbered=False``: the files are then read
    once, and no line is shuffled.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"ax{prefix}{lang}.ald")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        )
    )
    full = store.without_scheme(F.url_decode(F.replace(F.col("_uri"), F.lit("+"), F.lit("%2B"))))
    below = F.substring(full, F.lit(store.root_length(spark, root) + 1), F.length(full))
    path = F.concat(F.lit(root.rstrip("/") + "/"), below)
    if not numbered:  # the reader itself drops a byte order mark
        return raw.select(path.alias("path"), "line")
    split = ["_uri", "_start"]
    positioned = raw.withColumn("_pos", F.row_number().over(Window.partitionBy(*split).orderBy("_seq")))
    earlier = Window.partitionBy("_uri").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        raw.groupBy(*split)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*split, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    )
    line_no = (F.col("_offset") + F.col("_pos")).cast("bigint")
    return positioned.join(offsets, split).select(
        path.alias("path"),
        line_no.alias("line_no"),
        F.when(line_no == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line")).alias("line"),
    )


def write_labels_tsv(spark: SparkSession, labels: DataFrame, target: str) -> str:
    """Export ``(branch, label, contents)`` as UTF-8 tab-separated text headed Branch, Label, Contents.

    The export replaces an earlier one at ``target`` as its current version;
    each part file carries the header.  Returns the version folder.
    """
    out = labels.select(
        F.col("branch").alias(EXPORT_HEADER[0]),
        F.col("label").alias(EXPORT_HEADER[1]),
        F.col("contents").alias(EXPORT_HEADER[2]),
    )

    def write(df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").options(**_TSV_OPTIONS).csv(path)

    return store.commit_tables(spark, target, {"labels": out}, writer=write)


def read_labels_tsv(spark: SparkSession, target: str) -> DataFrame:
    """Read the current label export back as ``(branch, label, contents)``."""
    path = store.current_path(spark, target, "labels")
    df = (
        spark.read.options(**_TSV_OPTIONS)
        .option("multiLine", "true")
        .schema("Branch string, Label string, Contents string")
        .csv(path)
    )
    return df.select(
        F.col("Branch").alias("branch"), F.col("Label").alias("label"), F.col("Contents").alias("contents")
    )


def write_quarantine(spark: SparkSession, rows: DataFrame, target: str) -> str:
    """Store quarantined lines as parquet at ``target``, apart from the export."""
    return store.commit_tables(spark, target, {"malformed_lines": rows})
