"""Label jobs over the ``label_lines`` table of a folder of tables.

The same operators run on files read straight from a version-control tree
(``driftkit.sources.label_files.scan_label_files``), which yields rows of the
same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftkit.operators import labels as lab
from driftkit.sources import store
from driftkit.sources.label_files import read_labels_tsv, scan_label_files, write_labels_tsv, write_quarantine
from driftkit.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "label_lines", ["path", "line_no", "line"])


def _english(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab.branch_labels(_lines(spark, tables_dir))


def export_branch_labels(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Gather every branch's English labels, export them as tab-separated text and return the export.

    The export at ``target`` replaces an earlier one.  The rows returned are
    the export read back.
    """
    target = target or store.new_run_dir(spark, "label_export")
    write_labels_tsv(spark, _english(spark, tables_dir), target)
    return read_labels_tsv(spark, target)


def compare_branch_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: same in every branch, missing from some, or different texts."""
    return lab.compare_labels(_english(spark, tables_dir))


def label_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The texts of every label whose branches disagree, with the branches holding each text."""
    return lab.label_variants(_english(spark, tables_dir))


def label_changes_between_branches(
    spark: SparkSession, tables_dir: str, base: str = "main", target: str = "dev"
) -> DataFrame:
    """Labels the target branch adds, removes or changes relative to the base branch."""
    return lab.label_changes(_english(spark, tables_dir), base=base, target=target)


def duplicate_label_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels defined more than once within one file."""
    lines = _lines(spark, tables_dir)
    return lab.duplicate_label_definitions(lab.branch_labels(lines, keep=["path"]), lines.count())


def label_coverage_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and language: labels present and English labels without a translation."""
    return lab.label_coverage(_lines(spark, tables_dir))


def fill_missing_translations(spark: SparkSession, root: str) -> DataFrame:
    """Propose a translation for each untranslated English label in the label files below ``root``.

    It is the one most used for the same English text in any branch.
    """
    store.ensure_checkpoint_dir(spark)
    return lab.missing_translations(scan_label_files(spark, root, numbered=False), root)


def malformed_label_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Quarantine the English label files' lines that are not labels, comments or blank.

    The lines are stored at ``target``, apart from the label export, and
    returned as stored.
    """
    target = target or store.new_run_dir(spark, "label_quarantine")
    tagged = lab.tag_branch(lab.select_label_files(_lines(spark, tables_dir)))
    write_quarantine(spark, lab.malformed_label_lines(tagged), target)
    return spark.read.parquet(store.current_path(spark, target, "malformed_lines"))
