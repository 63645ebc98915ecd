"""Capacity jobs: the whole-table cache audit and its parts, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftkit.operators import capacity as cap
from driftkit.sources.tables import read_table

PROFILED_TABLES = (
    "sql_dictionary", "model_element", "model_element_data", "system_sequences", "table_catalog", "global_config",
    "label_lines", "hosts", "server_instances", "file_listing", "version_reports",
)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_catalog", cap.CATALOG_COLUMNS)


def _budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.cache_budget(read_table(spark, tables_dir, "global_config"))


def _eligible_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.cache_capacity(cap.eligible_tables(_catalog(spark, tables_dir)), _budget(spark, tables_dir))


def cache_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-table cache budget in KB and bytes."""
    return _budget(spark, tables_dir)


def eligible_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular catalog tables that can be counted."""
    return cap.eligible_tables(_catalog(spark, tables_dir))


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and widest row of each of the installation's tables; collected files aren't among them."""
    return cap.profile_tables({name: read_table(spark, tables_dir, name) for name in PROFILED_TABLES})


def cache_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog table with how many records fit in the budget and whether it fits."""
    return cap.cache_capacity(_catalog(spark, tables_dir), _budget(spark, tables_dir))


def oversized_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible tables cached whole that exceed the budget."""
    return cap.oversized_tables(_eligible_capacity(spark, tables_dir))


def cache_candidates(spark: SparkSession, tables_dir: str, require_fit: bool = False) -> DataFrame:
    """Eligible non-empty Group and Parameter tables not cached whole."""
    return cap.cache_candidates(_eligible_capacity(spark, tables_dir), require_fit=require_fit)


def cache_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit: warnings for oversized tables, information on candidates."""
    return cap.cache_audit(_catalog(spark, tables_dir), read_table(spark, tables_dir, "global_config"))
