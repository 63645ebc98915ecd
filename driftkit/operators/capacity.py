"""Capacity audit: compare each table's size with the whole-table cache budget.

A table cached as ``EntireTable`` must fit in the budget the global setting
gives, or the application spills it to disk.  Small ``Group`` and
``Parameter`` tables that are not cached whole are candidates for it.

The budget is a single row, so it is broadcast and joined to every catalog row
without a shuffle; everything else is a filter or a projection of the catalog.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftkit.functions.names import name_key, whole_number
from driftkit.functions.sizes import row_width

# The setting that holds the whole-table cache budget in KB, and the budget
# the application assumes when the setting is missing or zero.
BUDGET_SETTING = "ENTIRETABLECACHELIMIT"
DEFAULT_BUDGET_KB = 96

# Tables whose record count cannot be taken, so the audit skips them.
DEFAULT_SKIP = ("AifSqlCdcEnabledTables", "AifSqlCtTriggers", "AifSqlCtVersion")

REGULAR = "Regular"
ENTIRE_TABLE = "EntireTable"
CANDIDATE_GROUPS = ("Group", "Parameter")

CATALOG_COLUMNS = ("table_name", "table_type", "table_group", "cache_level", "record_size", "record_count")
CAPACITY_COLUMNS = CATALOG_COLUMNS + ("budget_kb", "max_records", "fits")


def cache_budget(
    config: DataFrame, default_kb: int = DEFAULT_BUDGET_KB, setting: str = BUDGET_SETTING
) -> DataFrame:
    """One row: ``budget_kb`` and ``budget_bytes`` from the all-servers setting.

    Rows for named servers are ignored.  Several rows give their smallest
    value; no row, a zero or unreadable value gives ``default_kb``.  A negative
    value is kept.
    """
    rows = config.where((F.col("server_id") == "") & (name_key("name") == setting.upper()))
    v = F.coalesce(F.min(whole_number("value")), F.lit(0).cast("bigint"))
    kb = F.when(v == 0, F.lit(default_kb).cast("bigint")).otherwise(v)
    return rows.agg(kb.alias("budget_kb")).select(
        "budget_kb", (F.col("budget_kb") * 1024).alias("budget_bytes")
    )


def eligible_tables(table_catalog: DataFrame, skip: Iterable[str] = DEFAULT_SKIP) -> DataFrame:
    """Regular tables outside the skip list (compared upper-cased)."""
    skipped = [s.upper() for s in skip]
    return table_catalog.where((F.col("table_type") == REGULAR) & ~F.upper("table_name").isin(skipped))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``record_count`` and ``record_size`` (widest row in bytes) per table.

    A row's width sums its values: 8 bytes per long or timestamp, 4 per int,
    1 per boolean, the UTF-8 length of strings and 0 for NULL.  An empty table
    has a NULL size.  All tables are measured in one job.
    """
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("record_count"), F.max(row_width(df)).alias("record_size")
        ).select(F.lit(name).alias("table_name"), "record_count", "record_size")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def cache_capacity(table_catalog: DataFrame, budget: DataFrame) -> DataFrame:
    """Catalog rows with ``budget_kb``, ``max_records`` and ``fits``.

    ``max_records`` is the budget in bytes divided by the record size,
    truncated toward zero, and NULL for a size of 0 or NULL.  ``fits`` is
    ``record_count <= max_records``, NULL when either is NULL.
    """
    return (
        table_catalog.crossJoin(F.broadcast(budget))
        .withColumn("max_records", F.when(F.col("record_size") != 0, F.expr("budget_bytes div record_size")))
        .withColumn("fits", F.col("record_count") <= F.col("max_records"))
        .select(*CAPACITY_COLUMNS)
    )


def _oversized(capacity: DataFrame):
    return (F.col("cache_level") == ENTIRE_TABLE) & (F.col("record_count") > F.col("max_records"))


def _candidate(capacity: DataFrame):
    return (
        F.col("table_group").isin(*CANDIDATE_GROUPS)
        & (F.col("cache_level") != ENTIRE_TABLE)
        & (F.col("record_count") > 0)
    )


def oversized_tables(capacity: DataFrame) -> DataFrame:
    """Tables cached whole whose record count exceeds the capacity; an exact fit passes."""
    return capacity.where(_oversized(capacity))


def cache_candidates(capacity: DataFrame, require_fit: bool = False) -> DataFrame:
    """Non-empty Group and Parameter tables not cached whole; optionally only those that fit."""
    out = capacity.where(_candidate(capacity))
    return out.where(F.col("fits")) if require_fit else out


def cache_audit(
    table_catalog: DataFrame,
    config: DataFrame,
    *,
    skip: Iterable[str] = DEFAULT_SKIP,
    default_kb: int = DEFAULT_BUDGET_KB,
) -> DataFrame:
    """The whole audit: eligible tables against the configured budget, as warnings and information."""
    capacity = cache_capacity(eligible_tables(table_catalog, skip), cache_budget(config, default_kb))
    return audit_rows(capacity)


def audit_rows(capacity: DataFrame) -> DataFrame:
    """The audit report: oversized tables as warnings, candidates as information.

    ``capacity`` is ``cache_capacity`` of the eligible tables.  The message
    names the table and the effective budget in KB.
    """
    warning = _oversized(capacity)
    info = _candidate(capacity)
    about = F.when(warning, F.lit("over budget")).otherwise(F.lit("caching candidate"))
    message = F.format_string("%s: %s (%s KB)", F.col("table_name"), about, F.col("budget_kb").cast("string"))
    return capacity.where(warning | info).select(
        *CAPACITY_COLUMNS,
        F.when(warning, F.lit("warning")).otherwise(F.lit("info")).alias("severity"),
        message.alias("message"),
    )
