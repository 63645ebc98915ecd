"""Tables that are replaced together, under names that stay the same.

A database can't replace two tables in one step.  So the names that queries use
are views, and what they show depends on one row: each view selects, of a table
that keeps every version apart by partition, the version named last in
``live_version``.  New rows are written to all tables first and stay invisible;
adding that row then switches all names at once.  If a job stops before it,
every name still shows the old rows.

Earlier versions stay until their partitions are dropped by hand.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftkit.sources.store import new_version

SWITCH = "live_version"


def _write_version(database: str, tables: Mapping[str, DataFrame], version: str) -> None:
    for name, rows in tables.items():
        rows = rows.withColumn("live_version", F.lit(version))
        rows.write.mode("append").partitionBy("live_version").saveAsTable(f"{database}.{name}_versions")


def _switch(spark: SparkSession, database: str, version: str) -> None:
    """Make a version that was written whole the one that all names show."""
    row = spark.createDataFrame([(version,)], "version string").coalesce(1)
    row.write.mode("append").saveAsTable(f"{database}.{SWITCH}")


def create_live_tables(spark: SparkSession, database: str, tables: Mapping[str, DataFrame], folder: str) -> None:
    """Create ``database``, which must not exist yet, with these tables; their files go to ``folder``."""
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    version = new_version()
    _write_version(database, tables, version)
    _switch(spark, database, version)
    for name, rows in tables.items():
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        spark.sql(
            f"CREATE VIEW {database}.{name} AS SELECT {columns} FROM {database}.{name}_versions "
            f"WHERE live_version = (SELECT max(version) FROM {database}.{SWITCH})"
        )


def current_version(spark: SparkSession, database: str) -> str:
    """The version that all names show now."""
    return spark.table(f"{database}.{SWITCH}").agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, database: str, name: str, version: str) -> DataFrame:
    """One version of a table, whichever its name shows."""
    return spark.table(f"{database}.{name}_versions").filter(F.col("live_version") == version).drop("live_version")


def replace_live_tables(spark: SparkSession, database: str, tables: Mapping[str, DataFrame]) -> str:
    """Replace the rows of all these tables or, if anything fails, of none; returns the new version.

    Tables of the database that aren't given keep their rows.
    """
    old, version = current_version(spark, database), new_version()
    stored = [t.name.removesuffix("_versions") for t in spark.catalog.listTables(database) if t.name.endswith("_versions")]
    kept = {name: read_version(spark, database, name, old) for name in stored if name not in tables}
    _write_version(database, {**tables, **kept}, version)
    _switch(spark, database, version)
    return version
