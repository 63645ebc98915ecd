"""Reading the installation's tables.

The eleven tables have fixed schemas (below).  ``read_table`` reads one of them
from a folder of parquet files, ``scan_table`` reads a table from any Spark
source (catalog, files or a database over JDBC) and renames the source's
column names to ours.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sql_dictionary": _schema(
        ("rec_id", L), ("table_id", L), ("field_id", L), ("array_idx", I), ("name", S), ("sql_name", S)
    ),
    "model_element": _schema(
        ("element_handle", L), ("element_type", I), ("name", S), ("model_id", L),
        ("parent_handle", L), ("parent_id", L),
    ),
    "model_element_data": _schema(("element_handle", L), ("legacy_id", L)),
    "system_sequences": _schema(("tab_id", L), ("next_val", L)),
    "table_catalog": _schema(
        ("table_name", S), ("table_type", S), ("table_group", S), ("cache_level", S),
        ("record_size", L), ("record_count", L),
    ),
    "global_config": _schema(("server_id", S), ("name", S), ("value", S)),
    "label_lines": _schema(("path", S), ("line_no", L), ("line", S)),
    "hosts": _schema(("host", S), ("reachable", B)),
    "server_instances": _schema(("host", S), ("drive", S), ("instance", S)),
    "file_listing": _schema(
        ("host", S), ("directory", S), ("file_name", S), ("size_bytes", L), ("modified_at", TS)
    ),
    "version_reports": _schema(
        ("host", S), ("directory", S), ("file_name", S), ("file_version", S), ("product_version", S),
        ("file_description", S), ("product_name", S), ("failed", B), ("reported_at", TS),
    ),
    "file_binaries": _schema(("host", S), ("directory", S), ("file_name", S), ("content", T.BinaryType())),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

DICTIONARY_COLUMNS = ("rec_id", "table_id", "field_id", "array_idx", "name", "sql_name")

# Column names of the application's own tables, mapped to ours.
SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "sql_dictionary": {
        "RECID": "rec_id", "TABLEID": "table_id", "FIELDID": "field_id",
        "ARRAY": "array_idx", "NAME": "name", "SQLNAME": "sql_name",
    },
    "model_element": {
        "ElementHandle": "element_handle", "ElementType": "element_type", "NAME": "name",
        "AxId": "model_id", "ParentHandle": "parent_handle", "ParentId": "parent_id",
    },
    "model_element_data": {"ElementHandle": "element_handle", "LegacyId": "legacy_id"},
    "system_sequences": {"TABID": "tab_id"},
    "global_config": {"ServerId": "server_id", "Name": "name", "Value": "value"},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table.

    Known tables are read with their declared schema, so timestamps written
    without a time zone read as ``timestamp``, the same as in the streaming
    ingest.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns is not None else df


def scan_table(
    spark: SparkSession,
    source: str,
    columns: Iterable[str] | None = None,
    *,
    kind: str | None = None,
    renames: Mapping[str, str] | None = None,
    format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table and rename its columns to ours.

    ``source`` is a catalog table name, or a path or JDBC table when ``format``
    is given.  ``kind`` names one of our tables; its source column names are
    renamed (case-insensitively) unless ``renames`` gives others.  ``columns``
    selects our columns after renaming, so the scan reads only those.
    """
    if format is None:
        df = spark.table(source)
    else:
        reader = spark.read.format(format).options(**(options or {}))
        df = reader.option("dbtable", source).load() if format == "jdbc" else reader.load(source)
    mapping = dict(renames) if renames is not None else dict(SOURCE_COLUMNS.get(kind or "", {}))
    by_upper = {k.upper(): v for k, v in mapping.items()}
    renamed = {c: by_upper[c.upper()] for c in df.columns if c.upper() in by_upper}
    if renamed:
        df = df.withColumnsRenamed(renamed)
    return df.select(*columns) if columns is not None else df
