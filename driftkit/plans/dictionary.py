"""Dictionary jobs: each reads the installation's tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds one
``<table>.parquet`` per table.  Jobs that write take their target folder as an
argument and default to a new folder below the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftkit.operators import keys, validation
from driftkit.operators.moves import order_moves
from driftkit.plans import reconcile as repair
from driftkit.sources import store
from driftkit.sources.tables import DICTIONARY_COLUMNS, read_table


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.distinct_records(read_table(spark, tables_dir, "sql_dictionary", DICTIONARY_COLUMNS))


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_element")


def _model_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_element_data", ["element_handle"])


def _sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "system_sequences", ["tab_id", "next_val"])


def find_duplicate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate headers a repair deletes: all but the earliest record per name pair."""
    return keys.find_duplicate_tables(_dictionary(spark, tables_dir))


def drop_duplicate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary after the repair's first step."""
    return keys.drop_duplicate_tables(_dictionary(spark, tables_dir))


def _after_step1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.drop_duplicate_tables(_dictionary(spark, tables_dir))


def table_id_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers whose table ID disagrees with the same-named model table."""
    return keys.table_id_mismatches(
        _dictionary(spark, tables_dir), _model(spark, tables_dir), _model_data(spark, tables_dir)
    )


def unmapped_table_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreements the repair skips because the model table has no detail row."""
    return keys.unmapped_table_mismatches(
        _dictionary(spark, tables_dir), _model(spark, tables_dir), _model_data(spark, tables_dir)
    )


def remap_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences re-keyed with the table mismatches found after duplicate removal."""
    mapping = keys.table_id_mismatches(
        _after_step1(spark, tables_dir), _model(spark, tables_dir), _model_data(spark, tables_dir)
    )
    return keys.remap_sequences(_sequences(spark, tables_dir), mapping)


def remap_table_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary after duplicate removal, with tables moved to the model's IDs."""
    d1 = _after_step1(spark, tables_dir)
    mapping = keys.table_id_mismatches(d1, _model(spark, tables_dir), _model_data(spark, tables_dir))
    return keys.remap_table_ids(d1, mapping)


def order_table_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which order tables can move to the model's IDs one by one, and which moves are cyclic or blocked."""
    d1 = _after_step1(spark, tables_dir)
    mapping = keys.table_id_mismatches(d1, _model(spark, tables_dir), _model_data(spark, tables_dir))
    targets = keys.table_targets(d1.select("table_id").distinct(), mapping)
    moves = targets.where("table_id <> new_id").select(F.col("table_id").alias("old_id"), "new_id")
    return order_moves(moves, targets.where("table_id = new_id").select(F.col("table_id").alias("id")))


def field_id_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields whose ID disagrees with the same-named model field of their table."""
    return keys.field_id_mismatches(_dictionary(spark, tables_dir), _model(spark, tables_dir))


def remap_field_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary with every mismatched field moved to the model's field ID."""
    d = _dictionary(spark, tables_dir)
    return keys.remap_field_ids(d, keys.field_id_mismatches(d, _model(spark, tables_dir)))


def blocked_field_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a field re-key deletes because an unmoved row holds the wanted ID."""
    d = _dictionary(spark, tables_dir)
    return keys.blocked_field_moves(d, keys.field_id_mismatches(d, _model(spark, tables_dir)))


def field_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields holding a model field's ID under another name, ranked per table."""
    return keys.field_id_conflicts(_dictionary(spark, tables_dir), _model(spark, tables_dir))


def allocate_field_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh field IDs for the conflicts, above the dictionary's largest field ID."""
    d = _dictionary(spark, tables_dir)
    return keys.allocate_field_ids(keys.field_id_conflicts(d, _model(spark, tables_dir)), d)


def relocate_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary with every row at a conflicting position moved to its fresh ID."""
    d = _dictionary(spark, tables_dir)
    allocations = keys.allocate_field_ids(keys.field_id_conflicts(d, _model(spark, tables_dir)), d)
    return keys.relocate_fields(d, allocations)


def reconcile_dictionary_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Back up, repair and publish the dictionary and sequences; return the published dictionary.

    ``out_dir/backup`` receives the backup before anything else is written and
    ``out_dir/published`` the repaired dictionary and sequences, committed
    together only after both were written.
    """
    out_dir = out_dir or store.new_run_dir(spark, "reconcile")
    dictionary = read_table(spark, tables_dir, "sql_dictionary", DICTIONARY_COLUMNS)
    sequences = _sequences(spark, tables_dir)
    repair.snapshot_tables(dictionary, sequences, f"{out_dir}/backup", force=True)
    result = repair.reconcile(dictionary, sequences, _model(spark, tables_dir), _model_data(spark, tables_dir))
    published = f"{out_dir}/published"
    repair.publish_tables(
        {"sql_dictionary": result.dictionary, "system_sequences": result.sequences}, published
    )
    return spark.read.parquet(store.current_path(spark, published, "sql_dictionary"))


def _dry_run(spark: SparkSession, tables_dir: str, cut_lineage: bool = True) -> tuple[DataFrame, repair.Repair]:
    """The dictionary as read and the repair's result, computed without publishing anything."""
    dictionary = read_table(spark, tables_dir, "sql_dictionary", DICTIONARY_COLUMNS)
    result = repair.reconcile(
        dictionary,
        _sequences(spark, tables_dir),
        _model(spark, tables_dir),
        _model_data(spark, tables_dir),
        cut_lineage=cut_lineage,
    )
    return dictionary, result


def preview_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the repair: records it would delete or re-key.  Writes nothing, not even a checkpoint."""
    dictionary, result = _dry_run(spark, tables_dir, cut_lineage=False)
    return repair.preview_changes(dictionary, result.dictionary)


def repaired_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions the repaired dictionary would hold more than once.  Publishes nothing.

    The repair does not check that a table's new ID is free, and two fields
    may move onto one ID; schema synchronisation rejects such a dictionary, so
    this is the check to run before publishing.
    """
    _, result = _dry_run(spark, tables_dir)
    return validation.dictionary_id_collisions(result.dictionary)


def repaired_orphan_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-keyed sequence rows whose table ID belongs to no header of the repaired dictionary.

    Sequences of deleted duplicate tables are left behind by the repair, and
    a table moved onto another ID leaves its old sequence without a header.
    Publishes nothing.
    """
    _, result = _dry_run(spark, tables_dir)
    return validation.orphan_sequences(result.sequences, result.dictionary)


def verify_repaired_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model table, whether the repaired dictionary would agree with its table and field IDs.  Publishes nothing."""
    _, result = _dry_run(spark, tables_dir)
    return validation.agreement_with_model(result.dictionary, _model(spark, tables_dir))


def synchronisation_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and fields that a schema synchronisation would recreate, before the repair and after it.  Publishes nothing."""
    dictionary, result = _dry_run(spark, tables_dir)
    catalog = read_table(spark, tables_dir, "table_catalog", ["table_name", "record_count"])
    return validation.synchronisation_risk(dictionary, result.dictionary, _model(spark, tables_dir), catalog)


def likely_field_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each field the repair moves aside, the missing model field closest in name.  Publishes nothing."""
    _, result = _dry_run(spark, tables_dir)
    return keys.likely_renames(result.before_relocation, _model(spark, tables_dir))


def snapshot_tables(
    spark: SparkSession, tables_dir: str, target: str | None = None, force: bool = True
) -> DataFrame:
    """Back up dictionary and sequences; return the dictionary backup as read back."""
    target = target or store.new_run_dir(spark, "backup")
    dictionary = read_table(spark, tables_dir, "sql_dictionary", DICTIONARY_COLUMNS)
    repair.snapshot_tables(dictionary, _sequences(spark, tables_dir), target, force=force)
    return spark.read.parquet(store.current_path(spark, target, "sql_dictionary"))


def dictionary_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions held by more than one record, which schema synchronisation rejects."""
    return validation.dictionary_id_collisions(_dictionary(spark, tables_dir))


def orphan_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence rows whose table ID belongs to no table header."""
    dictionary = read_table(spark, tables_dir, "sql_dictionary", ["table_id", "field_id"])
    return validation.orphan_sequences(_sequences(spark, tables_dir), dictionary)


def model_only_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model tables and fields that the dictionary lacks by name."""
    dictionary = read_table(spark, tables_dir, "sql_dictionary", ["table_id", "field_id", "name"])
    return validation.model_only_elements(_model(spark, tables_dir), dictionary)


def dictionary_only_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers whose name matches no model table."""
    return validation.dictionary_only_tables(_dictionary(spark, tables_dir), _model(spark, tables_dir))
