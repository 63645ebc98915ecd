"""The dictionary repair as one dataflow, its dry run, backup and publication.

The repair runs five ordered steps, each on the previous step's output:

1. drop duplicate table headers (and every row sharing their table IDs);
2. find table ID mismatches and re-key the record-ID sequences with them;
3. re-key tables and their fields with the same mapping, all at once;
4. re-key mismatched fields, dropping moves onto an ID an unmoved row holds;
5. move fields that hold a model field's ID under another name to fresh IDs.

The mapping of step 2 must come from step 1's output, since step 3 removes
the mismatches.  Every step reads its input more than once (to find what
to change, then to change it), so a lazy plan would grow multiplicatively
with the number of steps.  Lineage is therefore cut after steps 1, 3 and 4
with reliable checkpoints in the session's checkpoint folder: each step runs
once, and a lost executor recomputes from the last checkpoint rather than
from the inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftkit.functions.names import collated
from driftkit.operators import keys
from driftkit.sources import live_tables, store


@dataclass
class Repair:
    """Output of ``reconcile``: the repaired dictionary and sequences, and the table mapping used.

    ``before_relocation`` is the dictionary before its last step.
    """

    dictionary: DataFrame
    sequences: DataFrame
    table_mapping: DataFrame
    before_relocation: DataFrame


def _cut(df: DataFrame, enabled: bool) -> DataFrame:
    if not enabled:
        return df
    store.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reconcile(
    dictionary: DataFrame,
    sequences: DataFrame,
    model_element: DataFrame,
    model_element_data: DataFrame,
    *,
    protect_survivor: bool = False,
    scope: str = "global",
    collation: str | None = None,
    cut_lineage: bool = True,
) -> Repair:
    """Repair table and field IDs so they match the model; inputs are not changed.

    ``collation`` names the rules by which the database compares names, such
    as ``UNICODE_CI_RTRIM``: upper and lower case are the same, accents differ
    and trailing blanks don't count.  By default upper-cased names without
    trailing blanks must be equal.

    ``cut_lineage=False`` keeps one lazy plan that writes nothing, for dry runs.
    """
    if collation:
        dictionary = collated(dictionary, collation, "name", "sql_name")
        model_element = collated(model_element, collation, "name")
    d0 = keys.distinct_records(dictionary)
    d1 = _cut(keys.drop_duplicate_tables(d0, protect_survivor=protect_survivor), cut_lineage)
    mapping = keys.table_id_mismatches(d1, model_element, model_element_data)
    new_sequences = keys.remap_sequences(sequences, mapping)
    d2 = _cut(keys.remap_table_ids(d1, mapping), cut_lineage)
    d3 = _cut(keys.remap_field_ids(d2, keys.field_id_mismatches(d2, model_element)), cut_lineage)
    conflicts = keys.field_id_conflicts(d3, model_element, split_groups=cut_lineage)
    d4 = keys.relocate_fields(d3, keys.allocate_field_ids(conflicts, d3, scope=scope))
    if collation:
        d3, d4, mapping = (collated(df, "UTF8_BINARY", "name", "sql_name") for df in (d3, d4, mapping))
    return Repair(d4, new_sequences, mapping, d3)


def preview_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per record that the repair deletes or re-keys, with old and new IDs."""
    old = keys.distinct_records(before).select(
        "rec_id", F.col("table_id").alias("old_table_id"), F.col("field_id").alias("old_field_id")
    )
    new = after.select(
        "rec_id",
        F.col("table_id").alias("new_table_id"),
        F.col("field_id").alias("new_field_id"),
        F.lit(True).alias("_kept"),
    )
    joined = old.join(new, "rec_id", "left")
    deleted = F.col("_kept").isNull()
    changed = ~F.col("old_table_id").eqNullSafe(F.col("new_table_id")) | ~F.col(
        "old_field_id"
    ).eqNullSafe(F.col("new_field_id"))
    return joined.where(deleted | changed).select(
        "rec_id",
        F.when(deleted, "delete").otherwise("update").alias("action"),
        "old_table_id", "new_table_id", "old_field_id", "new_field_id",
    )


def changes_by_table(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per table ID before the repair, how many records it deleted, re-keyed and left as they were."""
    records = keys.distinct_records(before).groupBy("table_id").agg(F.countDistinct("rec_id").alias("n_records"))
    changes = preview_changes(before, after).groupBy(F.col("old_table_id").alias("table_id")).agg(
        F.countDistinct(F.when(F.col("action") == "delete", F.col("rec_id"))).alias("n_deleted"),
        F.countDistinct(F.when(F.col("action") == "update", F.col("rec_id"))).alias("n_rekeyed"),
    )
    none = F.lit(0).cast("long")
    deleted, rekeyed = F.coalesce("n_deleted", none), F.coalesce("n_rekeyed", none)
    return records.join(changes, "table_id", "left").select(
        "table_id",
        "n_records",
        deleted.alias("n_deleted"),
        rekeyed.alias("n_rekeyed"),
        (F.col("n_records") - deleted - rekeyed).alias("n_unchanged"),
    )


def repair_live_tables(
    spark: SparkSession,
    database: str,
    model_element: DataFrame,
    model_element_data: DataFrame,
    backup: str,
    *,
    collation: str | None = None,
) -> DataFrame:
    """Repair ``sql_dictionary`` and ``system_sequences`` of ``database`` under their own names; return what changed.

    Both tables are backed up to the folder ``backup`` first.  Then both names
    show the repaired rows or, if the job stops early, both still the old ones.
    The result has one row per table ID (see ``changes_by_table``).  For
    ``collation`` see ``reconcile``.
    """
    version = live_tables.current_version(spark, database)
    dictionary, sequences = (
        live_tables.read_version(spark, database, name, version) for name in ("sql_dictionary", "system_sequences")
    )
    snapshot_tables(dictionary, sequences, backup)
    result = reconcile(dictionary, sequences, model_element, model_element_data, collation=collation)
    repaired = live_tables.replace_live_tables(
        spark, database, {"sql_dictionary": result.dictionary, "system_sequences": result.sequences}
    )
    return changes_by_table(dictionary, live_tables.read_version(spark, database, "sql_dictionary", repaired))


def snapshot_tables(dictionary: DataFrame, sequences: DataFrame, target: str, force: bool = True) -> str:
    """Back up the dictionary and sequences as they are, repeats included.

    With ``force=False`` an existing backup makes this fail and stays intact;
    with ``force=True`` the new backup replaces it as the current one.
    Returns the backup's version folder.
    """
    return store.commit_tables(
        dictionary.sparkSession,
        target,
        {"sql_dictionary": dictionary, "system_sequences": sequences},
        replace=force,
    )


def publish_tables(tables: dict[str, DataFrame], target: str) -> str:
    """Write the repaired tables below one new version and publish them together.

    Readers of ``target`` see the new tables only once both are written.
    """
    spark = next(iter(tables.values())).sparkSession
    return store.commit_tables(spark, target, tables, replace=True)
