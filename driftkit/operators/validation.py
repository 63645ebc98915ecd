"""Checks of a dictionary against itself and against the model.

These answer the questions to ask before and after a repair: which positions
are held twice (schema synchronisation rejects them), which sequences point
at no table, and what exists on only one side of the name match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftkit.functions.names import name_key
from driftkit.operators.keys import model_fields, model_tables, representative_fields


def dictionary_id_collisions(dictionary: DataFrame) -> DataFrame:
    """(table ID, field ID, array index) positions held by more than one record.

    ``dictionary`` must hold one row per record (see ``keys.distinct_records``).
    A NULL array index forms its own group.  ``names`` lists the distinct names
    at the position.
    """
    return (
        dictionary.groupBy("table_id", "field_id", "array_idx")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sort_array(F.collect_set("name")).alias("names"),
        )
        .where(F.col("n_records") > 1)
    )


def orphan_sequences(sequences: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Sequence rows whose table ID belongs to no table header; repeats are kept."""
    headers = dictionary.where(F.col("field_id") == 0).select(F.col("table_id").alias("tab_id")).distinct()
    return sequences.join(headers, "tab_id", "left_anti")


def dictionary_only_tables(dictionary: DataFrame, model_element: DataFrame) -> DataFrame:
    """Headers whose name matches no model table, with the number of their field rows."""
    model_keys = model_tables(model_element).select(name_key("name").alias("_key")).distinct()
    headers = (
        dictionary.where(F.col("field_id") == 0)
        .select("rec_id", "table_id", "name", name_key("name").alias("_key"))
        .join(model_keys, "_key", "left_anti")
    )
    field_counts = (
        dictionary.where(F.col("field_id") != 0).groupBy("table_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    return headers.join(field_counts, "table_id", "left").select(
        "rec_id", "table_id", "name", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_fields")
    )


def model_only_elements(model_element: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Model tables and fields that the dictionary lacks by name.

    A table is listed when no header has its name.  A field of a model table
    is listed when the table has a header by name and no field row under any
    such header's table ID has the field's name.
    """
    header_ids = dictionary.where(F.col("field_id") == 0).select(
        name_key("name").alias("_tkey"), "table_id"
    ).distinct()
    header_keys = header_ids.select("_tkey").distinct()

    tables = model_tables(model_element).select(
        "element_handle", "element_type", "name", "model_id", name_key("name").alias("_tkey")
    )
    missing_tables = tables.join(header_keys, "_tkey", "left_anti").select(
        "element_handle", "element_type", "name", "model_id", F.col("name").alias("table_name")
    )

    parents = tables.select(
        F.col("element_handle").alias("parent_handle"), F.col("name").alias("table_name"), "_tkey"
    )
    fields = (
        model_fields(model_element)
        .select("element_handle", "element_type", "name", "model_id", "parent_handle",
                name_key("name").alias("_fkey"))
        .join(parents, "parent_handle")
        .join(header_keys, "_tkey", "left_semi")
    )
    present = dictionary.where(F.col("field_id") != 0).select(
        "table_id", name_key("name").alias("_fkey")
    ).distinct()
    found = (
        fields.select("element_handle", "_tkey", "_fkey")
        .join(header_ids, "_tkey")
        .join(present, ["table_id", "_fkey"], "left_semi")
        .select("element_handle")
        .distinct()
    )
    missing_fields = fields.join(found, "element_handle", "left_anti").select(
        "element_handle", "element_type", "name", "model_id", "table_name"
    )
    return missing_tables.unionByName(missing_fields)


def agreement_with_model(dictionary: DataFrame, model_element: DataFrame, every_element: bool = False) -> DataFrame:
    """Per model table, whether the dictionary has its table ID and how many of its field IDs.

    ``status`` is ``missing`` without a header of the table's name, ``matched``
    if such a header has the model's table ID, else ``mismatched``.  Fields are
    looked up by name below the model's table ID; those of tables that don't
    match all count as missing.  A field's first element tells its ID, or with
    ``every_element`` any of its rows.
    """
    headers = dictionary.where(F.col("field_id") == 0).select(name_key("name").alias("_key"), "table_id").distinct()
    tables = (
        model_tables(model_element)
        .select("element_handle", F.col("name").alias("table_name"), "model_id", name_key("name").alias("_key"))
        .join(headers, "_key", "left")
        .groupBy("element_handle", "table_name", "model_id")
        .agg(F.max(F.col("table_id") == F.col("model_id")).alias("_agrees"))
        .withColumn("status", F.when(F.col("_agrees"), "matched").when(~F.col("_agrees"), "mismatched").otherwise("missing"))
    )
    elements = dictionary.where(F.col("field_id") != 0) if every_element else representative_fields(dictionary)
    held = elements.select("table_id", name_key("name").alias("_key"), "field_id").distinct()
    fields = (
        model_fields(model_element)
        .select(
            F.col("element_handle").alias("_field"), F.col("parent_handle").alias("element_handle"),
            F.col("model_id").alias("_wanted"), name_key("name").alias("_key"),
        )
        .join(tables.select("element_handle", F.when(F.col("_agrees"), F.col("model_id")).alias("table_id")), "element_handle")
        .join(held, ["table_id", "_key"], "left")
        .groupBy("element_handle", "_field")
        .agg(F.max(F.col("field_id") == F.col("_wanted")).alias("_agrees"))
    )
    counts = fields.groupBy("element_handle").agg(
        F.count(F.lit(1)).alias("n_fields"),
        F.count_if(F.col("_agrees")).alias("n_matched"),
        F.count_if(~F.col("_agrees")).alias("n_mismatched"),
        F.count_if(F.col("_agrees").isNull()).alias("n_missing"),
    )
    return tables.join(counts, "element_handle", "left").select(
        "element_handle", "table_name", "model_id", "status",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_fields", "n_matched", "n_mismatched", "n_missing")],
    )


def synchronisation_risk(
    before: DataFrame, after: DataFrame, model_element: DataFrame, table_catalog: DataFrame
) -> DataFrame:
    """Which tables and fields a schema synchronisation would drop and recreate, before and after a repair.

    ``before`` and ``after`` are the dictionary then.  A model table that the
    first one holds by name is ``safe`` under the model's ID, else
    ``recreated``, or ``missing`` if the repair removed its header.  Of safe
    tables, the fields held under other IDs only are counted: their columns
    would be recreated too.  ``record_count`` tells how many records are at stake.
    """

    def state(dictionary: DataFrame, when: str) -> DataFrame:
        agreement = agreement_with_model(dictionary, model_element, every_element=True)
        safe = F.col("status") == "matched"
        return agreement.select(
            "element_handle",
            "table_name",
            F.when(safe, "safe").when(F.col("status") == "mismatched", "recreated").otherwise("missing").alias(f"table_{when}"),
            F.when(safe, F.col("n_mismatched")).alias(f"fields_{when}"),
        )

    records = table_catalog.groupBy(name_key("table_name").alias("_key")).agg(F.sum("record_count").alias("record_count"))
    return (
        state(before, "before").where("table_before <> 'missing'")
        .join(state(after, "after").drop("table_name"), "element_handle")
        .join(records, name_key("table_name") == F.col("_key"), "left")
        .select("element_handle", "table_name", "record_count", "table_before", "table_after", "fields_before", "fields_after")
    )
