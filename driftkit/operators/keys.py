"""Key reconciliation: bring a dictionary's table and field IDs back in line with the model.

The dictionary holds two levels in one table.  A row with ``field_id = 0`` is a
table header; every other row is a field (one row per array element) and
belongs to its header through ``table_id``.  Names are identity and IDs drift:
tables match the model by name, fields by parent table ID and name, and the
model always wins.

Each function is one step of the repair and returns a new DataFrame; nothing
is updated in place.  Mappings are reduced to one target per key before they
are joined, so a key that the model lists twice can never multiply rows.
Joins are left to the planner (adaptive execution picks broadcast or shuffle
from measured sizes and splits skewed keys); only one-row inputs are
broadcast explicitly.  Rankings split large groups into ranges
(``driftkit.operators.ordering``), so a table holding most of the fields is
not ranked by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftkit.functions.names import name_key
from driftkit.operators.ordering import row_numbers
from driftkit.operators.renames import closest_names
from driftkit.sources.tables import DICTIONARY_COLUMNS

TABLE_ELEMENT = 44
FIELD_ELEMENT = 42


def distinct_records(dictionary: DataFrame) -> DataFrame:
    """The dictionary without exact repeats of a row."""
    return dictionary.select(*DICTIONARY_COLUMNS).distinct()


def representative_fields(dictionary: DataFrame) -> DataFrame:
    """Rows that stand for a field: positive field ID, first or unnumbered array element."""
    return dictionary.where(
        (F.col("field_id") > 0) & ((F.col("array_idx") == 1) | F.col("array_idx").isNull())
    )


def model_tables(model_element: DataFrame, table_type: int = TABLE_ELEMENT) -> DataFrame:
    return model_element.where(F.col("element_type") == table_type)


def model_fields(model_element: DataFrame, field_type: int = FIELD_ELEMENT) -> DataFrame:
    return model_element.where(F.col("element_type") == field_type)


def _parent_names(model_element: DataFrame) -> DataFrame:
    """``element_handle -> name`` of every model element, to name a field's table."""
    return model_element.select(
        F.col("element_handle").alias("parent_handle"), F.col("name").alias("table_name")
    )


# ---------------------------------------------------------------- step 1


def _name_pair() -> Column:
    """Both name keys as one value, so that headers without one of the names still match each other."""
    return F.struct(name_key("name").alias("name"), name_key("sql_name").alias("sql_name"))


def find_duplicate_tables(dictionary: DataFrame) -> DataFrame:
    """Headers that repeat an earlier header's name pair, with their rank ``rn``.

    Headers are grouped by the keys of ``name`` and ``sql_name`` and numbered by
    ``rec_id``; every header but the first of its group is returned.
    """
    headers = dictionary.where(F.col("field_id") == 0).select(
        *DICTIONARY_COLUMNS, _name_pair().alias("_pair")
    )
    ranked = row_numbers(headers, ["_pair"], "rec_id")
    return ranked.where(F.col("rn") > 1).select(*DICTIONARY_COLUMNS, "rn")


def _later_headers(dictionary: DataFrame) -> DataFrame:
    """Headers that are not the earliest record of their name pair (no ranking needed)."""
    headers = dictionary.where(F.col("field_id") == 0).select(
        "rec_id", "table_id", _name_pair().alias("_pair")
    )
    first = headers.groupBy("_pair").agg(F.min("rec_id").alias("_first"))
    return headers.join(first, "_pair").where(F.col("rec_id") > F.col("_first"))


def drop_duplicate_tables(dictionary: DataFrame, protect_survivor: bool = False) -> DataFrame:
    """Remove duplicate headers and every row that shares a duplicate's table ID.

    A surviving header whose table ID equals one of its duplicates' goes too,
    with all its fields, because removal is by table ID.  With
    ``protect_survivor=True`` such an ID loses only the duplicate header rows.
    """
    losers = _later_headers(dictionary)
    if not protect_survivor:
        dropped_ids = losers.select("table_id").distinct()
        return dictionary.join(dropped_ids, "table_id", "left_anti").select(*DICTIONARY_COLUMNS)
    survivors = (
        dictionary.where(F.col("field_id") == 0)
        .join(losers.select("rec_id"), "rec_id", "left_anti")
        .select("table_id")
        .distinct()
    )
    shared = losers.join(survivors, "table_id", "left_semi")
    dropped_ids = losers.join(survivors, "table_id", "left_anti").select("table_id").distinct()
    return (
        dictionary.join(dropped_ids, "table_id", "left_anti")
        .join(shared.select("rec_id"), "rec_id", "left_anti")
        .select(*DICTIONARY_COLUMNS)
    )


# ---------------------------------------------------------------- steps 2 and 3


def _table_pairs(dictionary: DataFrame, tables: DataFrame) -> DataFrame:
    headers = dictionary.where((F.col("field_id") == 0) & (F.col("array_idx") == 0)).select(
        "rec_id", "table_id", "sql_name", name_key("name").alias("_key")
    )
    model = tables.select(
        F.col("name").alias("model_name"), "model_id", name_key("name").alias("_key")
    )
    return headers.join(model, "_key").where(F.col("table_id") != F.col("model_id"))


def table_id_mismatches(
    dictionary: DataFrame, model_element: DataFrame, model_element_data: DataFrame
) -> DataFrame:
    """Headers whose table ID differs from the same-named model table's.

    Only model tables with at least one detail row count; how many does not
    matter.  A header matching several model tables gives several rows.
    """
    tables = model_tables(model_element).join(
        model_element_data.select("element_handle"), "element_handle", "left_semi"
    )
    return _table_pairs(dictionary, tables).select(
        "rec_id",
        F.col("model_name").alias("name"),
        "sql_name",
        F.col("table_id").alias("old_id"),
        F.col("model_id").alias("new_id"),
    )


def unmapped_table_mismatches(
    dictionary: DataFrame, model_element: DataFrame, model_element_data: DataFrame
) -> DataFrame:
    """ID disagreements the repair leaves alone because the model table has no detail row."""
    tables = model_tables(model_element).join(
        model_element_data.select("element_handle"), "element_handle", "left_anti"
    )
    return _table_pairs(dictionary, tables).select(
        "rec_id",
        F.col("model_name").alias("name"),
        F.col("table_id").alias("old_id"),
        "model_id",
    )


def reduce_mapping(mapping: DataFrame, keys: list[str], target: str = "new_id") -> DataFrame:
    """One target per key, the smallest, so joining the mapping never multiplies rows."""
    return mapping.groupBy(*keys).agg(F.min(target).alias(target))


def remap_sequences(sequences: DataFrame, mapping: DataFrame, column: str = "tab_id") -> DataFrame:
    """Re-key a table that refers to table IDs; unmapped rows keep their ID.

    Every row is mapped at once, so swaps and cycles land on their targets.
    Negative IDs are not flipped.
    """
    m = reduce_mapping(mapping, ["old_id"]).withColumnRenamed("old_id", column)
    cols = [F.coalesce(F.col("new_id"), F.col(column)).alias(column) if c == column else F.col(c)
            for c in sequences.columns]
    return sequences.join(m, column, "left").select(*cols)


def remap_table_ids(dictionary: DataFrame, mapping: DataFrame) -> DataFrame:
    """Move tables, headers and fields together, to the model's table IDs.

    IDs are the absolute value of the target, or of the row's own ID when it is
    unmapped, so an ID parked as negative comes back positive.  Nothing checks
    whether an unmoved table already holds a target ID.
    """
    return table_targets(dictionary, mapping).select(
        "rec_id", F.col("new_id").alias("table_id"), "field_id", "array_idx", "name", "sql_name"
    )


def table_targets(tables: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows with a ``table_id`` and ``new_id``, the table ID that ``remap_table_ids`` gives them."""
    m = reduce_mapping(mapping, ["old_id"]).withColumnRenamed("old_id", "table_id")
    return tables.join(m, "table_id", "left").withColumn("new_id", F.abs(F.coalesce(F.col("new_id"), F.col("table_id"))))


# ---------------------------------------------------------------- step 4


def field_id_mismatches(dictionary: DataFrame, model_element: DataFrame) -> DataFrame:
    """Fields whose ID differs from the model field of the same table and name.

    ``name`` is the model's spelling and ``table_name`` the name of the model
    element the field hangs under.
    """
    reps = representative_fields(dictionary).select(
        "rec_id", "table_id", "field_id", name_key("name").alias("_key")
    )
    fields = model_fields(model_element).select(
        F.col("parent_id").alias("table_id"),
        name_key("name").alias("_key"),
        "name", "model_id", "parent_handle",
    )
    pairs = reps.join(fields, ["table_id", "_key"]).where(F.col("field_id") != F.col("model_id"))
    return pairs.join(_parent_names(model_element), "parent_handle", "left").select(
        "table_name", "table_id", "rec_id", "name",
        F.col("field_id").alias("old_id"), F.col("model_id").alias("new_id"),
    )


def field_targets(dictionary: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every dictionary row with ``_target``, the field ID it moves to, or NULL if it stays.

    A non-header row moves when its table and name key have a target (the
    smallest mapped ID); every array element moves alike.  A row whose field ID
    is negative and has no target moves to the positive ID.
    """
    targets = mapping.groupBy("table_id", name_key("name").alias("_key")).agg(
        F.min("new_id").alias("_mapped")
    )
    fid = F.col("field_id")
    return (
        dictionary.withColumn("_key", name_key("name"))
        .join(targets, ["table_id", "_key"], "left")
        .withColumn(
            "_target",
            F.when(fid != 0, F.coalesce(F.col("_mapped"), F.when(fid < 0, -fid))),
        )
        .drop("_key", "_mapped")
    )


def _mark_blocked(dictionary: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows with ``_target`` and ``_blocked``: true for a mover whose target a stationary row holds."""
    rows = field_targets(dictionary, mapping)
    occupied = (
        rows.where(F.col("_target").isNull())
        .select("table_id", F.col("field_id").alias("_target"))
        .distinct()
        .withColumn("_blocked", F.lit(True))
    )
    return rows.join(occupied, ["table_id", "_target"], "left")


def remap_field_ids(dictionary: DataFrame, mapping: DataFrame) -> DataFrame:
    """Move every element of each mismatched field to the model's field ID.

    A move onto a (table ID, field ID) that a stationary row holds is dropped
    together with the row.  Only stationary rows block, so swapped fields
    succeed and two movers may land on one ID.
    """
    marked = _mark_blocked(dictionary, mapping)
    return marked.where(F.col("_blocked").isNull()).select(
        "rec_id", "table_id",
        F.coalesce(F.col("_target"), F.col("field_id")).alias("field_id"),
        "array_idx", "name", "sql_name",
    )


def blocked_field_moves(dictionary: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows that ``remap_field_ids`` drops, with the ``new_id`` each wanted."""
    marked = _mark_blocked(dictionary, mapping)
    return marked.where(F.col("_blocked")).select(*DICTIONARY_COLUMNS, F.col("_target").alias("new_id"))


# ---------------------------------------------------------------- step 5


def field_id_conflicts(dictionary: DataFrame, model_element: DataFrame, *, split_groups: bool = True) -> DataFrame:
    """Fields holding a model field's ID under another name, ranked per table.

    ``rn`` numbers the conflicts of each table by ``rec_id``, then model name.
    Ranking a table's conflicts in several tasks reads ``dictionary`` several
    times; ``split_groups=False`` reads it once and lets one task sort them.
    """
    reps = representative_fields(dictionary).select(
        "rec_id", "table_id", "field_id", "name", name_key("name").alias("_key")
    )
    fields = model_fields(model_element).select(
        F.col("parent_id").alias("table_id"),
        F.col("model_id").alias("field_id"),
        F.col("name").alias("model_name"),
        name_key("name").alias("_model_key"),
        "parent_handle",
    )
    pairs = reps.join(fields, ["table_id", "field_id"]).where(F.col("_key") != F.col("_model_key"))
    named = pairs.join(_parent_names(model_element), "parent_handle", "left").select(
        "table_name", "table_id", "field_id", "rec_id", "name", "model_name"
    )
    if split_groups:
        return row_numbers(named, ["table_id"], "rec_id", tiebreak=["model_name"])
    order = Window.partitionBy("table_id").orderBy("rec_id", "model_name")
    return named.withColumn("rn", F.row_number().over(order).cast("bigint"))


def likely_renames(dictionary: DataFrame, model_element: DataFrame) -> DataFrame:
    """For each field that ``field_id_conflicts`` finds, the closest name among its table's missing model fields.

    A small ``distance`` speaks for a renamed field, a large one for a foreign
    field that happens to hold the ID.  Ties go to the smallest name, then the
    smallest ID; without a missing field all three values are NULL.
    """
    conflicts = field_id_conflicts(dictionary, model_element, split_groups=False)
    fields = conflicts.select("rec_id", "table_id", "field_id", "name").distinct().withColumns(
        {"group": F.col("table_id"), "key": name_key("name")}
    )
    held = dictionary.where(F.col("field_id") != 0).select(F.col("table_id").alias("group"), name_key("name").alias("other")).distinct()
    missing = (
        model_fields(model_element)
        .groupBy(F.col("parent_id").alias("group"), name_key("name").alias("other"))
        .agg(F.min(F.struct("name", "model_id")).alias("field"))
        .join(held, ["group", "other"], "left_anti")
        .select("group", "field", "other")
    )
    closest = closest_names(fields.select("group", "key").distinct(), missing)
    return fields.join(closest, ["group", "key"]).select(
        "rec_id", "table_id", "field_id", "name",
        F.col("found.field.name").alias("candidate"),
        F.col("found.field.model_id").alias("candidate_id"),
        F.col("found.distance").alias("distance"),
    )


def allocate_field_ids(conflicts: DataFrame, dictionary: DataFrame, scope: str = "global") -> DataFrame:
    """Give each conflict ``new_id = max(field_id) + 1 + rn``.

    With ``scope="global"`` the maximum is taken over the whole dictionary, so
    the first conflict of every table gets the same ID; ``scope="table"`` takes
    each table's own maximum.
    """
    if scope == "global":
        top = dictionary.agg(F.max("field_id").alias("_top"))
        joined = conflicts.crossJoin(F.broadcast(top))
    elif scope == "table":
        top = dictionary.groupBy("table_id").agg(F.max("field_id").alias("_top"))
        joined = conflicts.join(top, "table_id", "left")
    else:
        raise ValueError(f"scope must be 'global' or 'table', not {scope!r}")
    return joined.withColumn("new_id", F.col("_top") + 1 + F.col("rn")).drop("_top")


def relocate_fields(dictionary: DataFrame, allocations: DataFrame) -> DataFrame:
    """Move every row at a conflicting (table ID, field ID) to its allocated ID.

    All names and array elements at that position move; the smallest allocation
    of a position wins.  No row is removed.
    """
    moves = reduce_mapping(allocations, ["table_id", "field_id"])
    return dictionary.join(moves, ["table_id", "field_id"], "left").select(
        "rec_id", "table_id",
        F.coalesce(F.col("new_id"), F.col("field_id")).alias("field_id"),
        "array_idx", "name", "sql_name",
    )
