"""Hand-worked repair case: swaps, array fields, blocked moves, duplicates and parked negative IDs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from driftkit.operators import keys, validation
from driftkit.plans.reconcile import preview_changes, reconcile

DICT = "rec_id long, table_id long, field_id long, array_idx int, name string, sql_name string"
MODEL = "element_handle long, element_type int, name string, model_id long, parent_handle long, parent_id long"

MODEL_ROWS = [
    (1, 44, "Alpha", 20, 0, 0),
    (2, 44, "Beta", 10, 0, 0),
    (3, 44, "Gamma", 30, 0, 0),
    (4, 44, "Delta", 41, 0, 0),
    (11, 42, "Code", 2, 1, 20),
    (12, 42, "Dim", 1, 1, 20),
    (21, 42, "Amount", 5, 2, 10),
    (31, 42, "Note", 1, 3, 30),
]

# (rec_id, table_id, field_id, array_idx, name) -> expected (table_id, field_id), None when deleted
CASES = [
    (1, 10, 0, 0, "ALPHA", (20, 0)),
    (2, 10, 1, 1, "CODE", (20, 2)),
    (3, 10, 2, 1, "DIM", (20, 1)),
    (4, 10, 2, 2, "DIM", (20, 1)),
    (5, 20, 0, 0, "BETA", (10, 0)),
    (6, 20, 4, 1, "AMOUNT", None),
    (7, 20, 5, 1, "LEGACY", (10, 92)),
    (8, 30, 0, 0, "GAMMA", (30, 0)),
    (9, 30, 1, 1, "NOTE", (30, 1)),
    (10, 30, 90, None, "EXTRA", (30, 90)),
    (11, 31, 0, 0, "GAMMA", None),
    (12, 31, 1, 1, "NOTE", None),
    (13, 40, 0, 0, "DELTA", (40, 0)),
    (14, 50, 0, 0, "TWIN", None),
    (15, 50, 0, 0, "TWIN", None),
    (16, -60, 0, 0, "STALE", (60, 0)),
    (17, 30, -7, 1, "PENDING", (30, 7)),
]


@pytest.fixture()
def inputs(spark):
    rows = [(r, t, f, a, n, n) for r, t, f, a, n, _ in CASES]
    dictionary = spark.createDataFrame(rows + [rows[0]], DICT)  # one exact repeat
    model = spark.createDataFrame(MODEL_ROWS, MODEL)
    data = spark.createDataFrame([(1, 7), (1, 8), (2, 9), (3, 10)], "element_handle long, legacy_id long")
    sequences = spark.createDataFrame([(10, 256), (20, 512), (31, 768), (40, 1024)], "tab_id long, next_val long")
    return dictionary, sequences, model, data


def _after(df):
    return {r.rec_id: (r.table_id, r.field_id) for r in df.collect()}


def test_repair_hand_worked(inputs):
    result = reconcile(*inputs)
    expected = {r: after for r, *_, after in CASES if after is not None}
    assert _after(result.dictionary) == expected
    assert sorted(r.tab_id for r in result.sequences.collect()) == [10, 20, 31, 40]
    seq = {r.next_val: r.tab_id for r in result.sequences.collect()}
    assert seq == {256: 20, 512: 10, 768: 31, 1024: 40}


def test_repair_options(inputs):
    by_table = _after(reconcile(*inputs, scope="table").dictionary)
    assert by_table[7] == (10, 7)
    protected = _after(reconcile(*inputs, protect_survivor=True).dictionary)
    assert protected[14] == (50, 0)
    assert 15 not in protected


def test_preview_lists_deletes_and_updates(inputs):
    dictionary = inputs[0]
    preview = {r.rec_id: r for r in preview_changes(dictionary, reconcile(*inputs).dictionary).collect()}
    assert {r for r, p in preview.items() if p.action == "delete"} == {6, 11, 12, 14, 15}
    assert 9 not in preview
    assert 8 not in preview and 13 not in preview and 10 not in preview
    assert preview[16].action == "update" and preview[16].new_table_id == 60


def test_checks_of_the_repaired_dictionary(inputs, spark):
    result = reconcile(*inputs)
    orphans = validation.orphan_sequences(result.sequences, result.dictionary).collect()
    assert [(r.tab_id, r.next_val) for r in orphans] == [(31, 768)]
    assert validation.dictionary_id_collisions(result.dictionary).count() == 0

    # A table moved onto the ID of a table the model does not know collides with it.
    dictionary, sequences, model, data = inputs
    extra = spark.createDataFrame([(18, 70, 0, 0, "OMEGA", "OMEGA"), (19, 80, 0, 0, "OTHER", "OTHER")], DICT)
    model = model.union(spark.createDataFrame([(5, 44, "Omega", 80, 0, 0)], MODEL))
    data = data.union(spark.createDataFrame([(5, 11)], "element_handle long, legacy_id long"))
    moved = reconcile(dictionary.union(extra), sequences, model, data)
    rows = validation.dictionary_id_collisions(moved.dictionary).collect()
    assert [(r.table_id, r.field_id, r.array_idx, r.n_records, r.names) for r in rows] == [
        (80, 0, 0, 2, ["OMEGA", "OTHER"])
    ]


def test_moves_and_blocks_cover_every_record(inputs, spark):
    d = keys.distinct_records(inputs[0])
    mapping = keys.field_id_mismatches(d, inputs[2])
    moved = {r.rec_id for r in keys.remap_field_ids(d, mapping).collect()}
    blocked = {r.rec_id for r in keys.blocked_field_moves(d, mapping).collect()}
    assert not moved & blocked
    assert moved | blocked == {r.rec_id for r in d.collect()}


def test_duplicates_ranked_by_record(inputs):
    dups = keys.find_duplicate_tables(keys.distinct_records(inputs[0])).collect()
    assert sorted((r.rec_id, r.rn) for r in dups) == [(11, 2), (15, 2)]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(perm=st.permutations(list(range(1, 7))), fperm=st.permutations([1, 2, 3]))
def test_repair_restores_model_ids(spark, perm, fperm):
    """With unique names and permuted IDs the repair restores the model's IDs, loses no row and is idempotent."""
    tables = list(range(1, 7))
    model = [(t * 10, 44, f"T{t}", t, 0, 0) for t in tables]
    model += [(t * 10 + f, 42, f"F{f}", f, t * 10, t) for t in tables for f in (1, 2, 3)]
    data = [(t * 10, 0) for t in tables]
    rows = []
    for t in tables:
        rows.append((t * 100, perm[t - 1], 0, 0, f"T{t}", f"T{t}"))
        for f in (1, 2, 3):
            rows.append((t * 100 + f, perm[t - 1], fperm[f - 1], 1, f"F{f}", f"F{f}"))
    dictionary = spark.createDataFrame(rows, DICT)
    me = spark.createDataFrame(model, MODEL)
    md = spark.createDataFrame(data, "element_handle long, legacy_id long")
    seq = spark.createDataFrame([(perm[t - 1], t) for t in tables], "tab_id long, next_val long")
    out = reconcile(dictionary, seq, me, md)
    got = {r.rec_id: (r.table_id, r.field_id) for r in out.dictionary.collect()}
    assert got == {t * 100 + f: (t, f) for t in tables for f in (0, 1, 2, 3)}
    assert {r.next_val: r.tab_id for r in out.sequences.collect()} == {t: t for t in tables}
    again = reconcile(out.dictionary, out.sequences, me, md)
    assert {r.rec_id: (r.table_id, r.field_id) for r in again.dictionary.collect()} == got


def test_headers_without_a_sql_name_are_duplicates_too(spark):
    rows = [(1, 10, 0, 0, "A", None), (2, 11, 0, 0, "a", None), (3, 12, 0, 0, "B", None), (4, 11, 1, 1, "F", "F")]
    dictionary = spark.createDataFrame(rows, "rec_id long, table_id long, field_id long, array_idx int, name string, sql_name string")
    assert [(r.rec_id, r.rn) for r in keys.find_duplicate_tables(dictionary).collect()] == [(2, 2)]
    assert sorted(r.rec_id for r in keys.drop_duplicate_tables(dictionary).collect()) == [1, 3]


def test_different_rows_with_one_record_id_stay(spark):
    rows = [(1, 10, 0, 0, "A", "A"), (1, 10, 0, 0, "A", "A"), (1, 10, 5, 1, "F", "F")]
    dictionary = spark.createDataFrame(rows, "rec_id long, table_id long, field_id long, array_idx int, name string, sql_name string")
    assert keys.distinct_records(dictionary).count() == 2
