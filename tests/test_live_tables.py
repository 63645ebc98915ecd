"""Repairing tables under their own names; the rows are made up for the tests."""

import os
import uuid

import pytest

from driftkit.plans import dictionary as jobs
from driftkit.plans.reconcile import repair_live_tables
from driftkit.sources import live_tables, store
from driftkit.sources.tables import read_table

TABLES = ("sql_dictionary", "system_sequences")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def database(spark, odd, scratch_dir):
    name = f"erp_{uuid.uuid4().hex}"
    live_tables.create_live_tables(spark, name, {t: read_table(spark, odd, t) for t in TABLES}, f"{scratch_dir}/live")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def model(spark, odd):
    return read_table(spark, odd, "model_element"), read_table(spark, odd, "model_element_data")


def test_names_show_the_repaired_rows(spark, odd, database, scratch_dir):
    before = {t: rows(spark.table(f"{database}.{t}")) for t in TABLES}
    assert before == {t: rows(read_table(spark, odd, t)) for t in TABLES}
    report = repair_live_tables(spark, database, *model(spark, odd), scratch_dir).collect()

    assert rows(spark.table(f"{database}.sql_dictionary")) == rows(jobs.reconcile_dictionary_ids(spark, odd))
    assert rows(spark.table(f"{database}.system_sequences")) == rows(jobs.remap_sequences(spark, odd))
    assert {t: rows(spark.read.parquet(store.current_path(spark, scratch_dir, t))) for t in TABLES} == before

    after = {r.rec_id: (r.table_id, r.field_id) for r in spark.table(f"{database}.sql_dictionary").collect()}
    want = {}
    for rec_id, table_id, field_id in {r[:3] for r in before["sql_dictionary"]}:
        now = after.get(rec_id)
        kind = 1 if now is None else 3 if now == (table_id, field_id) else 2
        counts = want.setdefault(table_id, [0, 0, 0, 0])
        counts[0] += 1
        counts[kind] += 1
    assert {r.table_id: list(r[1:]) for r in report} == want


@pytest.mark.parametrize("stops_before", ["system_sequences", "switch"])
def test_a_stop_between_the_writes_changes_neither(spark, odd, database, scratch_dir, monkeypatch, stops_before):
    before = {t: rows(spark.table(f"{database}.{t}")) for t in TABLES}
    write = live_tables._write_version

    def stop(*_):
        raise InterruptedError

    def first_only(database, tables, version):
        write(database, {"sql_dictionary": tables["sql_dictionary"]}, version)
        stop()

    if stops_before == "switch":
        monkeypatch.setattr(live_tables, "_switch", stop)
    else:
        monkeypatch.setattr(live_tables, "_write_version", first_only)
    with pytest.raises(InterruptedError):
        repair_live_tables(spark, database, *model(spark, odd), scratch_dir)
    assert {t: rows(spark.table(f"{database}.{t}")) for t in TABLES} == before

    monkeypatch.undo()
    repair_live_tables(spark, database, *model(spark, odd), scratch_dir)
    assert rows(spark.table(f"{database}.system_sequences")) == rows(jobs.remap_sequences(spark, odd))


@pytest.mark.parametrize(("collation", "table_id"), [(None, 7), ("UNICODE_CI_RTRIM", 100)])
def test_names_compare_by_collation(spark, scratch_dir, collation, table_id):
    name = f"erp_{uuid.uuid4().hex}"
    wide, accent = "GRÖSSE", "GROSSE"
    decomposed = "gro\u0308sse  "  # equal to the first by Unicode's rules, not by code points
    dictionary = [(1, 7, 0, 0, decomposed, "A"), (2, 7, 1, 1, "F", "F"), (3, 9, 0, 0, accent, "B")]
    live_tables.create_live_tables(spark, name, {
        "sql_dictionary": spark.createDataFrame(dictionary, "rec_id long, table_id long, field_id long, array_idx int, name string, sql_name string"),
        "system_sequences": spark.createDataFrame([(7, 256)], "tab_id long, next_val long"),
    }, f"{scratch_dir}/live")
    elements = spark.createDataFrame(
        [(1, 44, wide, 100, 0, 0)],
        "element_handle long, element_type int, name string, model_id long, parent_handle long, parent_id long",
    )
    repair_live_tables(spark, name, elements, spark.createDataFrame([(1, 1)], "element_handle long, legacy_id long"), scratch_dir, collation=collation)
    found = spark.table(f"{name}.sql_dictionary")
    assert {r.rec_id: r.table_id for r in found.collect()} == {1: table_id, 2: table_id, 3: 9}
    assert found.schema["name"].dataType.simpleString() == "string"
    assert spark.table(f"{name}.system_sequences").first().tab_id == table_id
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_dry_run_writes_no_file(spark, odd):
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(store.work_dir(spark).removeprefix("file:")) for f in names}
    before = files()
    assert jobs.preview_reconciliation(spark, odd).count() > 0
    assert files() == before
