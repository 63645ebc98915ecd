"""Backups and publication: versions replace each other only when complete, and never silently."""

import pytest

from driftkit.plans.reconcile import publish_tables, snapshot_tables
from driftkit.sources import store

DICT = "rec_id long, table_id long, field_id long, array_idx int, name string, sql_name string"


def test_snapshot_force_and_refuse(spark, scratch_dir):
    first = spark.createDataFrame([(1, 10, 0, 0, "A", "A"), (1, 10, 0, 0, "A", "A")], DICT)
    second = spark.createDataFrame([(2, 20, 0, 0, "B", "B")], DICT)
    seq = spark.createDataFrame([(10, 256)], "tab_id long, next_val long")
    target = f"{scratch_dir}/backup"
    snapshot_tables(first, seq, target, force=True)
    back = spark.read.parquet(store.current_path(spark, target, "sql_dictionary"))
    assert sorted(back.collect()) == sorted(first.collect())  # repeats kept
    assert back.schema == first.schema
    with pytest.raises(FileExistsError):
        snapshot_tables(second, seq, target, force=False)
    assert spark.read.parquet(store.current_path(spark, target, "sql_dictionary")).count() == 2
    snapshot_tables(second, seq, target, force=True)
    assert [r.rec_id for r in spark.read.parquet(store.current_path(spark, target, "sql_dictionary")).collect()] == [2]


def test_publish_is_all_or_nothing(spark, scratch_dir):
    good = spark.createDataFrame([(1, 10, 0, 0, "A", "A")], DICT)
    target = f"{scratch_dir}/published"
    publish_tables({"sql_dictionary": good, "system_sequences": good.select("table_id")}, target)
    before = store.current_version(spark, target)

    def fail(_):
        raise RuntimeError("lost")

    broken = good.select("rec_id").rdd.map(fail).toDF("rec_id long")
    with pytest.raises(Exception):
        publish_tables({"sql_dictionary": good, "system_sequences": broken}, target)
    assert store.current_version(spark, target) == before


def test_work_dir_comes_from_session(spark):
    assert store.work_dir(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir")
