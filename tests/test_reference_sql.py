"""Each job with reference SQL returns what DuckDB computes from that SQL over the same tables."""

import tempfile

import pytest

from compare import duckdb_rows, same_multiset, spark_rows
from driftkit.plans.reference_sql import reference_sql, reference_sql_names
from jobs import job

NAMES = reference_sql_names()


def test_every_reference_has_a_job():
    for name in NAMES:
        assert job(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    ok, msg = same_multiset(spark_rows(job(name)(spark, sf001)), duckdb_rows(sf001, reference_sql(name)))
    assert ok, msg


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd_rows(spark, odd, name):
    ok, msg = same_multiset(spark_rows(job(name)(spark, odd)), duckdb_rows(odd, reference_sql(name)))
    assert ok, msg


@pytest.fixture(scope="module")
def reordered_odd(spark, odd):
    """The odd tables with rows in another order, each spread over several files."""
    from pyspark.sql import functions as F

    from driftkit.sources.tables import TABLE_NAMES

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLE_NAMES:
        spark.read.parquet(f"{odd}/{name}.parquet").orderBy(F.rand(11)).repartition(5).write.parquet(
            f"{out}/{name}.parquet"
        )
    return out


@pytest.mark.parametrize("name", NAMES)
def test_independent_of_row_order_and_partitions(spark, odd, reordered_odd, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = spark_rows(job(name)(spark, reordered_odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, msg = same_multiset(got, duckdb_rows(odd, reference_sql(name)))
    assert ok, msg
