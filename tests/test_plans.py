"""Plan checks: no Python in the relational jobs, no cartesian products, partitioned windows, pruned scans."""

import re

import pytest

from driftkit.plans import dictionary
from driftkit.plans.catalog import jobs
from driftkit.streaming import version_reports

READ_BYTES = {"extract_versions", "same_version_builds", "export_dll_inventory"}
JOBS = {name: fn for name, fn in jobs().items() if name not in READ_BYTES | {"ingest_version_reports"}}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(sf001):
    return sf001.replace("sf0.01", "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_relational_plan(spark, small, name):
    plan = _plan(JOBS[name](spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan
    for partition_keys in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert partition_keys.strip(), "window without partition keys"


def test_streamed_table_plan(spark, small):
    plan = _plan(version_reports.ingest_version_reports(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_dictionary_scan_is_pruned_and_filtered(spark, small):
    plan = _plan(dictionary.orphan_sequences(spark, small))
    scan = next(line for line in plan.splitlines() if "sql_dictionary" in line)
    assert "ReadSchema: struct<table_id:bigint,field_id:bigint>" in scan
    assert "EqualTo(field_id,0)" in scan
