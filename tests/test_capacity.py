"""Cache budget and audit cases worked by hand."""

import pytest

from driftkit.operators import capacity as cap

CONFIG = "server_id string, name string, value string"
CATALOG = "table_name string, table_type string, table_group string, cache_level string, record_size long, record_count long"


@pytest.mark.parametrize(
    "rows, kb",
    [
        ([("", "ENTIRETABLECACHELIMIT", "128")], 128),
        ([("", "ENTIRETABLECACHELIMIT", "0")], 96),
        ([("", "ENTIRETABLECACHELIMIT", "")], 96),
        ([("", "ENTIRETABLECACHELIMIT", "abc")], 96),
        ([("", "ENTIRETABLECACHELIMIT", "96x")], 96),
        ([("", "EntireTableCacheLimit ", " 200 ")], 200),
        ([("", "ENTIRETABLECACHELIMIT", "-5")], -5),
        ([("s1", "ENTIRETABLECACHELIMIT", "512")], 96),
        ([("", "ENTIRETABLECACHELIMIT", "300"), ("", "ENTIRETABLECACHELIMIT", "200")], 200),
        ([], 96),
    ],
)
def test_budget(spark, rows, kb):
    out = cap.cache_budget(spark.createDataFrame(rows, CONFIG)).collect()
    assert [(r.budget_kb, r.budget_bytes) for r in out] == [(kb, kb * 1024)]


def test_audit_cases(spark):
    catalog = spark.createDataFrame(
        [
            ("exact", "Regular", "Other", "EntireTable", 1000, 98),
            ("over", "Regular", "Other", "EntireTable", 1000, 99),
            ("param", "Regular", "Parameter", "Other", 1000, 1),
            ("big_group", "Regular", "Group", "Other", 1000, 500),
            ("empty_group", "Regular", "Group", "Other", 1000, 0),
            ("wrong_group", "Regular", "Other", "Other", 1000, 5),
            ("not_regular", "TempDB", "Group", "EntireTable", 1000, 500),
            ("AIFSQLCTVERSION", "Regular", "Other", "EntireTable", 1000, 99),
            ("zero_size", "Regular", "Other", "EntireTable", 0, 99),
            ("null_count", "Regular", "Group", "EntireTable", 1000, None),
        ],
        CATALOG,
    )
    config = spark.createDataFrame([], CONFIG)
    capacity = cap.cache_capacity(cap.eligible_tables(catalog), cap.cache_budget(config))
    report = {r.table_name: r for r in cap.cache_audit(catalog, config).collect()}
    assert set(report) == {"over", "param", "big_group"}
    assert report["over"].severity == "warning" and report["over"].max_records == 98
    assert report["param"].severity == "info" and report["param"].fits is True
    assert report["big_group"].fits is False
    assert "96 KB" in report["over"].message and "over" in report["over"].message
    fitting = {r.table_name for r in cap.cache_candidates(capacity, require_fit=True).collect()}
    assert fitting == {"param"}
    sizes = {r.table_name: r.max_records for r in capacity.collect()}
    assert sizes["zero_size"] is None


def test_profile_widths(spark):
    df = spark.createDataFrame(
        [(1, "é", True, None), (2, None, None, 3)], "a long, b string, c boolean, d int"
    )
    out = cap.profile_tables({"t": df, "empty": df.limit(0)}).collect()
    got = {r.table_name: (r.record_count, r.record_size) for r in out}
    assert got == {"t": (2, 12), "empty": (0, None)}  # widest: 8 + 0 + 0 + 4
