"""Inventory cases worked by hand: search folders, file selection, statuses, drift and outliers."""

from driftkit.operators import inventory as inv

LISTING = "host string, directory string, file_name string"
VERSIONS = ("host string, directory string, file_name string, file_version string, product_version string, "
            "file_description string, product_name string, failed boolean")
CLIENT = "c/Program Files (x86)/Erp/60/Client"
SERVER = "Program Files/Erp/60/Server"


def test_inventory_cases(spark):
    hosts = spark.createDataFrame(
        [("h1", True), ("H1", False), ("h2", True), ("h3", False), ("h3", False)], "host string, reachable boolean"
    )
    instances = spark.createDataFrame(
        [("h1", "c", "One"), ("h1", "c", "common"), ("h1", "D", "Two"), ("h1", "e", "Three"), ("h3", "c", "X")],
        "host string, drive string, instance string",
    )
    reachable = inv.reachable_hosts(hosts)
    assert sorted(r.host for r in reachable.collect()) == ["H1", "H2"]
    assert [r.host for r in inv.unreachable_hosts(hosts).collect()] == ["H3"]
    locations = inv.search_locations(reachable, instances)
    per_host = {}
    for r in locations.collect():
        per_host.setdefault(r.host, set()).add(r.directory)
    assert len(per_host["H1"]) == 9 and len(per_host["H2"]) == 3
    assert f"d/{SERVER}/Two/bin/Application/Share/Include" in per_host["H1"]

    listing = spark.createDataFrame(
        [
            ("h1", f"{CLIENT}/Bin", "a.dll"),
            ("h2", f"{CLIENT}/bin", "A.DLL"),
            ("h1", f"d/{SERVER}/Two/bin", "b.dll"),
            ("h1", f"c/{SERVER}/One/bin", "c.dll"),
            ("h1", f"{CLIENT}/Bin", "d.dll"),
            ("h1", f"c/{SERVER}/common/bin", "e.dll"),
            ("h1", f"{CLIENT}/Bin/sub", "f.dll"),
            ("h1", f"{CLIENT}/Bin", "g.txt"),
            ("h1", f"{CLIENT}/Bin", "g.dll.bak"),
            ("h3", f"{CLIENT}/Bin", "a.dll"),
        ],
        LISTING,
    )
    selected = inv.select_files(listing, locations)
    assert sorted(r.file_name for r in selected.collect()) == ["A.DLL", "a.dll", "b.dll", "c.dll", "d.dll"]

    versions = spark.createDataFrame(
        [
            ("h1", f"{CLIENT}/Bin", "a.dll", "1.0", "1.0", "Lib A", "Erp", False),
            ("h2", f"{CLIENT}/bin", "A.DLL", "1.1", "1.1", " ", "Erp", False),
            ("h1", f"d/{SERVER}/Two/bin", "b.dll", None, None, None, None, True),
            ("h1", f"{CLIENT}/Bin", "d.dll", None, None, None, None, False),
        ],
        VERSIONS,
    )
    inventory = inv.version_inventory(selected, versions)
    status = {(r.computer_name, r.original_name): r.status for r in inventory.collect()}
    assert status == {
        ("H1", "a.dll"): "Success",
        ("H2", "A.DLL"): "Success",
        ("H1", "b.dll"): "Failed To Query",
        ("H1", "c.dll"): "Path Not Accessible",
        ("H1", "d.dll"): "Success",
    }
    assert list(inventory.columns) == list(inv.INVENTORY_COLUMNS)
    drift = {r.file_name: (r.n_hosts, r.n_versions, r.versions, r.is_drift) for r in inv.version_drift(inventory).collect()}
    assert drift == {"a.dll": (2, 2, ["1.0", "1.1"], True), "d.dll": (1, 1, [""], False)}
    summary = {r.computer_name: (r.n_files, r.n_success, r.n_failed, r.n_not_accessible)
               for r in inv.status_summary(inventory).collect()}
    assert summary == {"H1": (4, 2, 1, 1), "H2": (1, 1, 0, 0)}


def test_outliers_keep_ties_as_majority(spark):
    rows = [("H%d" % i, "dir", "x.dll", v, None, None, None, "Success") for i, v in
            enumerate(["1", "1", "2", "2", "3", None])]
    inventory = spark.createDataFrame(
        rows,
        "computer_name string, file_path string, original_name string, file_version string, "
        "product_version string, file_description string, product_name string, status string",
    )
    out = sorted(((r.file_version or ""), r.majority_versions) for r in inv.version_outliers(inventory).collect())
    assert out == [("", ["1", "2"]), ("3", ["1", "2"])]


def test_latest_report_and_history(spark):
    ts = "timestamp"
    reports = spark.createDataFrame(
        [
            ("h", "d", "f.dll", "1", "1", "x", "p", False, "2026-01-01 00:00:00"),
            ("h", "d", "f.dll", "2", "2", "x", "p", False, "2026-03-01 00:00:00"),
            ("h", "d", "f.dll", "2", "2", "x", "p", False, "2026-03-01 00:00:00"),
            ("h", "d", "f.dll", None, None, None, None, True, "2026-04-01 00:00:00"),
            ("h", "d", "f.dll", "1", "1", "x", "p", False, "2026-02-01 00:00:00"),
            ("h", "d", "f.dll", "3", "3", "x", "p", False, "2026-05-01 00:00:00"),
        ],
        "host string, directory string, file_name string, file_version string, product_version string, "
        "file_description string, product_name string, failed boolean, reported_at string",
    ).withColumn("reported_at", __import__("pyspark.sql.functions", fromlist=["col"]).col("reported_at").cast(ts))
    latest = inv.latest_reports(reports).collect()
    assert [(r.file_version, r.failed) for r in latest] == [("3", False)]
    changes = [(r.previous_version, r.file_version) for r in
               inv.version_history(reports).orderBy("reported_at").collect()]
    assert changes == [("1", "2"), ("2", "3")]
