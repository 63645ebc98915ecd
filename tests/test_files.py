"""Jobs that start from files on disk; labels and library bytes are made up for the tests."""

import os

from driftkit.plans.inventory import compare_collected_libraries
from driftkit.plans.labels import fill_missing_translations
from driftkit.sources.inventory_files import scan_binaries, scan_skipped_binaries
from driftkit.sources.tables import SCHEMAS

BIN = "c/Program Files (x86)/Erp/60/Client/Bin"


def save(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)


def test_missing_translations(spark, scratch_dir):
    files = {
        "main/axABCen-us.ald": "\ufeff@ABC1 Save\r\n@ABC2 Save\r\n@ABC3 Save\r\n@ABC4 Open\r\n@ABC5 Save \r\n",
        "main/axABCde-de.ald": "@ABC1 Speichern\n@ABC2 Sichern\n; @ABC3 Sichern\n",
        "rel 6+1/sub/axABCen-us.ald": "@ABC1 Save\n@ABC9 Save\n",
        "rel 6+1/sub/axABCde-de.ald": "@ABC1 Sichern",
        "rel 6+1/sub/axABCes-mx.ald": "; empty\n",
        "dev/axABCen-us.ald": "@ABC1 Save\n",
    }
    for path, text in files.items():
        save(f"{scratch_dir}/vc/{path}", text.encode())
    got = {tuple(r) for r in fill_missing_translations(spark, f"{scratch_dir}/vc").collect()}
    assert got == {
        ("main", "de-de", "@ABC3", " Save", " Sichern", 2),
        ("main", "de-de", "@ABC4", " Open", None, 0),
        ("main", "de-de", "@ABC5", " Save ", None, 0),
        ("rel 6+1", "de-de", "@ABC9", " Save", " Sichern", 2),
        ("rel 6+1", "es-mx", "@ABC1", " Save", None, 0),
        ("rel 6+1", "es-mx", "@ABC9", " Save", None, 0),
    }


def test_empty_and_hidden_libraries_count(spark, scratch_dir):
    root = f"{scratch_dir}/collected"
    files = {"h1/a.dll": b"", "h1/_b.DLL": b"text", "H2/A.dll": b"text", "h2/a.txt": b"", "h3/a.dll": b""}
    for path, content in files.items():
        host, name = path.split("/")
        save(f"{root}/{host}/{BIN}/{name}", content)
    both = scan_binaries(spark, root).unionByName(scan_skipped_binaries(spark, root)).collect()
    assert {(r.host, r.directory, r.file_name, bytes(r.content)) for r in both} == {
        ("h1", BIN, "a.dll", b""), ("h1", BIN, "_b.DLL", b"text"), ("H2", BIN, "A.dll", b"text"), ("h3", BIN, "a.dll", b"")
    }
    assert len(both) == 4
    tables = f"{scratch_dir}/tables"
    hosts = [("h1", True), ("h2", True), ("h3", False)]
    spark.createDataFrame(hosts, SCHEMAS["hosts"]).write.parquet(f"{tables}/hosts.parquet")
    spark.createDataFrame([], SCHEMAS["server_instances"]).write.parquet(f"{tables}/server_instances.parquet")
    found = compare_collected_libraries(spark, tables, root).collect()
    assert {tuple(r) for r in map(lambda r: (r[0], r[1], r[2], tuple(r[3]), r[4]), found)} == {
        ("_b.dll", "", 1, ("H1",), 1), ("a.dll", "", 2, ("H1", "H2"), 1)
    }


def test_the_driver_lists_no_collected_files(spark, scratch_dir):
    for host in ("h1", "h2"):
        save(f"{scratch_dir}/{host}/{BIN}/a.dll", b"text")
    found = scan_binaries(spark, scratch_dir)
    assert found.inputFiles() == [] and found.count() == 2


def test_label_files_are_read_once(spark, scratch_dir):
    save(f"{scratch_dir}/vc/main/axABCen-us.ald", "\ufeff@ABC1 Save\n".encode())
    save(f"{scratch_dir}/vc/main/axABCde-de.ald", b"; empty\n")
    found = fill_missing_translations(spark, f"{scratch_dir}/vc")
    assert found.inputFiles() == []  # all from the checkpoint
    assert [tuple(r) for r in found.collect()] == [("main", "de-de", "@ABC1", " Save", None, 0)]
