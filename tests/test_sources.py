"""Sources and sinks: renamed table scans, host lists, collected libraries and the inventory export."""

import csv
import os

import pytest

from driftkit.sources.inventory_files import EXPORT_HEADER, read_host_list, scan_binaries, write_inventory_csv
from driftkit.operators.labels import tag_branch
from driftkit.sources.label_files import scan_label_files
from driftkit.sources.tables import scan_table


def test_scan_table_renames_source_columns(spark, scratch_dir):
    src = spark.createDataFrame([(1, 10, 0, 0, "A", "A")], "RECID long, TableId long, FIELDID long, ARRAY int, NAME string, SQLNAME string")
    src.write.parquet(f"{scratch_dir}/dict")
    df = scan_table(spark, f"{scratch_dir}/dict", kind="sql_dictionary", format="parquet", columns=["rec_id", "table_id"])
    assert df.columns == ["rec_id", "table_id"]
    assert df.collect()[0].table_id == 10


def test_host_list_from_list_and_file(spark, scratch_dir):
    assert sorted(r.host for r in read_host_list(spark, ["AOS1", " wks2 ", ""]).collect()) == ["AOS1", "wks2"]
    path = f"{scratch_dir}/hosts.txt"
    with open(path, "w") as f:
        f.write("AOS1\n\n  CTX3 \n")
    assert sorted(r.host for r in read_host_list(spark, path).collect()) == ["AOS1", "CTX3"]


def test_scan_binaries_layout(spark, scratch_dir):
    root = f"{scratch_dir}/collected"
    files = {
        "AOS1/c/Program Files/Erp/60/Server/Prod/bin/a.dll": b"MZ-a",
        "AOS1/c/Program Files/Erp/60/Server/Prod/bin/B.DLL": b"MZ-b",
        "WKS2/c/Program Files (x86)/Erp/60/Client/Bin/c.Dll": b"\x00\x01",
        "WKS2/c/Program Files (x86)/Erp/60/Client/Bin/notes.txt": b"text",
    }
    for rel, data in files.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "wb") as f:
            f.write(data)
    got = {(r.host, r.directory, r.file_name): bytes(r.content) for r in scan_binaries(spark, root).collect()}
    assert got == {
        ("AOS1", "c/Program Files/Erp/60/Server/Prod/bin", "a.dll"): b"MZ-a",
        ("AOS1", "c/Program Files/Erp/60/Server/Prod/bin", "B.DLL"): b"MZ-b",
        ("WKS2", "c/Program Files (x86)/Erp/60/Client/Bin", "c.Dll"): b"\x00\x01",
    }


@pytest.mark.parametrize("form", ["{0}", "{0}/", "file:{0}", "file://{0}", "{1}//files", "{1}/./files", "relative"])
def test_scans_give_the_same_rows_for_every_form_of_root(spark, scratch_dir, form):
    os.makedirs(f"{scratch_dir}/files/main/c")
    with open(f"{scratch_dir}/files/main/c/a.dll", "wb") as f:
        f.write(b"MZ")
    with open(f"{scratch_dir}/files/main/c/axABCen-us.ald", "w") as f:
        f.write("@ABC1 One\n")
    root = os.path.relpath(f"{scratch_dir}/files") if form == "relative" else form.format(f"{scratch_dir}/files", scratch_dir)
    assert [(r.host, r.directory, r.file_name) for r in scan_binaries(spark, root).collect()] == [("main", "c", "a.dll")]
    lines = tag_branch(scan_label_files(spark, root), root)
    assert [(r.branch, r.line) for r in lines.collect()] == [("main", "@ABC1 One")]


def test_inventory_csv_export(spark, scratch_dir):
    rows = [("SERVER1", "6.3.5000.3084", "6.3.5000.3084", "Erp.Retail.TestConnector.dll",
             "c/Program Files/Erp/60/Server/Server1/bin/Connectors", " ", "Erp Platform", "Success"),
            ("SERVER1", None, None, 'odd "name".dll', "c/x", None, None, "Failed To Query")]
    inventory = spark.createDataFrame(
        rows, "computer_name string, file_version string, product_version string, original_name string, "
              "file_path string, file_description string, product_name string, status string")
    path = f"{scratch_dir}/inventory"
    write_inventory_csv(inventory, path)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(f"{path}/{name}", newline="", encoding="utf-8") as f:
                reader = csv.reader(f)
                header = next(reader, None)
                if header:
                    assert tuple(header) == EXPORT_HEADER
                    lines.extend(reader)
    assert sorted(lines) == sorted([[v if v is not None else "" for v in r] for r in rows])
