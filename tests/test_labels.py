"""Label extraction from files on disk, comparison across branches, and the export round trip."""

import os

from driftkit.operators import labels as lab
from driftkit.sources.label_files import read_labels_tsv, scan_label_files, write_labels_tsv


def _write(path: str, text: str, bom: bool = False, crlf: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if crlf:
        text = text.replace("\n", "\r\n")
    with open(path, "wb") as f:
        f.write((b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8"))


def test_extract_and_compare_from_files(spark, scratch_dir):
    root = f"{scratch_dir}/vc"
    _write(f"{root}/main/a/b/axABCen-us.ald",
           "; comment\n@ABC1 Customer\n@ABC2 Invoice\n@ABC3 Total\n@ABC12\n@XYZ1 Other\n  @ABC4 Indented\n")
    _write(f"{root}/rel 1+x/axABCen-us.ald", "@ABC1 Customer\n@ABC2 Bill\n", bom=True, crlf=True)
    _write(f"{root}/axABCen-us.ald", "@ABC9 Root\n")
    _write(f"{root}/main/axABCes-mx.ald", "@ABC1 Cliente\n")
    lines = scan_label_files(spark, root)
    rows = lab.branch_labels(lines, root=root).collect()
    got = sorted((r.branch, r.label, r.contents) for r in rows)
    assert got == [
        ("main", "@ABC1", " Customer"),
        ("main", "@ABC2", " Invoice"),
        ("main", "@ABC3", " Total"),
        ("rel 1+x", "@ABC1", " Customer"),
        ("rel 1+x", "@ABC2", " Bill"),
    ]
    status = {r.label: (r.status, r.missing_branches) for r in lab.compare_labels(lab.branch_labels(lines, root=root)).collect()}
    assert status == {
        "@ABC1": ("same", []),
        "@ABC2": ("different", []),
        "@ABC3": ("missing", ["rel 1+x"]),
    }
    numbered = {(r.path.rsplit("/", 2)[-2], r.line_no): r.line for r in lines.collect()}
    assert numbered[("b", 2)] == "@ABC1 Customer"
    assert numbered[("rel 1+x", 1)] == "@ABC1 Customer"


def test_label_rule_on_odd_lines(spark):
    lines = [
        "@ABC1 plain", "@ABC2\ttab", "@ABC3 trailing  ", "@ABC4 cr\r", "@ABC5", "@abc6 lower",
        " @ABC7 indented", "", "   ", "\t; comment", "@ABC8x", "junk", "@ABC99 é ü",
    ]
    df = spark.createDataFrame([("/vc/main/axABCen-us.ald", i + 1, t) for i, t in enumerate(lines)],
                               "path string, line_no long, line string")
    tagged = lab.tag_branch(df)
    got = {r.label: r.contents for r in lab.extract_labels(tagged).collect()}
    assert got == {"@ABC1": " plain", "@ABC2": "\ttab", "@ABC3": " trailing  ", "@ABC4": " cr\r",
                   "@ABC8": "x", "@ABC99": " é ü"}
    bad = {r.line: r.reason for r in lab.malformed_label_lines(tagged).collect()}
    assert bad == {"@ABC5": "bare_id", "@abc6 lower": "other", " @ABC7 indented": "indented", "junk": "other"}


def test_changes_and_coverage(spark):
    rows = [
        ("/vc/main/L/axABCen-us.ald", 1, "@ABC1 One"),
        ("/vc/main/L/axABCen-us.ald", 2, "@ABC2 Two"),
        ("/vc/main/L/axABCes-mx.ald", 1, "@ABC1 Uno"),
        ("/vc/dev/L/axABCen-us.ald", 1, "@ABC1 One"),
        ("/vc/dev/L/axABCen-us.ald", 2, "@ABC3 Three"),
        ("/vc/dev/L/axABCen-us.ald", 3, "@ABC2 Two!"),
        ("/vc/dev/L/axABCde-de.ald", 1, "; empty file of labels"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    changes = {r.label: (r.change, r.base_contents, r.target_contents)
               for r in lab.label_changes(lab.branch_labels(df)).collect()}
    assert changes == {"@ABC2": ("changed", [" Two"], [" Two!"]), "@ABC3": ("added", [], [" Three"])}
    coverage = {(r.branch, r.language): (r.n_labels, r.n_missing) for r in lab.label_coverage(df).collect()}
    assert coverage == {
        ("main", "en-us"): (2, 0), ("main", "es-mx"): (1, 1),
        ("dev", "en-us"): (3, 0), ("dev", "de-de"): (0, 3),
    }


def test_export_round_trip(spark, scratch_dir):
    # Made-up label texts exercising the separator, quotes and line ends.
    rows = [("main", "@ABC1", " a\tb"), ("main", "@ABC2", ' "quoted" '), ("rel 1+x", "@ABC3", " cr\r"),
            ("dev", "@ABC4", "  lead and trail  ")]
    df = spark.createDataFrame(rows, "branch string, label string, contents string")
    target = f"{scratch_dir}/export"
    write_labels_tsv(spark, df, target)
    assert sorted(read_labels_tsv(spark, target).collect()) == sorted(df.collect())
    write_labels_tsv(spark, df.limit(1), target)
    assert read_labels_tsv(spark, target).count() == 1
    header = None
    version = sorted(d for d in os.listdir(target) if d.startswith("v"))[-1]
    for name in os.listdir(f"{target}/{version}/labels"):
        if name.startswith("part-"):
            with open(f"{target}/{version}/labels/{name}", encoding="utf-8") as f:
                header = f.readline().rstrip("\n")
    assert header == "Branch\tLabel\tContents"


def test_missing_branches_across_chunks(spark):
    rows = [(f"b{i:02d}", f"@ABC{j}", " t") for i in range(23) for j in range(5) if (i + j) % 4]
    df = spark.createDataFrame(rows, "branch string, label string, contents string")
    everyone = sorted({b for b, _, _ in rows})
    want = {}
    for j in range(5):
        held = {b for b, lbl, _ in rows if lbl == f"@ABC{j}"}
        want[f"@ABC{j}"] = sorted(set(everyone) - held)
    for per_chunk in (10_000, 4, 1):
        got = {r.label: r.missing_branches for r in lab.compare_labels(df, branches_per_chunk=per_chunk).collect()}
        assert got == want


def test_variants_explain_different_labels(spark):
    rows = [
        ("main", "@ABC1", " Name"), ("dev", "@ABC1", " Name"), ("rel", "@ABC1", " Name "),
        ("main", "@ABC2", " Same"), ("dev", "@ABC2", " Same"),
        ("main", "@ABC3", " One"), ("main", "@ABC3", " Two"), ("main", "@ABC3", " One"),
    ]
    df = spark.createDataFrame(rows, "branch string, label string, contents string")
    got = sorted((r.label, r.n_variants, r.contents, r.n_branches, r.branches) for r in lab.label_variants(df).collect())
    assert got == [
        ("@ABC1", 2, " Name", 2, ["dev", "main"]),
        ("@ABC1", 2, " Name ", 1, ["rel"]),
        ("@ABC3", 2, " One", 1, ["main"]),
        ("@ABC3", 2, " Two", 1, ["main"]),
    ]
    different = {r.label for r in lab.compare_labels(df).collect() if r.status == "different"}
    assert different == {r.label for r in lab.label_variants(df).collect()}


def test_large_file_read_in_splits(spark, scratch_dir):
    root = f"{scratch_dir}/vc"
    lines = [f"@ABC{i} Text {i}" if i % 7 else f"; note {i}" for i in range(1, 400)]
    text = "\r\n".join(lines[:150]) + "\r" + "\n".join(lines[150:]) + "\n"
    _write(f"{root}/main/axABCen-us.ald", text, bom=True)
    _write(f"{root}/dev/axABCen-us.ald", "@ABC1 One\r\n\r\n@ABC2 Two")
    with open(f"{root}/main/axABCen-us.ald", encoding="utf-8-sig") as f:
        expected = {("main", i + 1, t) for i, t in enumerate(f.read().split("\n")[:-1])}
    expected |= {("dev", 1, "@ABC1 One"), ("dev", 2, ""), ("dev", 3, "@ABC2 Two")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        assert spark.read.text(f"{root}/main").select("_metadata.file_block_start").distinct().count() > 5
        scanned = scan_label_files(spark, root)
        got = {(r.path.rsplit("/", 2)[-2], r.line_no, r.line) for r in scanned.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_table_lines_written_as_files_scan_back(spark, odd, scratch_dir):
    import fnmatch

    import pandas as pd

    rows = pd.read_parquet(f"{odd}/label_lines.parquet").drop_duplicates(["path", "line_no"])
    root = f"{scratch_dir}/vc"
    expected = set()
    for path, group in rows.sort_values("line_no").groupby("path"):
        target = f"{root}/{path.lstrip('/')}"
        _write(target, "\n".join(group["line"]) + "\n")
        if fnmatch.fnmatchcase(os.path.basename(path), "axABC*.ald"):
            with open(target, encoding="utf-8", newline=None) as f:
                expected |= {(target, i + 1, t) for i, t in enumerate(f.read().split("\n")[:-1])}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = {(r.path, r.line_no, r.line) for r in scan_label_files(spark, root).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(expected) > 1000
    assert got == expected


def test_duplicate_definitions_are_counted_in_more_tasks_for_more_lines(spark):
    rows = [("main", "a", "@ABC1", " x"), ("main", "a", "@ABC1", " y"), ("main", "a", "@ABC1", " x"), ("main", "b", "@ABC1", " x")]
    labels = spark.createDataFrame(rows, "branch string, path string, label string, contents string")
    found = lab.duplicate_label_definitions(labels, n_lines=30_000_000)
    assert [tuple(r) for r in found.collect()] == [("main", "a", "@ABC1", 3, 2)]
    assert found.rdd.getNumPartitions() == 21
