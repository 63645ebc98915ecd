"""Jobs that read the collected libraries' bytes, against plain Python over the same rows."""

import csv
import glob
import hashlib
from collections import Counter, defaultdict

import pytest

from driftkit.plans import inventory
from driftkit.sources.inventory_files import EXPORT_HEADER
from driftkit.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, sf001):
    return sf001.replace("sf0.01", request.param)


def test_same_version_builds(spark, tables):
    contents = {(r.host, r.directory, r.file_name): bytes(r.content) for r in read_table(spark, tables, "file_binaries").collect()}
    groups = defaultdict(list)
    for r in inventory.extract_versions(spark, tables).collect():
        if r.file_version is not None:
            key = (r.host, r.directory, r.file_name)
            groups[r.file_name.lower(), r.file_version].append((key, hashlib.sha256(contents[key]).hexdigest()))
    want = set()
    for (_, version), files in groups.items():
        held = Counter(digest for _, digest in files)
        if len(held) > 1:
            want |= {(*key, version, digest, held[digest], len(held)) for key, digest in files}
    got = [tuple(r) for r in inventory.same_version_builds(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def _wanted_inventory(spark, tables, hosts):
    versions = {
        (r.host.lower(), r.directory.lower(), r.file_name.lower()): r for r in inventory.extract_versions(spark, tables).collect()
    }
    want = set()
    for f in inventory.select_files(spark, tables).collect():
        if hosts is not None and f.host.upper() not in hosts:
            continue
        v = versions.get((f.host.lower(), f.directory.lower(), f.file_name.lower()))
        status = "Path Not Accessible" if v is None else "Failed To Query" if v.failed else "Success"
        read = [v.file_version, v.product_version, v.file_description, v.product_name] if v else [None] * 4
        want.add((f.host.upper(), read[0], read[1], f.file_name, f.directory, read[2], read[3], status))
    return want


def test_export_of_all_hosts(spark, tables):
    got = [tuple(r) for r in inventory.export_dll_inventory(spark, tables).collect()]
    want = _wanted_inventory(spark, tables, None)
    assert len(got) == len(want) and set(got) == want


def test_export_of_requested_hosts(spark, tables, scratch_dir):
    up = inventory.reachable_hosts(spark, tables).first().host
    down = inventory.unreachable_hosts(spark, tables).first()
    missing = {"NO-SUCH-HOST"} | ({down.host} if down else set())
    with open(f"{scratch_dir}/hosts.txt", "w") as f:
        f.write("\n".join([up.lower(), up, "", *sorted(missing)]))
    out = f"{scratch_dir}/out"
    got = [tuple(r) for r in inventory.export_dll_inventory(spark, tables, f"{scratch_dir}/hosts.txt", out).collect()]
    want = _wanted_inventory(spark, tables, {up})
    assert len(got) == len(want) and set(got) == want
    assert {r.value for r in spark.read.text(f"{out}/unreachable_hosts").collect()} == missing

    exported = []
    for part in glob.glob(f"{out}/inventory/*.csv"):
        with open(part, newline="", encoding="utf-8") as f:
            header, *rows = csv.reader(f)
        assert tuple(header) == EXPORT_HEADER
        exported += rows
    assert Counter(map(tuple, exported)) == Counter(tuple(v or "" for v in r) for r in got)
