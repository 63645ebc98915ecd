"""Periods of differing versions and running totals, against plain Python on made-up reports."""

import random
from datetime import datetime, timedelta

from driftkit.operators.drift_periods import drift_periods
from driftkit.operators.ordering import running_totals

START = datetime(2026, 1, 1)
SCHEMA = "host string, directory string, file_name string, file_version string, failed boolean, reported_at timestamp"


def expected(reports):
    """Replays all reports moment by moment."""
    by_moment = {}
    for host, directory, name, version, failed, at in reports:
        if not failed and name.lower().endswith(".dll"):
            by_moment.setdefault((name.lower(), at), []).append(((host.lower(), directory.lower()), version or ""))
    held, open_periods, found = {}, {}, []
    for (name, at), arrived in sorted(by_moment.items()):
        files = held.setdefault(name, {})
        files.update(dict(sorted(arrived)))  # of several reports of a file, the greatest version comes last
        versions = set(files.values())
        if len(versions) > 1:
            open_periods.setdefault(name, (at, set()))[1].update(versions)
        elif name in open_periods:
            started, seen = open_periods.pop(name)
            found.append((name, started, at, sorted(seen)))
    return sorted(found + [(name, started, None, sorted(seen)) for name, (started, seen) in open_periods.items()], key=str)


def test_random_histories(spark):
    random.seed(5)
    reports = [
        (
            random.choice(["h1", "H1", "h2", "h3"]), random.choice(["bin", "Bin"]), random.choice(["a.dll", "A.DLL", "b.dll", "c.txt"]),
            random.choice(["1", "2", "2", "2", None]), random.random() < 0.1, START + timedelta(hours=random.randrange(400)),
        )
        for _ in range(600)
    ]
    found = drift_periods(spark.createDataFrame(reports + reports[:50], SCHEMA)).collect()
    want = expected(reports)
    assert len(want) > 20
    assert sorted((tuple(r) for r in found), key=str) == want


def test_no_reports(spark):
    assert drift_periods(spark.createDataFrame([], SCHEMA)).collect() == []


def test_running_totals_over_split_groups(spark):
    rows = [("hot", i if i < 150 else i * 1000, i % 7 - 3, 1) for i in range(200)] + [("cold", 5, 2, 1)]
    df = spark.createDataFrame(rows, "g string, at long, x long, y long")
    got = {(r.g, r.at): (r.x_total, r.y_total) for r in running_totals(df, ["g"], "at", ["x", "y"], rows_per_range=9).collect()}
    total, want = 0, {("cold", 5): (2, 1)}
    for n, (g, at, x, _) in enumerate(rows[:200], 1):
        total += x
        want[g, at] = (total, n)
    assert got == want
