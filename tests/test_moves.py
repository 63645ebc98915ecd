"""Order of ID changes and closest names, against plain Python; mappings and names are made up."""

import random

import pytest
from pyspark.sql import functions as F

from driftkit.operators import keys
from driftkit.operators.moves import order_moves
from driftkit.plans import dictionary as jobs
from driftkit.plans import reconcile
from driftkit.sources.tables import read_table


def expected(moves, staying):
    """Status, cycle and position of each move, following one link at a time."""
    wanted = list(moves.values())
    blocked = {old for old, new in moves.items() if new in staying or wanted.count(new) > 1}
    while more := {old for old, new in moves.items() if new in blocked} - blocked:
        blocked |= more
    out = {old: (moves[old], "blocked", None, None) for old in blocked}
    for old in moves.keys() - blocked:
        way = [old]
        while (new := moves[way[-1]]) in moves and new != old:
            way.append(new)
        if new == old:
            least = min(way)
            out[old] = (moves[old], "cycle", least, (way.index(least) or len(way)))
        else:
            out[old] = (moves[old], "chain", None, len(way))
    return out


def replay(result, in_use):
    """Make the moves one by one, parking a cycle's table first."""
    in_use = set(in_use)
    parked = {cycle for _, _, cycle, _ in result.values() if cycle is not None}
    in_use -= parked
    for old, (new, status, _, _) in sorted(result.items(), key=lambda r: r[1][3] or 0):
        if status != "blocked":
            assert new not in in_use
            in_use.discard(old)
            in_use.add(new)


@pytest.mark.parametrize("seed", range(4))
def test_random_mappings(spark, seed):
    random.seed(seed)
    ids = list(range(300))
    targets = random.sample(range(330), 300) if seed % 2 else [random.choice([i, random.randrange(900)]) for i in ids]
    moves = {i: t for i, t in zip(ids, targets, strict=True) if i != t}
    moves |= {1000 + i: 1001 + i for i in range(70)} | {2000 + i: 2000 + (i + 1) % 37 for i in range(37)}
    staying = [i for i in ids if i not in moves]
    found = order_moves(
        spark.createDataFrame(list(moves.items()), "old_id long, new_id long"),
        spark.createDataFrame([(i,) for i in staying], "id long"),
    ).collect()
    result = {r.old_id: tuple(r[1:]) for r in found}
    assert len(found) == len(result) and result == expected(moves, set(staying))
    replay(result, [*moves, *staying])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moves_of_the_repair(spark, sf001, folder):
    tables = sf001.replace("sf0.01", folder)
    before = {r.rec_id: r.table_id for r in jobs.drop_duplicate_tables(spark, tables).collect()}
    after = {r.rec_id: r.table_id for r in jobs.remap_table_ids(spark, tables).collect()}
    moves = {before[r]: after[r] for r in before if before[r] != after[r]}
    found = {r.old_id: tuple(r[1:]) for r in jobs.order_table_moves(spark, tables).collect()}
    assert found == expected(moves, set(before.values()) - moves.keys())
    replay(found, before.values())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_closest_missing_field(spark, sf001, folder):
    tables = sf001.replace("sf0.01", folder)
    model = read_table(spark, tables, "model_element")
    d3 = reconcile.reconcile(
        read_table(spark, tables, "sql_dictionary"),
        read_table(spark, tables, "system_sequences"),
        model,
        read_table(spark, tables, "model_element_data"),
    ).before_relocation
    key = lambda name: name.rstrip(" ").upper()
    held = {(r.table_id, key(r.name)) for r in d3.filter("field_id <> 0").collect()}
    fields = {}
    for r in model.filter(F.col("element_type") == keys.FIELD_ELEMENT).collect():
        if (r.parent_id, key(r.name)) not in held:
            fields.setdefault(r.parent_id, []).append((r.name, r.model_id))
    want = set()
    for r in keys.field_id_conflicts(d3, model).collect():
        best = min(((edits(key(r.name), key(n)), n, i) for n, i in fields.get(r.table_id, [])), default=(None, None, None))
        want.add((r.rec_id, r.table_id, r.field_id, r.name, best[1], best[2], best[0]))
    got = [tuple(r) for r in jobs.likely_field_renames(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_closest_name_that_shares_no_characters(spark):
    dictionary = spark.createDataFrame(
        [(1, 5, 1, 1, "ABCDEF", ""), (2, 5, 2, 1, "QRSTUVW", ""), (3, 6, 1, 1, "X", "")],
        "rec_id long, table_id long, field_id long, array_idx int, name string, sql_name string",
    )
    rows = [(42, n, i, 5) for n, i in (("ABXDEYZZ", 1), ("Zz", 2), ("zz", 4), ("abcdxx", 3))] + [(42, "x", 2, 6), (42, "x", 1, 6), (42, "Y", 1, 6)]
    model = spark.createDataFrame([(i, *r, 0) for i, r in enumerate(rows)], "element_handle long, element_type int, name string, model_id long, parent_id long, parent_handle long")
    found = {r.rec_id: tuple(r[4:]) for r in keys.likely_renames(dictionary, model).collect()}
    assert found == {1: ("abcdxx", 3, 2), 2: ("Zz", 2, 7), 3: ("Y", 1, 1)}
