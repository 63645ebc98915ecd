"""Near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Two texts link when their shingle sets overlap by at least a given percentage of
their union.  Sorted by how many different sets hold a shingle, rarest first,
two linked sets must share a shingle within their first few: their prefixes.

1. Shingles are dealt out by hash and only those held by two or more different
   sets are kept, so texts that share nothing leave here.
2. Sets of the same size and prefix form a group.  Groups that share a prefix
   shingle and have fitting sizes are filtered as one, then expanded to their
   members, whose overlap is counted exactly.
3. Each list of groups sharing a shingle is first compared with one group of the
   list.  Whatever that links is one component.  Lists that still hold many
   components are compared with one more of their members at a time, for as long
   as that links anything; then members still in different components are compared
   pair by pair.  A thousand copies of a text, each edited a little, so cost a few
   thousand comparisons instead of half a million, and no link between components
   is missed.

Hashes have 64 bits.  Sets are told apart by a hash of all their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftkit.llm.components import connected_components
from driftkit.llm.shingles import set_id, shingle_sets
from driftkit.llm.workers import returns_memory

SHINGLES_PER_PART = 1_000_000
SHINGLES_AT_ONCE = 1_000_000
TEXTS_AT_ONCE = 1000
FEW_COMPONENTS = 32
PAIRS_PER_ENTRY = 16
PROFILE = ("set_id", "n", "group", "prefix", "shingles")


def _runs(keys: np.ndarray):
    """Where each run of equal keys starts, and a function that packs another array run by run."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    ends = np.append(starts, len(keys))[1:]
    return starts, lambda x: pa.array([x[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())


@returns_memory
def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, number of shingles and set of each text."""
    for batch in batches:
        sets = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch["text"].to_pylist())]
        sizes, ids = zip(*sets, strict=True) if sets else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], ["doc_id", "n_shingles", "set_id"]
        )


def _dealt(parts: int):
    """Shingles of the texts with the set that each belongs to, packed by hash into ``parts`` parts."""

    def packed(shingles: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
        hashes = np.concatenate(shingles)
        owners = np.repeat(np.array(ids, np.int64), [len(s) for s in shingles])
        part = (hashes % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        hashes, owners, part = hashes[order], owners[order], part[order]
        starts, cut = _runs(part)
        return pa.RecordBatch.from_arrays([pa.array(part[starts]), cut(hashes), cut(owners)], ["part", "shingles", "sets"])

    @returns_memory
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                for shingles in shingle_sets(batch["text"].slice(start, TEXTS_AT_ONCE).to_pylist()):
                    if len(shingles) and (key := set_id(shingles)) not in found:
                        found[key] = shingles
                        size += len(shingles)
                if size > SHINGLES_AT_ONCE:
                    yield packed(list(found.values()), list(found))
                    found, size = {}, 0
        if found:
            yield packed(list(found.values()), list(found))

    return deal


def _shared(parts: int):
    """Of one part, the shingles that several sets hold, with a rank that rises with the number of holders.

    They are dealt out again, now by set.
    """

    def share(table: pa.Table) -> pa.Table:
        shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.int64)
        sets = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
        order = np.lexsort((sets, shingles))
        shingles, sets = shingles[order], sets[order]
        first = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])))
        shingles, sets = shingles[first], sets[first]
        starts = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
        holders = np.diff(np.append(starts, len(shingles)))
        rank = np.repeat(np.minimum(8 * np.log2(holders), 255).astype(np.uint8), holders)
        several = np.repeat(holders > 1, holders)
        shingles, sets, rank = shingles[several], sets[several], rank[several]
        bucket = sets % parts
        order = np.lexsort((sets, bucket))
        starts, cut = _runs(bucket[order])
        columns = {"bucket": pa.array(bucket[order][starts]), "sets": cut(sets[order])}
        return pa.table(columns | {"shingles": cut(shingles[order]), "ranks": cut(rank[order])})

    return share


def _profiled(percent: int):
    """Shared shingles of each set and its prefix; sets whose prefix nobody shares are left out."""

    def profile(shared: pa.Table, sizes: pa.Table) -> pa.Table:
        read = lambda column, kind: np.frombuffer(b"".join(shared[column].to_pylist()), kind)
        sets, shingles, ranks = read("sets", np.int64), read("shingles", np.int64), read("ranks", np.uint8)
        order = np.lexsort((shingles, ranks, sets))
        sets, shingles = sets[order], shingles[order]
        known = dict(zip(sizes["set_id"].to_pylist(), sizes["n"].to_pylist(), strict=True))
        starts, _ = _runs(sets)
        rows = []
        for start, end in zip(starts, np.append(starts, len(sets))[1:], strict=True):
            key = int(sets[start])
            size, held = known[key], shingles[start:end]
            length = size - (percent * size + 99) // 100 + 1 - (size - len(held))
            if length > 0:
                group = set_id(np.append(held[:length], size).view(np.uint64))
                rows.append((key, size, group, held[:length], held))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2
        return pa.table(dict(zip(PROFILE, (pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), strict=True)))

    return profile


def _linked(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that overlap enough."""
    side = lambda x: profiles.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"s_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", F.size(F.array_intersect("s_a", "s_b")))
    return both.filter(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components (set_id, component) after further links (a, b); only the components these join are looked at again."""
    of = lambda x: components.select(F.col("set_id").alias(x), F.col("component").alias(f"of_{x}"))
    joined = connected_components(links.join(of("a"), "a").join(of("b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("moved"))
    return components.join(moved, "component", "left").select("set_id", F.coalesce("moved", "component").alias("component"))


def _components(profiles: DataFrame, percent: int) -> DataFrame:
    """(set_id, component) of every profile; no two sets that overlap enough are in different components."""
    fits = lambda x, y: (100 * F.least(x, y) >= percent * F.greatest(x, y))
    # an edited copy has shingles of its own, its original hasn't: the set with the largest shared part makes the best centre
    groups = profiles.groupBy("group").agg(
        F.max(F.struct(F.size("shingles") / F.col("n"), "set_id")).alias("top"), F.first("n").alias("n"), F.first("prefix").alias("prefix")
    )
    groups = groups.select("group", "top", F.col("top.set_id").alias("head"), "n", "prefix")
    lists = groups.select("group", "top", "head", "n", F.explode("prefix").alias("shingle"))
    centres = lists.groupBy("shingle").agg(F.max(F.struct("top", "head", "n")).alias("centre"))
    group_pairs = (
        lists.join(centres, "shingle").filter(fits(F.col("n"), F.col("centre.n"))).select("group", F.col("centre.head").alias("b"))
    ).distinct()
    own = groups.select("group", F.col("head").alias("b"))
    members = profiles.select("group", F.col("set_id").alias("a"))
    compared = members.join(group_pairs.union(own).distinct(), "group").filter("a <> b").select("a", "b").checkpoint()
    links = _linked(compared, profiles, percent).checkpoint()

    # a set's first shingle in common with another must leave enough shingles after it on both sides
    enough = lambda rest, other, n, m: (100 + percent) * F.least(rest, other) >= percent * (F.col(n) + F.col(m))
    entries = profiles.select("set_id", "n", F.size("shingles").alias("held"), F.posexplode("prefix").alias("at", "shingle"))

    found = connected_components(links).withColumnRenamed("node", "set_id")
    components = profiles.select("set_id").join(found, "set_id", "left").select("set_id", F.coalesce("component", "set_id").alias("component"))
    before = None
    while True:
        components = components.checkpoint()
        rest = (F.col("held") - F.col("at")).alias("rest")
        placed = entries.join(components, "set_id").select("shingle", "component", "set_id", "n", rest)
        heads = placed.groupBy("shingle", "component").agg(F.count("*").alias("sets"), F.max(F.struct("rest", "set_id", "n")).alias("head"))
        order = F.xxhash64("component", F.lit(before or 0))
        lists = heads.groupBy("shingle").agg(
            F.count("*").alias("n_components"), F.sum("sets").alias("sets"), F.min_by(F.struct("component", "head"), order).alias("c")
        ).checkpoint()
        n = F.col("n_components").cast("double")
        pairs, size = lists.agg(F.sum(n * (n - 1) / 2), F.sum("sets")).first()
        if not pairs or pairs <= PAIRS_PER_ENTRY * size or (before and pairs > 0.75 * before):
            break
        before = pairs
        centres = lists.filter(F.col("n_components") > FEW_COMPONENTS).select(
            "shingle", F.col("c.component").alias("component_2"), *(F.col(f"c.head.{c}").alias(f"{c}_2") for c in ("rest", "set_id", "n"))
        )
        near = (F.col("component") != F.col("component_2")) & fits(F.col("n"), F.col("n_2")) & enough("rest", "rest_2", "n", "n_2")
        compared = placed.join(centres, "shingle").filter(near).select(F.col("set_id").alias("a"), F.col("set_id_2").alias("b"))
        components = _merged(components, _linked(compared.distinct(), profiles, percent))

    several = lists.filter("n_components > 1").select("shingle")
    placed = placed.join(several, "shingle", "left_semi").checkpoint()
    present = placed.groupBy("shingle", "component").agg(F.max("rest").alias("rest"), F.min("n").alias("n"), F.max("n").alias("most"))
    other = present.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("component", "rest", "n", "most")))
    sizes_meet = (100 * F.col("most") >= percent * F.col("n_2")) & (100 * F.col("most_2") >= percent * F.col("n"))
    meet = present.join(other, "shingle").filter(
        (F.col("component") < F.col("component_2")) & sizes_meet & enough("rest", "rest_2", "n", "n_2")
    ).select("shingle", "component", "component_2", "rest_2", "n_2", "most_2")
    second = placed.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("component", "set_id", "n", "rest")))
    remaining = (
        meet.join(placed, ["shingle", "component"])
        .filter((100 * F.col("most_2") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("n_2")))
        .filter(enough("rest", "rest_2", "n", "n_2"))
        .drop("rest_2", "n_2", "most_2")
        .join(second, ["shingle", "component_2"])
        .filter(fits(F.col("n"), F.col("n_2")) & enough("rest", "rest_2", "n", "n_2"))
        .select(F.col("set_id").alias("a"), F.col("set_id_2").alias("b"))
        .distinct()
    )
    return _merged(components, _linked(remaining, profiles, percent))


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included.  Texts without words, empty or null, have no shingles and no
    links.  Repeated doc_ids are separate rows; a null doc_id counts only if
    its component has no other.
    """
    texts = documents.select("doc_id", "text")
    rows = texts.mapInArrow(_described, "doc_id long, n_shingles long, set_id long").checkpoint()
    sets = rows.dropna(subset=["set_id"]).groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("least_id"))
    total = sets.agg(F.sum("n")).first()[0] or 0
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(tasks, total // SHINGLES_PER_PART + 1)

    shared = (
        texts.select("text")
        .mapInArrow(_dealt(parts), "part int, shingles binary, sets binary")
        .groupBy("part")
        .applyInArrow(_shared(parts), "bucket long, sets binary, shingles binary, ranks binary")
    )
    sizes = sets.select(F.pmod("set_id", F.lit(parts)).alias("bucket"), "set_id", "n")
    profiles = (
        shared.groupBy("bucket")
        .cogroup(sizes.groupBy("bucket"))
        .applyInArrow(_profiled(percent), "set_id long, n long, group long, prefix array<long>, shingles array<long>")
        .checkpoint()
    )
    placed = sets.join(_components(profiles, percent), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = placed.join(least, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
