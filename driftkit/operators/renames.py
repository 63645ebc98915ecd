"""The closest name among many, without comparing every pair.

1. Names that share three characters in a row give each name a first, often
   already closest, candidate.
2. A closer name can differ in length by less than that candidate's distance
   only, so each name is then compared with the names of just those lengths in
   its group.  A name without a first candidate is compared with all lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _grams(name: str):
    """Each different run of three characters of a name, or the whole of a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(name), i, F.lit(3))))


def closest_names(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """``names`` (group, key) with the closest of the ``candidates`` (group, other, ...) of its group.

    Both have one row per group and key.  Adds ``found``, a struct of distance
    and the candidate's columns, least in that order; it is null if the group
    has no candidate.  The distance is the number of characters to insert,
    delete or replace.
    """
    rest = [c for c in candidates.columns if c != "group"]
    distance = F.levenshtein("key", "other").cast("long")
    best = F.min(F.struct(distance.alias("distance"), *rest))
    near = (
        names.withColumn("gram", F.explode(_grams("key")))
        .join(candidates.withColumn("gram", F.explode(_grams("other"))), ["group", "gram"])
        .dropDuplicates(["group", "key", "other"])
        .groupBy("group", "key")
        .agg(F.min(distance).alias("limit"))
    )
    lengths = candidates.groupBy("group").agg(F.min(F.length("other")).alias("shortest"), F.max(F.length("other")).alias("longest"))
    size, limit = F.length("key"), F.col("limit")
    first = F.greatest("shortest", F.coalesce(size - limit, F.col("shortest")))
    last = F.least("longest", F.coalesce(size + limit, F.col("longest")))
    spans = names.select("group", "key").join(near, ["group", "key"], "left").join(lengths, "group").withColumn("size", F.explode(F.sequence(first, last)))
    found = spans.join(candidates.withColumn("size", F.length("other")), ["group", "size"]).groupBy("group", "key").agg(best.alias("found"))
    return names.join(found, ["group", "key"], "left")
