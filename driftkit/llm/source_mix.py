"""Mixing sources of very different sizes to target weights.

Every source has a weight and should give its share of a total number of words.
No source is repeated more than a set number of times: one that would have to
be is held at that limit, and what it cannot give is shared among the others by
weight, until none is above its limit.

A source's target then becomes whole repetitions of all its documents and, for
the rest, one more repetition of those first in a seeded random order, the last
of them in part.  So each source comes within a word of its target, and reruns
take the same documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12
SOURCES_TO_BROADCAST = 100_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sources: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """``sources`` (size, weight) with column target: weighted shares of ``total``, at most ``max_repeats`` sizes each.

    If all sources together cannot give the total, each gives its most; one without weight never gives anything.  The
    loop keeps only sums on the driver and ends when no further source is held.
    """
    limit = max_repeats * F.col("size")
    held, weight, n = 0.0, sources.agg(F.sum("weight")).first()[0] or 0.0, 0
    while weight:
        over = limit <= F.col("weight") * (max(total - held, 0.0) / weight)
        row = sources.agg(
            F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))), F.count(F.when(over, 1))
        ).first()
        rate = max(total - held, 0.0) / weight
        if row[2] <= n:
            break
        held, weight, n = row[0] or 0.0, row[1] or 0.0, row[2]
    target = F.least(limit, F.col("weight") * rate) if weight else F.when(F.col("weight") > 0, limit)
    return sources.withColumn("target", F.coalesce(target.cast("double"), F.lit(0.0)))


@dataclass(frozen=True)
class SourceMix:
    """What to take of each source: whole repetitions, then documents in random order up to ``last_draw``."""

    sources: DataFrame
    few_sources: bool
    seed: int

    def take(self, documents: DataFrame) -> DataFrame:
        """``documents`` with columns source_size, target and taken (words, repetitions counted).

        Columns of ``documents`` with those three names are replaced.
        """
        steps = [c for c in self.sources.columns if c != "source"]
        sources = self.sources.select(F.col("source").alias("_source"), F.struct(*steps).alias("_plan"))
        if self.few_sources:
            sources = F.broadcast(sources)
        own = [c for c in documents.columns if c not in ("source_size", "target", "taken")]
        draw, plan = _draw(self.seed), F.col("_plan")
        more = (
            F.when(draw < plan["last_draw"], F.col("size"))
            .when(draw == plan["last_draw"], F.floor(F.col("size") * plan["missing"] / plan["last_size"]))
            .otherwise(0)
        )
        return documents.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
            *own, "_plan.source_size", "_plan.target", (F.col("size") * plan["repeats"] + more).cast("long").alias("taken")
        )


def _draw(seed: int) -> Column:
    """A document's place in the random order, from its id and size; not negative."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 1)


def plan_mix(documents: DataFrame, weights: DataFrame, repeats: float = 1.5, max_repeats: float = 2.0, seed: int = 17) -> SourceMix:
    """Plan a mix of ``repeats`` times all words of ``documents`` (doc_id, size, source).

    ``weights`` has one row per source, with columns source and weight; a source
    without one gives nothing.  Null counts as a source of its own.  Documents
    of size 0 are never taken.  Repeated rows are taken alike, each in part if
    the last draw falls on them.
    """
    drawn = documents.select("source", "size", _draw(seed).alias("draw")).checkpoint()
    known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("size"))
    sources = sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
    ).checkpoint()
    total = repeats * (sources.agg(F.sum("size")).first()[0] or 0)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    planned = (
        share_out(sources, total, max_repeats)
        .withColumn("repeats", whole)
        .select(
            "source",
            F.col("size").alias("source_size"),
            "target",
            "repeats",
            F.round(F.col("target") - F.col("repeats") * F.col("size")).cast("long").alias("rest"),
        )
        .checkpoint()
    )
    few = planned.count() <= SOURCES_TO_BROADCAST
    rest = planned.select(F.col("source").alias("_source"), "rest")
    rest = F.broadcast(rest) if few else rest

    def reached(rows: DataFrame, step: str) -> DataFrame:
        """The row of each source at which the running sum of sizes passes the rest to take."""
        order = Window.partitionBy("source").orderBy(step)
        summed = rows.withColumn("before", F.col("start") + F.sum("size").over(order) - F.col("size"))
        at = summed.join(rest, F.col("source").eqNullSafe(F.col("_source")))
        return at.filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))

    interval = F.shiftright("draw", 63 - RANGE_BITS)
    ranges = drawn.groupBy("source", interval.alias("interval")).agg(F.sum("size").alias("size")).withColumn("start", F.lit(0))
    at_range = reached(ranges, "interval").select(F.col("source").alias("_source"), F.col("interval").alias("_interval"), F.col("before").alias("start"))
    at_range = F.broadcast(at_range) if few else at_range
    inside = (
        drawn.join(at_range, F.col("source").eqNullSafe(F.col("_source")) & (interval == F.col("_interval")))
        .groupBy("source", "draw")
        .agg(F.sum("size").alias("size"), F.first("start").alias("start"))
    )
    last = reached(inside, "draw").select(
        F.col("source").alias("_source"),
        F.col("draw").alias("last_draw"),
        (F.col("rest") - F.col("before")).alias("missing"),
        F.col("size").alias("last_size"),
    )
    full = planned.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "rest").checkpoint()
    return SourceMix(full, few, seed)


def repeat_texts(taken: DataFrame) -> DataFrame:
    """One row per repetition of each document in ``taken`` (text, size, taken), the last one cut to the words left.

    Columns size, source_size, target and taken are dropped.
    """
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    left = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    words = F.regexp_extract_all("text", F.lit(rf"([\x20\x09-\x0D]*{WORD})"), 1)
    start = F.array_join(F.slice(words, 1, F.col("_words")), "")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(left > 0, F.array(left)).otherwise(F.array().cast("array<int>")))
    return (
        taken.withColumn("_words", F.explode(copies))
        .withColumn("text", F.when(F.col("_words") > 0, start).otherwise(F.col("text")))
        .drop("_words", "size", "source_size", "target", "taken")
    )
