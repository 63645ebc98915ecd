"""Allow and block rules for urls, found by a sorted sweep over canonical keys.

A rule names a host and the start of a path, and fits that host and all its
subdomains.  With the labels of a host reversed (``org.example`` for
``example.org``) and the path appended, everything a rule covers below one host
lies in one interval of the sorted keys, and intervals are either nested or
apart.  Each url gets one key per domain above it that has rules.  Keys and
interval ends are sorted together and swept once, with the open rules of every
nesting depth carried along as a stack; the innermost open rule is the longest
that fits.

A domain under which very many urls lie is swept in several slices, each with
its own copy of the domain's rules, so no task gets a whole popular domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS_PER_SLICE = 20_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def _innermost_rules(keys: DataFrame, rules: DataFrame, depth: int) -> DataFrame:
    """For each row of ``keys`` (domain, slice, key, host, path) the innermost rule whose interval holds its key."""
    opens = rules.select("domain", "slice", "key", F.lit(1).alias("turn"), "level", F.struct("rule", "verdict").alias("opened"))
    closes = rules.select(
        "domain", "slice", F.concat("key", F.lit(bytearray(b"\xff"))).alias("key"), F.lit(0).alias("turn"), "level"
    )
    asked = keys.select("domain", "slice", "key", F.lit(2).alias("turn"), "host", "path")
    events = asked.unionByName(opens, allowMissingColumns=True).unionByName(closes, allowMissingColumns=True)
    sweep = Window.partitionBy("domain", "slice").orderBy("key", "turn", F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    is_open = F.when(F.col("turn") == 1, 1).when(F.col("turn") == 0, -1).otherwise(0)
    stack = [F.last(F.when(F.col("level") == n, F.col("opened")), ignorenulls=True).over(sweep) for n in range(1, depth + 1)]
    swept = events.select("turn", "host", "path", F.sum(is_open).over(sweep).alias("height"), F.array(*stack).alias("stack"))
    return swept.filter("turn = 2 and height > 0").select("host", "path", F.expr("stack[height - 1]").alias("found"))


def _nested(rules: DataFrame) -> tuple[DataFrame, int]:
    """Rules with their key and nesting depth (1: outermost) below their domain, and the largest depth.

    A rule's depth is one more than the number of rules that its key extends;
    sorted, those are the intervals still open when the sweep reaches it.
    """
    keyed = rules.withColumn("key", F.concat(_reversed(F.col("domain")), "path").cast("binary"))
    starts = keyed.select("domain", "key", F.lit(1).alias("turn"), F.lit(1).alias("step"), "rule", "verdict")
    ends = keyed.select("domain", F.concat("key", F.lit(bytearray(b"\xff"))).alias("key"), F.lit(0).alias("turn"), F.lit(-1).alias("step"))
    order = Window.partitionBy("domain").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    levels = (
        starts.unionByName(ends, allowMissingColumns=True)
        .withColumn("level", F.sum("step").over(order))
        .filter("turn = 1")
        .select("domain", "key", "level", "rule", "verdict")
    )
    return levels, levels.agg(F.max("level")).first()[0] or 0


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with columns host, path, rule and verdict.

    ``rules`` has columns host, path and verdict; of rules that fit a url the
    one with the longest host and path together counts, then the one with the
    longer host.  Repeated rules count once, and of two verdicts for the same
    host and path the alphabetically last (``block``) wins.  Rules with a null
    are left out.  A url that no rule fits gets a null rule and ``default``;
    one that is null or has no ``://`` has an empty host and path.  Columns of
    ``pages`` with those four names are replaced.  Every input row gives one
    output row.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*own, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    named = (
        rules.select(F.lower("host").alias("domain"), "path", "verdict")
        .dropna()
        .groupBy("domain", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("domain", "path"))
    )
    levels, depth = _nested(named)
    if not depth:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    asked = parsed.select("host", "path").distinct()
    keys = asked.select("host", "path", F.explode(_domains(F.col("host"))).alias("domain"))
    ruled = keys.join(levels.select("domain").distinct(), "domain")
    slices = ruled.groupBy("domain").agg(F.ceil(F.count("*") / KEYS_PER_SLICE).cast("int").alias("slices"))
    sliced_keys = ruled.join(slices, "domain").select(
        "host",
        "path",
        "domain",
        F.concat(_reversed(F.col("domain")), "path").cast("binary").alias("key"),
        F.pmod(F.xxhash64("host", "path"), F.col("slices")).cast("int").alias("slice"),
    )
    sliced_rules = levels.join(slices, "domain").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    found = _innermost_rules(sliced_keys, sliced_rules, depth)
    length = F.struct(F.length("found.rule"), F.instr("found.rule", "/"))
    best = found.groupBy("host", "path").agg(F.max_by("found", length).alias("found"))
    return parsed.join(best, ["host", "path"], "left").select(
        *own, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
