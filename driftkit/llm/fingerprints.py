"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  For each of a
fingerprint's samples every word draws two gamma values and an offset from its
own hash; they decide how its weight is rounded and which word is the smallest.
Two texts agree in a sample with a probability equal to their generalised
Jaccard similarity: the sum of the smaller counts over the sum of the larger.

Everything is a DataFrame expression.  Words are counted and sampled in the
partition that holds the text, so only texts are shuffled, and only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 64
SAMPLES_AT_ONCE = 16
BLANK = r"[\x20\x09-\x0D]"
_KEPT_BITS = 24


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number strictly between 0 and 1 from some bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1)) + 0.5) / float(1 << width)


def _sample(word: Column, weights: list[Column], seeds: list[Column]) -> list[Column]:
    """For each log weight of a word, its place in one sample: order in the high bits, word and rounded weight in the low."""
    first = F.xxhash64(word, *seeds)
    second = F.xxhash64(first)
    r = -F.log(_uniform(first, 0, 21) * _uniform(first, 21, 21))
    offset = _uniform(first, 42, 21)
    log_c = F.log(-F.log(_uniform(second, 0, 31) * _uniform(second, 31, 31)))
    out = []
    for weight in weights:
        t = F.floor(weight / r + offset)
        order = ((log_c - r * (t - offset + 1)) * float(1 << 30)).cast("long")
        kept = (word.bitwiseAND(F.lit(0xFFFFFFFF)) + t * 0x9E3779B1).bitwiseAND(F.lit((1 << _KEPT_BITS) - 1))
        out.append(F.shiftleft(order, _KEPT_BITS).bitwiseOR(kept))
    return out


def weighted_samples(words: DataFrame, keys: list[str], counts: list[str], rounds: int = SAMPLES // SAMPLES_AT_ONCE) -> DataFrame:
    """``keys`` and, for each column of ``counts``, an array of samples per group of keys.

    ``words`` has one row per group and word (a hash), with one or more counts
    of it; a count of 0 leaves the word out.  A group without any word in a
    column gets an array of nulls there.  Samples are drawn in ``rounds`` of 16,
    since Java runs the code for more of them at once many times slower.
    """
    low = F.lit((1 << _KEPT_BITS) - 1)
    drawn = [_sample(F.col("word"), [F.col(c) for c in counts], [F.col("round"), F.lit(i)]) for i in range(SAMPLES_AT_ONCE)]
    smallest = [F.min(d[j]).alias(f"{c}_{i}") for j, c in enumerate(counts) for i, d in enumerate(drawn)]
    found = (
        words.select(*keys, "word", *(F.log(c).alias(c) for c in counts))
        .withColumn("round", F.explode(F.array(*map(F.lit, range(rounds)))))
        .groupBy(*keys, "round")
        .agg(*smallest)
        .select(
            *keys,
            "round",
            *(F.array(*(F.col(f"{c}_{i}").bitwiseAND(low) for i in range(SAMPLES_AT_ONCE))).alias(c) for c in counts),
        )
    )
    whole = [
        F.concat(*(F.max(F.when(F.col("round") == i, F.col(c))) for i in range(rounds))).alias(c) for c in counts
    ]
    return found.groupBy(*keys).agg(*whole)


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree; two texts without words are alike."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y).cast("double")), F.lit(0.0), lambda s, x: s + x) / F.size(a)


def as_text(samples: Column) -> Column:
    """A fingerprint as one string; empty for a text without words."""
    digits = F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), _KEPT_BITS // 4, "0"))
    return F.array_join(digits, "")


def _ranges(documents: DataFrame, n: int) -> Column:
    """Number of the doc_id range of each row, 0 for the largest ids and the last one for null; about ``n`` even ranges."""
    shares = [i / n for i in range(1, n)]
    bounds = documents.agg(F.percentile_approx("doc_id", shares, 100 * n)).first()[0] if shares else None
    bounds = sorted(set(bounds or []), reverse=True)
    if not bounds:
        return F.when(F.col("doc_id").isNull(), 1).otherwise(0)
    step = max(int(len(bounds) ** 0.5), 1)
    groups = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    above = lambda found: F.size(F.filter(found, lambda b: b > F.col("doc_id")))
    coarse = above(F.array(*(F.lit(g[-1]) for g in groups)))
    fine = above(F.get(F.array(*(F.array(*map(F.lit, g)) for g in groups)), coarse))
    inside = F.when(coarse < len(groups), coarse * step + fine).otherwise(len(bounds))
    return F.when(F.col("doc_id").isNull(), len(bounds) + 1).otherwise(inside)


def with_next_text(documents: DataFrame) -> DataFrame:
    """(doc_id, text, part, place, last, next_text): each document with the text of the next one by descending doc_id.

    The first document follows the last.  Rows with the same doc_id are ordered
    by their text's hash; null doc_ids come last.  Documents are dealt out by
    ranges of doc_id, and the first of each range also stands at the end of the
    range before; those rows have ``last`` set.  There are four ranges per shuffle
    partition, so the table of their first documents is small enough to send to every task.
    """
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"part": _ranges(documents, 4 * tasks), "hash": F.xxhash64("text")}
    )
    along = Window.orderBy("part")
    everywhere = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = (
        rows.groupBy("part")
        .agg(F.max(F.struct("doc_id", "hash")).alias("first"))
        .withColumn("before", F.coalesce(F.lag("part").over(along), F.last("part").over(everywhere)))
        .select("part", "before", F.col("first.doc_id").alias("first_id"), F.col("first.hash").alias("first_hash"))
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash"))
    here, there = F.struct(F.col("part").alias("part"), F.lit(False).alias("last")), F.struct(F.col("before").alias("part"), F.lit(True).alias("last"))
    dealt = rows.join(F.broadcast(firsts), "part").select(
        "doc_id", "text", "hash", F.explode(F.when(is_first, F.array(here, there)).otherwise(F.array(here))).alias("at")
    )
    order = Window.partitionBy("part").orderBy("last", F.desc_nulls_last("doc_id"), F.desc("hash"))
    return dealt.select("doc_id", "text", "hash", "at.part", "at.last").filter("part is not null").select(
        "doc_id", "text", "part", "last", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text")
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text) as they are and with their last third replaced.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  In the edited text the last third of the
    characters gives way to as many from the start of the next document by
    descending doc_id.  Null texts count as empty.
    """
    paired = with_next_text(documents)
    third = F.floor(F.length("text") / 3).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.length("text") - third)
    edited = F.concat(kept, F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))

    # up to the last blank before the cut, both texts have the same words
    same = F.length(F.regexp_extract(kept, rf"(?s)^.*{BLANK}", 0))
    rest = lambda text: F.split(F.substring(text, same + 1, F.length(text)), f"{BLANK}+")
    parts = paired.select(
        "part",
        "place",
        F.split(F.substring(F.col("text"), F.lit(1), same), f"{BLANK}+").alias("both"),
        rest(F.col("text")).alias("own"),
        rest(edited).alias("edited"),
    )
    ends = F.size("both"), F.size("both") + F.size("own")
    counted = (
        parts.select("part", "place", ends[0].alias("a"), ends[1].alias("b"), F.posexplode(F.concat("both", "own", "edited")))
        .filter("col <> ''")
        .groupBy("part", "place", F.xxhash64("col").alias("word"))
        .agg(
            F.sum((F.col("pos") < F.col("b")).cast("int")).alias("own"),
            F.sum(((F.col("pos") < F.col("a")) | (F.col("pos") >= F.col("b"))).cast("int")).alias("edited"),
        )
    )
    signed = weighted_samples(counted, ["part", "place"], ["own", "edited"])
    described = paired.select(
        "part", "place", "last", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256")
    )
    none = F.array_repeat(F.lit(None).cast("long"), SAMPLES)
    both = described.join(signed, ["part", "place"], "left").withColumns(
        {"own": F.coalesce("own", none), "edited": F.coalesce("edited", none)}
    )
    following = F.lead("own").over(Window.partitionBy("part").orderBy("place"))
    return (
        both.withColumn("next", following)
        .filter(~F.col("last"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("own")).alias("fingerprint"),
            as_text(F.col("edited")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited")).alias("near_edited"),
            likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )
