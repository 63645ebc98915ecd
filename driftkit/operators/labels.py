"""Label extraction and comparison across source branches.

Label files are named ``ax<prefix><language>.ald`` and live anywhere below a
version-control root whose first level of folders are branches.  A label line
is ``@<prefix><digits><contents>``, where the contents start with the first
character that is not a digit and run to the end of the line unchanged.

All work is column expressions on the lines plus aggregations keyed by label
(or by file and label), which Spark combines map-side before shuffling, so a
file holding a large share of all lines does not become one hot task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROOT = "/vc"
DEFAULT_PREFIX = "ABC"
DEFAULT_LANGUAGE = "en-us"
DEFAULT_LANGUAGES = ("en-us", "es-mx", "de-de")
LINES_PER_TASK = 1_500_000

# Java regex class of white space, spelled out so every engine agrees on it.
_SPACE = r"[ \t\n\x0B\f\r]"


def java_quote(text: str) -> str:
    r"""Quote ``text`` as a literal inside a Java regular expression (``\Q...\E``)."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def label_file_name(prefix: str = DEFAULT_PREFIX, language: str = DEFAULT_LANGUAGE) -> str:
    return f"ax{prefix}{language}.ald"


def file_name(path: str | Column = "path") -> Column:
    """The last component of a ``/``-separated path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def tag_branch(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Add ``branch``, the first folder below ``root``; lines of files directly in the root are dropped.

    The root is compared as plain text, so spaces, ``+`` and other characters
    in folder names need no escaping.
    """
    prefix = root.rstrip("/") + "/"
    rest = F.expr(f"substr(path, {len(prefix) + 1})")
    branch = F.substring_index(rest, "/", 1)
    return (
        lines.where(F.col("path").startswith(prefix) & (F.instr(rest, "/") > 0))
        .withColumn("branch", branch)
        .where(F.col("branch") != "")
    )


def select_label_files(lines: DataFrame, prefix: str = DEFAULT_PREFIX, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Lines of files named exactly ``ax<prefix><language>.ald`` (case counts)."""
    return lines.where(file_name("path") == label_file_name(prefix, language))


def label_id(prefix: str = DEFAULT_PREFIX) -> Column:
    """The label ID a line starts with, or NULL when it is not a label line.

    A label line is ``@<prefix>``, one or more ASCII digits, then at least one
    more character (necessarily not a digit).
    """
    ident = F.regexp_extract(F.col("line"), "^@" + java_quote(prefix) + "[0-9]+", 0)
    return F.when((ident != "") & (F.length("line") > F.length(ident)), ident)


def extract_labels(tagged_lines: DataFrame, prefix: str = DEFAULT_PREFIX, keep: Iterable[str] = ()) -> DataFrame:
    """Split label lines into ``label`` and ``contents``; other lines give nothing.

    ``contents`` keeps everything after the digits: the separating space or
    tab, trailing blanks and carriage returns.  ``keep`` names extra columns
    of the input to carry along (``path``, ``line_no``).
    """
    with_id = tagged_lines.withColumn("label", label_id(prefix)).where(F.col("label").isNotNull())
    contents = F.expr("substr(line, length(label) + 1)")
    return with_id.select("branch", *keep, "label", contents.alias("contents"))


def branch_labels(
    lines: DataFrame,
    root: str = DEFAULT_ROOT,
    prefix: str = DEFAULT_PREFIX,
    language: str = DEFAULT_LANGUAGE,
    keep: Iterable[str] = (),
) -> DataFrame:
    """``(branch, label, contents)`` of every label line of one language, in every branch."""
    tagged = tag_branch(select_label_files(lines, prefix, language), root)
    return extract_labels(tagged, prefix, keep=keep)


def compare_labels(labels: DataFrame, branches_per_chunk: int = 10_000) -> DataFrame:
    """Per label: how many branches hold it, how many texts it has, and which branches lack it.

    ``status`` is ``different`` when the label has several texts (also within
    one branch), else ``missing`` when a branch of the input lacks it, else
    ``same``.

    The list of all branches is never sent whole to every task: branches are
    hashed into chunks of about ``branches_per_chunk``, and each label that
    some branch lacks is joined with every chunk (an equi-join on the chunk
    number) to find the branches of that chunk it lacks.  Only a one-row count
    of branches is broadcast.
    """
    per_label = labels.groupBy("label").agg(
        F.countDistinct("branch").alias("n_branches"),
        F.countDistinct("contents").alias("n_variants"),
        F.collect_set("branch").alias("_held"),
    )
    branches = labels.select("branch").distinct()
    total = branches.agg(F.count(F.lit(1)).alias("_n_all")).select(
        "_n_all",
        F.greatest(F.lit(1), F.ceil(F.col("_n_all") / F.lit(branches_per_chunk))).cast("int").alias("_chunks"),
    )
    chunk_of = F.pmod(F.xxhash64("branch"), F.col("_chunks")).cast("int")
    chunks = (
        branches.crossJoin(F.broadcast(total))
        .select(chunk_of.alias("_chunk"), "branch")
        .groupBy("_chunk")
        .agg(F.collect_list("branch").alias("_part"))
    )
    lacking = (
        per_label.crossJoin(F.broadcast(total))
        .where(F.col("n_branches") < F.col("_n_all"))
        .select("label", "_held", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"))
        .join(chunks, "_chunk")
        .select("label", F.array_except("_part", "_held").alias("_missing"))
        .groupBy("label")
        .agg(F.array_sort(F.flatten(F.collect_list("_missing"))).alias("missing_branches"))
    )
    missing = F.coalesce(F.col("missing_branches"), F.array().cast("array<string>"))
    return (
        per_label.join(lacking, "label", "left")
        .select("label", "n_branches", "n_variants", missing.alias("missing_branches"))
        .withColumn(
            "status",
            F.when(F.col("n_variants") > 1, "different")
            .when(F.size("missing_branches") > 0, "missing")
            .otherwise("same"),
        )
    )


def label_variants(labels: DataFrame) -> DataFrame:
    """Every text of each label that has several, with the branches holding that text.

    One row per (label, text).  A label whose branches all agree gives no row,
    so these rows explain the ``different`` status of ``compare_labels``.  The
    branch lists are built per text, so no list is longer than the number of
    branches.
    """
    variants = labels.groupBy("label", "contents").agg(F.array_sort(F.collect_set("branch")).alias("branches"))
    several = (
        variants.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_variants") > 1)
    )
    return variants.join(several, "label").select(
        "label", "n_variants", "contents", F.size("branches").cast("bigint").alias("n_branches"), "branches"
    )


def duplicate_label_definitions(labels: DataFrame, n_lines: int = 0) -> DataFrame:
    """Labels defined more than once in one file, with their number of distinct texts.

    ``labels`` carries ``path`` (see ``branch_labels(keep=["path"])``).  They
    are dealt out by file and label before they are counted, to more tasks the
    more lines (``n_lines``) there are, so that no task has to hold many texts.
    """
    tasks = int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        labels.repartition(max(tasks, n_lines // LINES_PER_TASK + 1), "path", "label")
        .groupBy("branch", "path", "label")
        .agg(
            F.count(F.lit(1)).alias("n_definitions"),
            F.countDistinct("contents").alias("n_variants"),
        )
        .where(F.col("n_definitions") > 1)
        .select("branch", "path", "label", "n_definitions", "n_variants")
    )


def label_changes(labels: DataFrame, base: str = "main", target: str = "dev") -> DataFrame:
    """Labels that ``target`` adds, removes or changes relative to ``base``.

    Each side's texts are compared as sorted sets; labels with equal sets give
    no row.
    """
    rows = labels.where(F.col("branch").isin(base, target))
    per_label = rows.groupBy("label").agg(
        F.array_sort(F.collect_set(F.when(F.col("branch") == base, F.col("contents")))).alias("base_contents"),
        F.array_sort(F.collect_set(F.when(F.col("branch") == target, F.col("contents")))).alias("target_contents"),
    )
    has_base = F.size("base_contents") > 0
    has_target = F.size("target_contents") > 0
    change = (
        F.when(~has_base, "added")
        .when(~has_target, "removed")
        .when(F.col("base_contents") != F.col("target_contents"), "changed")
    )
    return per_label.select("label", change.alias("change"), "base_contents", "target_contents").where(
        F.col("change").isNotNull()
    )


def _tag_language(lines: DataFrame, root: str, prefix: str, languages: Iterable[str]) -> DataFrame:
    """Lines of the languages' label files, with ``branch`` and ``language``."""
    names = {label_file_name(prefix, lang): lang for lang in languages}
    lang_of_file = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    chosen = lines.where(file_name("path").isin(list(names)))
    return tag_branch(chosen.withColumn("language", lang_of_file[file_name("path")]), root)


def label_coverage(
    lines: DataFrame,
    root: str = DEFAULT_ROOT,
    prefix: str = DEFAULT_PREFIX,
    languages: Iterable[str] = DEFAULT_LANGUAGES,
    reference_language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Per branch and language with a label file: labels present, and reference-language labels missing.

    ``n_missing`` counts the distinct labels of the branch's reference-language
    files that its files of the language lack (0 for the reference language).
    The lines are read once: they are reduced to distinct (branch, language,
    label) triples, and every count comes from those.
    """
    languages = list(dict.fromkeys([*languages, reference_language]))
    tagged = _tag_language(lines, root, prefix, languages)
    # A NULL label keeps a (branch, language) whose files hold no label line.
    triples = tagged.select("branch", "language", label_id(prefix).alias("label")).distinct()
    counts = triples.groupBy("branch", "language").agg(F.count("label").alias("n_labels"))
    held = (
        triples.where(F.col("label").isNotNull())
        .groupBy("branch", "label")
        .agg(F.collect_set("language").alias("_langs"))
        .where(F.array_contains("_langs", reference_language))
    )
    others = [lang for lang in languages if lang != reference_language]
    per_branch = held.groupBy("branch").agg(
        *[F.count(F.when(~F.array_contains("_langs", lang), 1)).alias(f"_m{i}") for i, lang in enumerate(others)]
    )
    missing = per_branch.select(
        "branch",
        F.explode(
            F.array(*[F.struct(F.lit(lang).alias("language"), F.col(f"_m{i}").alias("_missing"))
                      for i, lang in enumerate(others)])
        ).alias("_m"),
    ).select("branch", "_m.language", "_m._missing") if others else None
    zero = F.lit(0).cast("bigint")
    out = counts if missing is None else counts.join(missing, ["branch", "language"], "left")
    n_missing = zero if missing is None else F.coalesce(F.col("_missing"), zero)
    return out.select(
        "branch",
        "language",
        "n_labels",
        F.when(F.col("language") == reference_language, zero).otherwise(n_missing).alias("n_missing"),
    )


def missing_translations(
    lines: DataFrame,
    root: str = DEFAULT_ROOT,
    prefix: str = DEFAULT_PREFIX,
    languages: Iterable[str] = DEFAULT_LANGUAGES,
    reference_language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """For each reference-language label that a branch lacks in another of its languages, a translation to take over.

    It is the text that most labels of any branch with an equal reference text
    have in that language (ties: the smallest), and ``n_uses`` their number.
    Without any, ``translation`` is NULL.  A label with several texts gives a
    row for each.  Languages without a label file in a branch don't count there.
    The lines are read once; what the labels say is checkpointed.
    """
    tagged = _tag_language(lines, root, prefix, dict.fromkeys([*languages, reference_language]))
    # A NULL label keeps a (branch, language) whose files hold no label line.
    texts = (
        tagged.withColumn("label", label_id(prefix))
        .select("branch", "language", "label", F.expr("substr(line, length(label) + 1)").alias("contents"))
        .distinct()
        .checkpoint()
    )
    in_branch = texts.groupBy("branch").agg(F.collect_set("language").alias("_languages"))
    labels = texts.where(F.col("label").isNotNull())
    originals = labels.where(F.col("language") == reference_language).drop("language")
    translated = labels.where(F.col("language") != reference_language)

    held = translated.groupBy("branch", "label").agg(F.collect_set("language").alias("_held"))
    lacking = F.array_except("_languages", F.array_append(F.coalesce("_held", F.array().cast("array<string>")), F.lit(reference_language)))
    missing = (
        originals.join(held, ["branch", "label"], "left")
        .join(in_branch, "branch")
        .select("branch", "label", "contents", F.explode(lacking).alias("language"))
    )
    best = (
        originals.join(translated.withColumnRenamed("contents", "translation"), ["branch", "label"])
        .groupBy("contents", "language", "translation")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("contents", "language")
        .agg(F.min(F.struct(-F.col("n"), "translation")).alias("_best"))
        .select("contents", "language", "_best.translation", (-F.col("_best.col1")).alias("n_uses"))
    )
    return missing.join(best, ["contents", "language"], "left").select(
        "branch", "language", "label", "contents", "translation",
        F.coalesce("n_uses", F.lit(0).cast("bigint")).alias("n_uses"),
    )


def malformed_label_lines(tagged_lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Lines that are neither labels, comments (first non-space ``;``) nor blank, with a reason.

    ``bare_id`` is a label ID with no text, ``indented`` a line starting with
    white space, ``other`` anything else.
    """
    line = F.col("line")
    fine = (
        label_id(prefix).isNotNull()
        | line.rlike(f"^{_SPACE}*\\z")
        | line.rlike(f"^{_SPACE}*;")
    )
    reason = (
        F.when(line.rlike("^@" + java_quote(prefix) + "[0-9]+\\z"), "bare_id")
        .when(line.rlike(f"^{_SPACE}"), "indented")
        .otherwise("other")
    )
    return tagged_lines.where(~fine).select("path", "line_no", "line", "branch", reason.alias("reason"))
