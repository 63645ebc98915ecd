"""Jobs of ``(spark, tables_dir)`` that apply the training-data operators to the text tables.

``tables_dir`` holds one ``<table>.parquet`` per table: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding).  Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftkit.llm.chat_format import conversation_digests, format_conversations
from driftkit.llm.fingerprints import fingerprint_documents
from driftkit.llm.language_id import fit_languages
from driftkit.llm.near_duplicates import near_duplicates
from driftkit.llm.periodic_runs import document_runs
from driftkit.llm.piece_encoding import encode_documents
from driftkit.llm.secret_scan import KINDS, secret_spans
from driftkit.llm.source_mix import plan_mix, word_count
from driftkit.llm.surrogates import replace_personal_data
from driftkit.llm.toxicity import fit_toxicity
from driftkit.llm.url_filters import judge_urls
from driftkit.llm.vector_search import nearest_vectors
from driftkit.llm.whitening import fit_whitening

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def read_piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def read_chat_tokens(path: str | None = None) -> bytes:
    """Content of a file of byte-pair tokens; by default the one for many languages in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: str = "surrogates-1") -> DataFrame:
    """doc_id and text of every document with personal data replaced, and the number of replacements."""
    return replace_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_documents(_table(spark, tables_dir, "documents"), read_piece_model(model_file))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all words takes of each document.

    Sources in order of their names weigh 5, 2 and 1 in turn, and none is taken
    more than twice.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3
    weights = documents.select("source").distinct().withColumn("weight", F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), turn))
    taken = plan_mix(documents, weights, repeats=1.5, max_repeats=2.0).take(documents)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.filter(_fold(4) != 2))
    return (
        documents.select("doc_id", "text", (_fold(4) == 2).alias("held_out"))
        .withColumn("found", model.identify(F.col("text")))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, and how like it are an edited copy and the next document."""
    return fingerprint_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of five-word shingles of every document, and the group of near duplicates it belongs to."""
    return near_duplicates(_table(spark, tables_dir, "documents"), percent=75)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, _table(spark, tables_dir, "labels").filter(_fold(5) != 0))
    scored = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the allow and block rules let through, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of those written plainly, and the places of all."""
    found = _table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("finds"))
    plain = F.filter("finds", lambda f: f["depth"] == 0)
    listed = lambda finds: F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(plain, lambda f: f["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("finds")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight axes of greatest variance."""
    return whiten(_table(spark, tables_dir, "embeddings"), components=8)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector and axis of greatest variance, each axis scaled to variance one.

    ``explained`` is an axis's share of all variance.  ``identity_error`` is how
    far the covariance of the returned values is from the identity.
    """
    model = fit_whitening(vectors, components=components)
    if model is None:
        return vectors.sparkSession.createDataFrame(
            [],
            "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
        )
    explained = F.array(*(F.lit(float(v / model.total) if model.total else None).cast("double") for v in model.variances))
    rows = model.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error(vectors)).cast("double").alias("identity_error"),
    )


def repeating_stretches(documents: DataFrame) -> DataFrame:
    """How often each document repeats itself, its longest repeating stretch, and digests of all of them and of the text without repeats.

    Of equally long stretches the first counts, of two that start together the
    one with the smaller period.
    """
    found = document_runs(documents).withColumn(
        "longest",
        F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("faster")))),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.faster")).alias("period"),
        F.expr("1000 * longest.length div -longest.faster").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def chat_examples(conversations: DataFrame, token_file: str | None = None) -> DataFrame:
    """Every conversation formatted for training, as its token ids say when read back."""
    ranks = read_chat_tokens(token_file)
    return conversation_digests(format_conversations(conversations, ranks), ranks)
