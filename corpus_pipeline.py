"""Raw documents to token ids: the stages of a training corpus, one after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of
``docs``; its result is written as Parquet and read again before the next one.
All but the last return the columns of ``documents``: doc_id, text, lang,
source and n_chars.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftkit.llm.jobs import read_piece_model
from driftkit.llm.near_duplicates import near_duplicates
from driftkit.llm.piece_encoding import encode_documents
from driftkit.llm.secret_scan import without_secrets
from driftkit.llm.source_mix import plan_mix, repeat_texts, word_count
from driftkit.llm.toxicity import fit_toxicity

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
IDS_TO_BROADCAST = 1_000_000
WORDS_KEPT = 150_000


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not call toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = fit_toxicity(docs, labels)
    return docs.withColumn("_score", model.score(F.col("text"))).filter("_score < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; texts without words all stay.

    Rows that share a doc_id stay or go together, exact repeats once.  Only ids
    are joined: up to a million go to every task, so that texts aren't shuffled.
    """
    small = lambda ids: F.broadcast(ids) if ids.count() <= IDS_TO_BROADCAST else ids
    later = small(near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct().checkpoint())
    repeated = small(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id").checkpoint())
    kept = docs.select(*COLUMNS).join(later, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(*COLUMNS)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    masked = docs.withColumn("text", without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, and half as many words again, shared equally among the sources.

    No source is repeated more than once, so small ones gain most.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1.0))
    again = repeat_texts(plan_mix(sized, weights, repeats=0.5, max_repeats=1.0).take(sized))
    again = again.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*COLUMNS).unionByName(again.select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, read_piece_model(), WORDS_KEPT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; what each returns is kept in the folder of ``spark.checkpoint.dir``."""
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
