"""Training-data operators on empty tables, repeated rows, null ids and columns named like their own.

All texts are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from driftkit.llm.fingerprints import fingerprint_documents
from driftkit.llm.jobs import read_piece_model
from driftkit.llm.language_id import fit_languages
from driftkit.llm.near_duplicates import near_duplicates
from driftkit.llm.piece_encoding import encode_documents
from driftkit.llm.secret_scan import secret_spans
from driftkit.llm.source_mix import plan_mix
from driftkit.llm.surrogates import replace_personal_data
from driftkit.llm.toxicity import fit_toxicity
from driftkit.llm.url_filters import judge_urls
from driftkit.llm.vector_search import nearest_vectors

CLASHING = ("target", "taken", "repeats", "n_replaced", "component_id", "set_id", "n_shingles", "host", "rule", "verdict", "part", "place")
ROWS = [
    (1, "mail a@b.org or see http://a.org/x now", "s", 9),
    (1, "mail a@b.org or see http://a.org/x now", "s", 9),
    (None, "one two three four five six", None, 6),
    (None, None, None, 0),
    (2, "", "s", 0),
    (3, "one two three four five six", "t", 6),
]


def mixed(docs):
    return plan_mix(docs, docs.select("source").distinct().withColumn("weight", F.lit(1))).take(docs)


def judged(docs):
    rules = docs.sparkSession.createDataFrame([("a.org", "/x", "block")], "host string, path string, verdict string")
    return judge_urls(docs, rules, url="text")


OPERATORS = {
    "near duplicates": near_duplicates,
    "surrogates": lambda docs: replace_personal_data(docs, "key"),
    "pieces": lambda docs: encode_documents(docs, read_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))),
    "fingerprints": fingerprint_documents,
    "languages": lambda docs: docs.select("doc_id", fit_languages(docs, "source").identify(F.col("text"))),
    "toxicity": lambda docs: docs.select("doc_id", fit_toxicity(docs, docs.selectExpr("doc_id", "size % 2 AS toxic")).score(F.col("text"))),
    "secrets": lambda docs: docs.select("doc_id", secret_spans(F.col("text"))),
    "mix": mixed,
    "urls": judged,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gives_one_row(spark, name):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, size long")
    docs = docs.withColumns({c: F.lit("own") for c in CLASHING})
    found = OPERATORS[name](docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in ROWS)
    assert OPERATORS[name](docs.filter("false")).collect() == []


def test_no_vectors_have_no_neighbours(spark):
    vectors = spark.createDataFrame([(0, None), (None, [1.0]), (100, [0.0])], "vec_id long, embedding array<double>")
    assert nearest_vectors(vectors, F.col("vec_id") % 100 == 0).collect() == []
