"""Stages of the training corpus on small tables; all texts are made up for the tests."""

from collections import Counter

import corpus_pipeline


def test_mixing_keeps_all_documents_and_lifts_small_sources(spark):
    rows = [(i, f"w{i} " * 10, "en", "large" if i < 90 else "small", 10) for i in range(100)]
    rows += [(100, "", "en", "small", 0), (101, None, "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in mixed} >= {r[:2] for r in rows}
    words = Counter()
    for r in mixed:
        words[r.source] += len((r.text or "").split())
    assert words == {"large": 1300, "small": 200, None: 0}
