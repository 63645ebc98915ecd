"""Repeating stretches against a search over all starts and periods; texts are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from driftkit.llm.jobs import repeating_stretches
from driftkit.llm.periodic_runs import document_runs


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:-q])


def brute_force(words):
    """Every stretch that keeps a period and can't grow, if the period is its smallest."""
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q) and smallest_period(words[i : j + q]) == q:
                found.add((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts():
    random.seed(3)
    made = ["", None, " \t\n", "one", "la " * 5000, "a b " * 300, "x " * 11, "x " * 12, "no repeats in this text at all"]
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 1200:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    made.append(fibonacci[-1])
    for _ in range(150):
        words = [random.choice("abc") for _ in range(random.randrange(200))]
        for _ in range(random.randrange(4)):
            at, period = random.randrange(len(words) + 1), random.randrange(1, 30)
            words[at:at] = (words[at : at + period] or ["z"]) * random.randrange(2, 9)
        made.append(random.choice(["  ", " ", "\n"]).join(words))
    return made


def test_runs_are_those_of_a_full_search(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit("own"), "n_words": F.lit(0)})
    found = {r.doc_id: r for r in document_runs(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = brute_force(words) if len(words) < 3000 else [(0, 5000, 1)]
        assert [tuple(r) for r in found[doc_id].runs] == expected
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert found[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert found[doc_id].n_words == len(words)


def test_long_text_with_a_distant_repeat(spark):
    words = [str(i) for i in np.random.default_rng(1).integers(0, 10**6, 60_000)]
    docs = spark.createDataFrame([(1, " ".join(words * 2)), (1, " ".join(words * 2))], "doc_id long, text string")
    assert [[tuple(run) for run in r.runs] for r in document_runs(docs).collect()] == [[(0, 120_000, 60_000)]] * 2


def test_longest_stretch(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "b c " * 9), (2, "a b"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in repeating_stretches(docs).collect()}
    assert rows[1][1:6] == (2, 12, 18, 2, 9000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repeating_stretches(docs.filter("false")).collect() == []
