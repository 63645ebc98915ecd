"""Toxicity of texts: a character n-gram linear classifier on naive Bayes scaled features.

Which n-grams a text contains (not how often) decides its score.  Each feature
is scaled by the naive Bayes log-count ratio of toxic to clean training texts,
and a logistic regression on the scaled features sets the final weights.  Only
the features whose ratio is surest enter the regression, so a long text is not
judged by thousands of n-grams that say nothing.

The model is fitted on a bounded sample of labelled texts and applied to whole
texts of any length.  Null and empty texts get the score of a text without any
known feature.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftkit.llm.classifiers import fit_logistic, ngram_counts, sigmoid, sum_by_text, training_sample
from driftkit.llm.workers import returns_memory

ORDERS = (3, 4, 5, 6)
BITS = 20
TEXTS_AT_ONCE = 64


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per hashed n-gram (zero for those not chosen) and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        out = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = [t or "" for t in texts[start : start + TEXTS_AT_ONCE]]
            text, feature, _ = ngram_counts(part, ORDERS, BITS)
            out.append(sigmoid(sum_by_text(text, self.weights[feature], len(part)) + self.intercept))
        return np.concatenate(out) if out else np.zeros(0)

    def score(self, text: Column) -> Column:
        """The same as a column expression; evaluated once per row, so it can be kept and filtered on."""
        model = self

        @F.pandas_udf(T.DoubleType())
        @returns_memory
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(model.scores(texts.tolist()))

        return toxicity.asNondeterministic()(text)


def _packed(features: np.ndarray) -> bytes:
    """Ascending features as compressed steps, a fraction of their size."""
    return zlib.compress(np.diff(features, prepend=0).astype(np.int32).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), np.int32))


def _sampled_features(documents: DataFrame, sample: DataFrame, label: str) -> list:
    """(label, n-gram features of the text) of each sampled document."""

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([_packed(ngram_counts([t or ""], ORDERS, BITS)[1]) for t in texts], dtype=object)

    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    return rows.select(label, features("text").alias("features")).toPandas().itertuples(index=False)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rows_per_label: int = 2000,
    n_features: int = 3000,
    l2: float = 1e-3,
    seed: int = 7,
) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) that ``labels`` (doc_id, ``label`` 0 or 1) marks.

    At most ``rows_per_label`` texts of each label are read, chosen by a hash
    of doc_id; the intercept is then set back to the labels' true shares.
    With fewer than two labels present, every text gets the share of label 1.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("_label")).filter("_label in (0, 1)")
    shares = {r["_label"]: r["count"] for r in marked.groupBy("_label").count().collect()}
    odds = (shares.get(1, 0) + 0.5) / (shares.get(0, 0) + 0.5)
    sample = training_sample(marked, "doc_id", "_label", rows_per_label, seed)
    found = _sampled_features(documents, sample, "_label") if len(shares) == 2 else []
    rows = list(found)
    y = np.array([r[0] for r in rows], np.float32)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(odds)))

    held = {value: np.zeros(1 << BITS, np.int64) for value in (0, 1)}
    for value, features in rows:
        held[value][_unpacked(features)] += 1
    toxic, clean = held[1] / y.sum(), held[0] / (len(y) - y.sum())
    ratio = np.log((held[1] + 1.0) / (y.sum() + 2.0)) - np.log((held[0] + 1.0) / (len(y) - y.sum() + 2.0))
    share = (held[0] + held[1]) / len(y)
    surety = np.abs(toxic - clean) / np.sqrt(share * (1 - share) + 1.0 / len(y))
    surety[held[0] + held[1] < 3] = 0
    chosen = np.sort(np.argsort(-surety, kind="stable")[:n_features])

    column = np.full(1 << BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(rows), len(chosen)), np.float32)
    for i, (_, features) in enumerate(rows):
        at = column[_unpacked(features)]
        at = at[at >= 0]
        x[i, at] = ratio[chosen[at]]
    fitted, bias = fit_logistic(x, y[:, None], l2)
    weights = np.zeros(1 << BITS, np.float32)
    weights[chosen] = fitted[:, 0] * ratio[chosen]
    sampled_odds = y.sum() / (len(y) - y.sum())
    return ToxicityModel(weights, float(bias[0] + np.log(odds) - np.log(sampled_odds)))
