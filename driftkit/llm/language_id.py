"""Language of texts by error-correcting output codes.

Every language gets a codeword of bits, far from all others.  One linear
classifier on character n-grams predicts each bit, and a text is given the
language whose codeword its predicted bits fit best: each bit's loss counts by
how reliably that bit was learned for the language.  If the runner-up fits
nearly as well, the text is flagged as ambiguous.

Texts that are null or hold no letter get ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftkit.llm.classifiers import fit_logistic, ngram_counts, sum_by_text, training_sample

ORDERS = (1, 2, 3)
BITS = 12
TEXTS_AT_ONCE = 64
UNDETERMINED = "und"


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """``n`` rows of +1 and -1, as far from each other as found.

    Up to five languages get every way to split them in two; more get the best
    of a few hundred random codes with about ten bits per doubling.
    """
    if n < 2:
        return np.zeros((n, 0), np.int8)
    if n <= 5:
        splits = range(1, 1 << (n - 1))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(n)], np.int8)
    rng = np.random.default_rng(seed)
    width = int(np.ceil(10 * np.log2(n)))

    def nearest(code: np.ndarray) -> int:
        agree = code.astype(np.int32) @ code.T
        np.fill_diagonal(agree, -width)
        return int((width - agree.max()) // 2)

    drafts = (rng.choice(np.array([-1, 1], np.int8), (n, width)) for _ in range(300 if n <= 200 else 10))
    usable = (d for d in drafts if (np.abs(d.sum(axis=0, dtype=np.int64)) < n).all())
    return max(usable, key=nearest)


def _profile(values: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Damped counts divided by their length per text."""
    damped = np.sqrt(values)
    norms = np.sqrt(sum_by_text(text, values.astype(float), n_texts))
    return damped / norms[text]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the trust in each bit for each language, and the bits' classifiers."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    margin: float

    def bits(self, texts: list[str]) -> np.ndarray:
        """One signed value per text and bit."""
        text, feature, count = ngram_counts(texts, ORDERS, BITS)
        values = _profile(count, text, len(texts)).astype(np.float32)
        scores = np.zeros((len(texts), self.code.shape[1]))
        for b in range(self.code.shape[1]):
            scores[:, b] = sum_by_text(text, values * self.weights[feature, b], len(texts))
        return scores + self.intercepts

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Columns lang, score (0 to 1) and ambiguous for each text."""
        lang, score, unsure = [], [], []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts[start : start + TEXTS_AT_ONCE]
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in part], bool)
            if not self.languages:
                known[:] = False
            chance = self._chances([t or "" for t in part])
            best = chance.argmax(axis=1) if chance.shape[1] else np.zeros(len(part), int)
            ranked = np.sort(chance, axis=1)
            first = ranked[:, -1] if chance.shape[1] else np.zeros(len(part))
            second = ranked[:, -2] if chance.shape[1] > 1 else np.zeros(len(part))
            lang += [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known, strict=True)]
            score += np.where(known, first, 0.0).tolist()
            unsure += (~known | (first - second < self.margin)).tolist()
        return pd.DataFrame({"lang": lang, "score": score, "ambiguous": unsure})

    def _chances(self, texts: list[str]) -> np.ndarray:
        """Loss-weighted fit of each language's codeword, scaled to sum to 1."""
        if len(self.languages) < 2:
            return np.ones((len(texts), len(self.languages)))
        signed = self.bits(texts)
        loss = np.logaddexp(0.0, -signed) @ (self.trust * (self.code > 0)).T
        loss += np.logaddexp(0.0, signed) @ (self.trust * (self.code < 0)).T
        fit = np.exp((loss.min(axis=1, keepdims=True) - loss) * self.code.shape[1])
        return fit / fit.sum(axis=1, keepdims=True)

    def identify(self, text: Column) -> Column:
        """The prediction as a struct column; evaluated once per row."""
        model = self

        @F.pandas_udf("lang string, score double, ambiguous boolean")
        def language(texts: pd.Series) -> pd.DataFrame:
            return model.predict(texts.tolist())

        return language.asNondeterministic()(text)


def fit_languages(
    documents: DataFrame,
    label: str = "lang",
    max_rows: int = 6000,
    margin: float = 0.2,
    l2: float = 1e-5,
    seed: int = 11,
) -> LanguageModel:
    """Learn the languages that ``documents`` (doc_id, text, ``label``) name.

    At most ``max_rows`` texts are read, an equal number per language, chosen
    by a hash of doc_id.  Rows without text, label or doc_id teach nothing.
    ``margin`` is the lead below which a prediction counts as ambiguous.
    """
    usable = documents.filter(F.col("text").isNotNull()).select("doc_id", F.col(label).alias("_label"))
    languages = sorted(r[0] for r in usable.select("_label").dropna().distinct().collect())
    code = codewords(len(languages), seed)
    if len(languages) < 2:
        empty = np.zeros((1 << BITS, 0), np.float32)
        return LanguageModel(languages, code, code.astype(float), empty, np.zeros(0), margin)

    @F.pandas_udf("feature binary, value binary")
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            text, feature, count = ngram_counts([t], ORDERS, BITS)
            rows.append((feature.astype(np.int32).tobytes(), _profile(count, text, 1).astype(np.float32).tobytes()))
        return pd.DataFrame(rows, columns=["feature", "value"])

    sample = training_sample(usable, "doc_id", "_label", max(1, max_rows // len(languages)), seed)
    texts = documents.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id")
    rows = texts.dropDuplicates(["doc_id"]).select("_label", profile("text").alias("p")).select("_label", "p.*").toPandas()
    x = np.zeros((len(rows), 1 << BITS), np.float32)
    for i, (feature, value) in enumerate(zip(rows["feature"], rows["value"], strict=True)):
        x[i, np.frombuffer(feature, np.int32)] = np.frombuffer(value, np.float32)
    which = np.searchsorted(np.array(languages, dtype=object), rows["_label"].to_numpy(dtype=object))
    wanted = code[which]
    weights, intercepts = fit_logistic(x, (wanted > 0).astype(np.float32), l2)
    right = (x @ weights + intercepts > 0) == (wanted > 0)
    trust = np.array([right[which == i].mean(axis=0) if (which == i).any() else np.ones(code.shape[1]) for i in range(len(languages))])
    trust = np.maximum(trust, 1e-6)
    return LanguageModel(languages, code, trust / trust.sum(axis=1, keepdims=True), weights, intercepts, margin)
