"""Shared parts of the text classifiers: hashed character n-grams, bounded training samples, logistic fits.

Texts of any length are read in pieces, so the memory of a task depends on the
piece size and the number of features, not on the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 18
PARTS_PER_LABEL = 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _pieces(texts: Sequence[str], overlap: int, piece_chars: int) -> Iterator[list[tuple[int, str, int]]]:
    """Groups of (text number, slice, n-grams start before this offset), each group of bounded length."""
    group: list[tuple[int, str, int]] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, max(len(text), 1), piece_chars):
            part = text[start : start + piece_chars + overlap]
            if group and size + len(part) > piece_chars + overlap:
                yield group
                group, size = [], 0
            group.append((number, part, min(piece_chars, len(text) - start)))
            size += len(part)
    if group:
        yield group


def _runs(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with how often each occurs (or the sum of its counts)."""
    if counts is None:
        keys.sort()
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
    sums = np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts, starts)
    return keys[starts], sums


def ngram_counts(
    texts: Sequence[str], orders: Sequence[int], bits: int, piece_chars: int = PIECE_CHARS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed character n-grams of each text: (text number, feature below ``2**bits``, occurrences).

    Sorted by text and feature, every pair once.  Letters count in lower case,
    and a text is read as if a blank stood on either side of it.
    """
    longest = max(orders)
    padded = [f" {t.lower()} " for t in texts]
    found = []
    for group in _pieces(padded, longest - 1, piece_chars):
        points = np.frombuffer("".join(part for _, part, _ in group).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(part) for _, part, _ in group])
        slot = np.repeat(np.arange(len(group)), lengths)
        offset = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        starts_here = offset < np.array([limit for _, _, limit in group])[slot]
        owner = np.array([number for number, _, _ in group], np.int64)[slot] << bits
        left = lengths[slot] - offset
        code = np.zeros(len(points) + 1, np.uint64)
        keys = []
        for n in range(1, longest + 1):
            code = code[:-1] * _MULTIPLIER + points[n - 1 :]
            if n in orders:
                inside = (starts_here & (left >= n))[: len(code)]
                mixed = code[inside]
                mixed ^= mixed >> np.uint64(31)
                mixed *= _MULTIPLIER
                keys.append(owner[: len(code)][inside] | (mixed >> np.uint64(64 - bits)).astype(np.int64))
        found.append(_runs(np.concatenate(keys)))
    if not found:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    keys, counts = found[0] if len(found) == 1 else _runs(*map(np.concatenate, zip(*found, strict=True)))
    return keys >> bits, keys & ((1 << bits) - 1), counts


def sum_by_text(text: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum ``values`` (rows, or rows of a matrix) per text number; ``text`` is ascending."""
    out = np.zeros((n_texts, *values.shape[1:]))
    if len(text):
        starts = np.concatenate(([0], np.flatnonzero(text[1:] != text[:-1]) + 1))
        out[text[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def training_sample(rows: DataFrame, key: str, label: str, rows_per_label: int, seed: int) -> DataFrame:
    """At most ``rows_per_label`` (key, label) pairs of each label, the same ones in every run.

    Rows without a key or label are left out, and so is the text: the sample
    is small enough to send to every task, which then reads only its texts.
    """
    drawn = rows.select(key, label).dropna().withColumn("_draw", F.xxhash64(F.col(key), F.lit(seed)))
    # a label's first rows are among the first of each of its parts, so no task ranks a whole label
    for groups in ((label, F.pmod("_draw", F.lit(PARTS_PER_LABEL))), (label,)):
        order = Window.partitionBy(*groups).orderBy("_draw", key)
        drawn = drawn.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= rows_per_label)
    return (
        drawn.select(key, label)
        .dropDuplicates([key])
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts of one logistic regression per column of ``y`` (0 or 1), by accelerated gradient."""
    n = len(x)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        probe = x.T @ (x @ probe)
        largest = float(np.linalg.norm(probe)) or 1.0
        probe /= largest
    rate = 1.0 / (0.3 * (largest / n + 1.0) + l2)
    weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
    bias = np.zeros(y.shape[1], np.float32)
    ahead, ahead_bias = weights, bias
    for step in range(steps):
        error = (sigmoid(x @ ahead + ahead_bias) - y).astype(np.float32)
        new = ahead - rate * (x.T @ error / n + l2 * ahead)
        new_bias = ahead_bias - rate * error.mean(axis=0)
        push = step / (step + 3.0)
        ahead = (new + push * (new - weights)).astype(np.float32)
        ahead_bias = (new_bias + push * (new_bias - bias)).astype(np.float32)
        weights, bias = new.astype(np.float32), new_bias.astype(np.float32)
    return weights, bias


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))
