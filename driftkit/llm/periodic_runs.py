"""Finding stretches of a text that repeat themselves, by seeds on diagonals.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that is at least 12 words and two periods long, and that no
neighbouring word extends.  Every word of a run but the last q equals the word q
further on, so a run is a line on the diagonal of lag q, at least
``max(12 - q, q)`` words long.

Periods are searched in classes: below 12, then 12 to 23, 24 to 47 and so on.
Lines of a class are at least g words long (6, 12, 24, ...), so each holds a
g-gram that occurs again at the line's lag.  Pairs of such occurrences in one
document are the seeds.  Each is extended both ways unless an earlier line of
its lag already covers it.

Within a stretch like "ha ha ha" a g-gram occurs again and again at
distances of at most g/2.  Two such chains of occurrences can only line up from
the first of one of them, and inside a chain only neighbours are a smallest
period apart.  Other pairs are not formed, so their number grows with the
words, not with the square of a gram's occurrences, and no run is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SHORTEST = 12
WORD = re.compile(r"[^\x20\x09-\x0D]+")
CHARS_AT_ONCE = 4_000_000
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _ranks(codes: np.ndarray) -> np.ndarray:
    """Small numbers that are equal where the codes are."""
    order = np.argsort(codes)
    ordered = codes[order]
    ranks = np.zeros(len(codes), np.int64)
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ranks


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range its number, and each of its members, in a row."""
    sizes = np.maximum(last - first, 0)
    owner = np.repeat(np.arange(len(first)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]


def _seeds(places: np.ndarray, grams: np.ndarray, gram: int, lags: range, doc: np.ndarray, ends: np.ndarray):
    """Places and lags of equal grams of one document, and which places have a gram that occurs there again.

    ``places`` are the grams' first words, ``doc`` the document of each word
    and ``ends`` where each document ends.
    """
    total = len(doc)
    keys = np.sort(grams * total + places)
    at = keys % total
    again = (keys[1:] // total == keys[:-1] // total) & (doc[at[1:]] == doc[at[:-1]])
    step = np.diff(at)
    first = np.r_[True, ~(again & (step <= gram // 2))]
    chain = np.cumsum(first)

    near = again & (step < lags.stop)
    ahead = np.flatnonzero(first & np.r_[near, False])
    until = np.minimum(at[ahead] + lags.stop, ends[doc[at[ahead]]])
    base = keys[ahead] - at[ahead]
    one, other = _ranges(np.searchsorted(keys, keys[ahead] + lags.start), np.searchsorted(keys, base + until))
    pairs = [(ahead[one], other)]
    back = np.flatnonzero(first & np.r_[False, near])
    begins = np.r_[0, ends][doc[at[back]]]
    since = np.maximum(at[back] - lags.stop + 1, begins)
    base = keys[back] - at[back]
    one, other = _ranges(np.searchsorted(keys, base + since), np.searchsorted(keys, keys[back] - lags.start + 1))
    pairs.append((other, back[one]))

    left, right = (np.concatenate(side) for side in zip(*pairs, strict=True))
    useful = (chain[left] != chain[right]) | (right == left + 1)
    left, right = at[left[useful]], at[right[useful]]
    repeated = np.r_[again, False] | np.r_[False, again]
    return left, right - left, at[repeated], (keys // total)[repeated]


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many first entries of two equally long arrays are the same."""
    start, size = 0, 64
    while start < len(a):
        differs = a[start : start + size] != b[start : start + size]
        at = int(differs.argmax())
        if differs[at]:
            return start + at
        start, size = start + size, size * 2
    return len(a)


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of some documents, by start, then period.

    ``words`` holds a number for each word of all documents in a row, and
    ``ends`` where each document ends.  Starts count from the first document.
    """
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    if not len(words):
        return np.zeros((0, 3), np.int64)
    left = ends[doc] - np.arange(len(words))
    grams = words.astype(np.int64)
    lines: dict[tuple[int, int], int] = {}

    def joined(one: np.ndarray, other: np.ndarray, apart: int) -> np.ndarray:
        return _ranks(one[: len(one) - apart] * (int(other.max()) + 1) + other[apart:]) if len(one) > apart else one[:0]

    pairs = joined(grams, grams, 1)
    fours = joined(pairs, pairs, 2)
    sixes = joined(fours[: max(len(pairs) - 4, 0)], pairs[4:], 0) if len(pairs) > 4 else fours[:0]
    places = np.flatnonzero(left[: len(sixes)] >= 6)
    grams = sixes[places]
    gram, lags = 6, range(1, SHORTEST)
    while len(places):
        starts, apart, places, grams = _seeds(places, grams, gram, lags, doc, ends)
        order = np.lexsort((starts, apart))
        starts, apart = starts[order], apart[order]
        next_door = (np.diff(starts) <= 1) & (np.diff(apart) == 0) & (np.diff(doc[starts]) == 0)
        begins = np.r_[True, ~next_door][: len(starts)]
        lag, covered = 0, 0
        for start, distance in zip(starts[begins].tolist(), apart[begins].tolist(), strict=True):
            if distance != lag:
                lag, covered = distance, 0
            if start < covered:
                continue
            begin, end = int(ends[doc[start] - 1]) if doc[start] else 0, int(ends[doc[start]])
            covered = start + _equal(words[start : end - lag], words[start + lag : end])
            first = start - _equal(words[begin:start][::-1], words[begin + lag : start + lag][::-1])
            length = covered - first + lag
            if length >= max(SHORTEST, 2 * lag):
                lines[first, length] = min(lag, lines.get((first, length), lag))

        reached = np.full(len(words) + 1, -1, np.int64)
        reached[places] = grams
        places = places[left[places] >= 2 * gram]
        places = places[reached[places + gram] >= 0]
        grams = _ranks(reached[places] * (int(reached.max()) + 1) + reached[places + gram])
        gram, lags = 2 * gram, range(2 * gram, 4 * gram)
    found = [(start, length, period) for (start, length), period in lines.items()]
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _text_runs(texts: list[str | None]) -> tuple[pa.Array, list[int], list[str]]:
    """Runs, number of words and text without repeats of every text."""
    cut = [WORD.findall(t) if t else [] for t in texts]
    ends = np.cumsum([len(words) for words in cut], dtype=np.int64)
    flat = np.array([w for words in cut for w in words], object)
    runs = find_runs(pd.factorize(flat)[0] if len(flat) else np.zeros(0, np.int64), ends)
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    begins = np.r_[0, ends][owner]
    edges = np.zeros(len(flat) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    repeating = set(owner.tolist())
    collapsed = [
        " ".join(flat[end - len(words) : end][kept[end - len(words) : end]] if i in repeating else words)
        for i, (words, end) in enumerate(zip(cut, ends.tolist(), strict=True))
    ]
    rows = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - begins), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUNS_TYPE.value_type)
    )
    places = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(places), rows), [len(words) for words in cut], collapsed


def document_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``documents`` (doc_id, text).

    ``runs`` lists (start, length, period) in words, by start, then period.
    ``collapsed`` is the text with one period left of every run, its words
    joined by single blanks.  Null and empty texts have no words and no runs.
    Repeated rows each give a row; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < len(batch):
                texts: list[str | None] = []
                chars = 0
                while start + len(texts) < len(batch) and chars < CHARS_AT_ONCE:
                    texts.append(batch["text"][start + len(texts)].as_py())
                    chars += len(texts[-1] or "")
                runs, sizes, collapsed = _text_runs(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), pa.array(sizes, pa.int64()), runs, pa.array(collapsed, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )
                start += len(texts)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        search,
        f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
