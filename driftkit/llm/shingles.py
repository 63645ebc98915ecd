"""Hashed word shingles of whole texts.

Words are runs of characters other than blanks and the control characters tab
to carriage return, with A-Z in lower case.  A text's set holds a 64-bit hash
for each distinct run of five words, or one for all its words if they are
fewer; without words it is empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WORDS = 5
BATCH_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; ``data`` ends with a blank."""
    raw = np.frombuffer(data, np.uint8)
    blank = _BLANK[raw]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(raw) and not blank[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw)), out=sums[1:])
    return starts, _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw))[starts])


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text, in order."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER) + b" "
        if group and size + len(data) > BATCH_BYTES:
            yield from _sets(group)
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield from _sets(group)


def set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(_mixed(_mixed(shingles).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def _sets(group: list[bytes]) -> Iterator[np.ndarray]:
    starts, words = _word_hashes(b"".join(group))
    limits = np.searchsorted(starts, np.cumsum([0, *map(len, group)]))
    runs = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for place, factor in enumerate(_PLACES):
        runs += words[place : place + len(runs)] * factor
    runs = _mixed(runs)
    for first, last in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
        if last - first >= WORDS:
            found = np.sort(runs[first : last - WORDS + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif last > first:
            few = words[first:last]
            yield _mixed((few * _PLACES[: len(few)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(few)))
        else:
            yield np.zeros(0, np.uint64)
