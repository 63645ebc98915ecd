"""Secrets in texts, also below layers of encoding.

Each text starts a worklist of layers.  A layer is searched for credential
assignments, access keys and long hexadecimal runs; then its URL and Unicode
escapes are resolved, its base64 runs decoded and packed data unpacked, and what
comes out is a new layer, searched in turn.  A layer seen before in the same text is
not searched again, so the work ends; its finds are reported at each place that
encodes it.  Every find is reported at the characters of the original text that
encode it.

Secrets are ASCII, so decoded bytes are read as Latin-1, whatever else they hold.
Texts are scanned whole.  Unpacked data is read piece by piece, so a small text
that unpacks to a huge one takes time but not memory.  A null or empty text has
no finds.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import string
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from driftkit.llm.workers import returns_memory

KINDS = ("assign", "access", "hex")
FINDS = "array<struct<kind string, start long, end long, depth int>>"
PIECE_BYTES = 4 << 20
PIECE_OVERLAP = 4096
READ_BYTES = 64 << 10

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
_DIGITS = frozenset(string.ascii_letters + string.digits + "+/_-")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_BREAK = re.compile(r"[ \t]*[\r\n][ \t\r\n]*")
_BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}+(?:{_BREAK.pattern}{_LINE.pattern})*+")
_UNPACKERS: dict[bytes, Callable] = {
    b"\x1f\x8b": lambda: zlib.decompressobj(31),
    b"\x78\x01": zlib.decompressobj,
    b"\x78\x5e": zlib.decompressobj,
    b"\x78\x9c": zlib.decompressobj,
    b"\x78\xda": zlib.decompressobj,
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ\x00": lzma.LZMADecompressor,
}
_PACKED = re.compile(b"|".join(map(re.escape, _UNPACKERS)))

Place = Callable[[int, int], tuple[int, int]]
Layer = tuple[str | bytes, Place]


def secrets_in(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets written plainly in a text."""
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 12:
                yield "assign", m.start(), m.end()
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= 18:
            yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _unescaped(text: str) -> Iterator[Layer]:
    """The text with its URL and Unicode escapes resolved, if it has any."""
    parts: list[str] = []
    marks: list[tuple[int, int, int]] = []  # (offset here, offset in text, characters there; 0: one for one)
    here = last = 0
    for m in _ESCAPES.finditer(text):
        run = m.group()
        if run[0] == "%":
            plain = bytes.fromhex(run.replace("%", "")).decode("latin-1")
            widths = [3] * len(plain)
        else:
            plain = "".join(chr(int(x, 16)) for x in run.split("\\u")[1:])
            widths = [6] * len(plain)
        marks.append((here, last, 0))
        parts.append(text[last : m.start()])
        here += m.start() - last
        at = m.start()
        for width in widths:
            marks.append((here, at, width))
            here += 1
            at += width
        parts.append(plain)
        last = m.end()
    if not parts:
        return
    marks.append((here, last, 0))
    parts.append(text[last:])
    offsets = [m[0] for m in marks]

    def char(i: int) -> tuple[int, int]:
        begins, at, width = marks[bisect_right(offsets, i) - 1]
        return (at, at + width) if width else (at + i - begins, at + i - begins + 1)

    yield "".join(parts), lambda start, end: (char(start)[0], char(end - 1)[1])


def _unpacked(data: bytes) -> Iterator[Layer]:
    """What packed streams anywhere in ``data`` hold, in overlapping pieces."""
    view, read = memoryview(data), 0
    for m in _PACKED.finditer(data):
        if m.start() < read:
            continue
        stream, at, tail, more = _UNPACKERS[m.group()](), m.start(), b"", True
        while more:
            piece = bytearray()
            while more and len(piece) < PIECE_BYTES:
                packed = getattr(stream, "unconsumed_tail", b"")
                if not packed and getattr(stream, "needs_input", True):
                    packed = view[at : at + READ_BYTES]
                    at += len(packed)
                try:
                    part = stream.decompress(packed, PIECE_BYTES - len(piece))
                    more = not stream.eof and bool(packed or part)
                except (zlib.error, OSError, lzma.LZMAError, EOFError):
                    part, more = b"", False
                piece += part
            if stream.eof:
                at = read = at - len(stream.unused_data)
            if piece:
                yield tail + piece, lambda start, end, whole=(m.start(), at): whole
            tail = bytes(piece[-PIECE_OVERLAP:])


def _first_line(text: str, start: int, least: int) -> int:
    """Where the base64 run at ``start`` begins, with shorter lines of it that end just before; not below ``least``."""
    while True:
        end = start
        while end > least and text[end - 1] in " \t\r\n":
            end -= 1
        before = end
        while before > least and text[before - 1] in _DIGITS:
            before -= 1
        if before == end or not _BREAK.fullmatch(text, end, start):
            return start
        start = before


def _decoded(text: str) -> Iterator[Layer]:
    """What the base64 runs of a text hold, read from each of four offsets, as other characters may precede it.

    Runs with only line breaks between them are one.  A find is placed at the
    whole lines of the run that encode it.
    """
    done = 0
    for m in _BASE64.finditer(text):
        lines = [n.span() for n in _LINE.finditer(text, _first_line(text, m.start(), done), m.end())]
        done = m.end()
        run = "".join(text[start:end] for start, end in lines).translate({45: 43, 95: 47})
        begins = [0, *accumulate(end - start for start, end in lines)]
        lines[-1] = (lines[-1][0], done + len(re.match("={0,2}", text[done : done + 2]).group()))
        for skip in range(4):
            used = len(run) - ((len(run) - skip) % 4 == 1)

            def place(start: int, end: int, skip: int = skip, begins: list = begins, lines: list = lines) -> tuple[int, int]:
                line = lambda byte_bits: lines[bisect_right(begins, skip + byte_bits // 6) - 1]
                return line(8 * start)[0], line(8 * end - 1)[1]

            yield base64.b64decode(run[skip:used] + "=" * ((skip - used) % 4)), place


def _digest(layer: str | bytes) -> bytes:
    """Tells layers apart, also a text from equal bytes, as only bytes are unpacked."""
    if isinstance(layer, str):
        return b"text" + hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest()
    return hashlib.sha256(layer).digest()


def _add(outer: dict[tuple[str, int, int], int], inner: dict[tuple[str, int, int], int], place: Place) -> None:
    """Adds the finds of an inner layer to those of the layer that encodes it."""
    for (kind, start, end), depth in list(inner.items()):
        find = (kind, *place(start, end))
        outer[find] = min(outer.get(find, depth + 1), depth + 1)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of all secrets, by start and kind; depth 0 is written plainly."""
    if not text:
        return []
    known: dict[bytes, dict[tuple[str, int, int], int]] = {}

    def searched(layer: str | bytes, digest: bytes) -> tuple[dict[tuple[str, int, int], int], Iterator[Layer]]:
        plain = layer if isinstance(layer, str) else layer.decode("latin-1")
        known[digest] = {find: 0 for find in secrets_in(plain)}
        return known[digest], chain(_unescaped(plain), _decoded(plain), () if layer is plain else _unpacked(layer))

    finds, below = searched(text, _digest(text))
    worklist = [(finds, below, None)]
    while worklist:
        outer, below, place = worklist[-1]
        layer = next(below, None)
        if layer is None:
            worklist.pop()
            if worklist:
                _add(worklist[-1][0], outer, place)
        elif (digest := _digest(layer[0])) in known:
            _add(outer, known[digest], layer[1])
        else:
            worklist.append((*searched(layer[0], digest), layer[1]))
    return sorted(((*find, depth) for find, depth in finds.items()), key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def mask(text: str | None, replacement: str = "[SECRET]") -> str | None:
    """The text with every secret, and whatever encodes one, replaced."""
    parts, done = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= done:
            parts += [text[done:start], replacement]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end, depth) in code points, end exclusive."""

    @F.pandas_udf(FINDS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "depth")
        return pd.Series([[dict(zip(names, f, strict=True)) for f in find_secrets(t)] for t in texts], dtype=object)

    return spans.asNondeterministic()(text)


def without_secrets(text: Column) -> Column:
    """The text with its secrets masked; null stays null."""

    @F.pandas_udf("string")
    @returns_memory
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([mask(t) for t in texts], dtype=object)

    return masked.asNondeterministic()(text)
