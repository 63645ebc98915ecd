r"""Conversations as token ids for training, with a mask of what the model learns.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and
another line break.  Both marks are reserved ids that no text can produce: role
and text are encoded separately as ordinary text and the marks are spliced in.
So that the decoded text stays readable too, a mark written in a text gets one
more backslash (``<|im_end|>`` becomes ``<|\im_end|>``), which reading takes off.

Turns are encoded where they lie, before any shuffle.  What is left for the task
that joins a conversation's turns is to put finished pieces one after another;
it holds a few million ids at most, so that a longer conversation gives several rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WRITTEN_MARK = re.compile(r"<\|(\\*im_(?:start|end)\|>)")
ESCAPED_MARK = re.compile(r"<\|\\(\\*im_(?:start|end)\|>)")
LONG_STRETCH = re.compile(r"\s{2000}|\S{2000}")
IDS_PER_ROW = 4_000_000
NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def escape(text: str) -> str:
    return WRITTEN_MARK.sub(r"<|\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"<|\1", text)


def _head(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(head: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """Encoder of a file with one base64 token and its id a line; the marks get the next two free ids."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    free = max(tokens.values()) + 1
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={START: free, END: free + 1})


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ordinary text; stretches of thousands of blanks or of other characters are encoded in pieces."""
    if len(text) < 2000:
        return encoding.encode_ordinary(text)
    ends = [m.end() for m in LONG_STRETCH.finditer(text)]
    return [i for a, b in zip([0, *ends], [*ends, None], strict=True) for i in encoding.encode_ordinary(text[a:b])]


def _turns(
    batches: Iterable[pa.RecordBatch], ranks: bytes, learned: frozenset[str], small: np.dtype
) -> Iterator[pa.RecordBatch]:
    """The ids of every turn, as numbers of type ``small``, and from where to where they are learned."""
    encoding = _encoding(ranks)
    start, end = encoding.encode_single_token(START), encoding.encode_single_token(END)
    line_break = encoding.encode_ordinary("\n")
    heads: dict[str, list[int]] = {}
    for batch in batches:
        pieces, begins, stops = [], [], []
        for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
            role = role or ""
            if role not in heads:
                if len(heads) > 1000:
                    heads.clear()
                heads[role] = [start, *_encode(encoding, _head(role)), *line_break]
            ids = [*heads[role], *_encode(encoding, escape(text or "")), end, *line_break]
            pieces.append(np.array(ids, small).tobytes())
            begins.append(len(heads[role]) if role in learned else 0)
            stops.append(len(ids) - len(line_break) if role in learned else 0)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["turn"], pa.array(pieces, pa.binary()), pa.array(begins, pa.int32()), pa.array(stops, pa.int32())],
            ["conv_id", "turn", "piece", "begin", "stop"],
        )


def _rows(batches: list[pa.RecordBatch], part: int, small: np.dtype) -> pa.RecordBatch:
    """One row for each conversation of some turns; ``part`` numbers the first one's row."""
    turns = pa.Table.from_batches(batches)
    pieces = turns["piece"].to_pylist()
    sizes = np.array([len(p) // small.itemsize for p in pieces], np.int64)
    ids = np.frombuffer(b"".join(pieces), small).astype(np.int32)
    places = np.cumsum(sizes) - sizes
    edges = np.zeros(len(ids) + 1, np.int8)
    np.add.at(edges, places + turns["begin"].to_numpy(), 1)
    np.add.at(edges, places + turns["stop"].to_numpy(), -1)
    mask = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    names = turns["conv_id"].to_pylist()
    firsts = [i for i, name in enumerate(names) if not i or name != names[i - 1]]
    ends = pa.array(np.r_[places[firsts], len(ids)].astype(np.int32))
    parts = np.zeros(len(firsts), np.int32)
    parts[0] = part
    return pa.RecordBatch.from_arrays(
        [
            turns["conv_id"].combine_chunks().take(pa.array(firsts)),
            pa.array(parts),
            pa.ListArray.from_arrays(ends, pa.array(ids)),
            pa.ListArray.from_arrays(ends, pa.array(mask)),
        ],
        ["conv_id", "part", "ids", "learned"],
    )


def _joined(batches: Iterable[pa.RecordBatch], small: np.dtype) -> Iterator[pa.RecordBatch]:
    """Rows of the conversations whose sorted turns come in."""
    waiting: list[pa.RecordBatch] = []
    name: object = None
    size = part = 0
    for batch in batches:
        names = batch["conv_id"].to_pylist()
        if not names:
            continue
        if names[0] != name:
            if waiting:
                yield _rows(waiting, part, small)
            waiting, size, part = [], 0, 0
        name = names[-1]
        last = next((i + 1 for i in range(len(names) - 1, -1, -1) if names[i] != name), 0)
        if last:
            yield _rows([*waiting, batch.slice(0, last)], part, small)
            waiting, size, part = [], 0, 0
        waiting.append(batch.slice(last))
        size += sum(map(len, waiting[-1]["piece"].to_pylist())) // small.itemsize
        if size > IDS_PER_ROW:
            yield _rows(waiting, part, small)
            waiting, size, part = [], 0, part + 1
    if waiting:
        yield _rows(waiting, part, small)


def format_conversations(conversations: DataFrame, ranks: bytes, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, part, ids, learned) of ``conversations`` (conv_id, turn, role, text).

    ``ranks`` is a file of byte-pair tokens and their ids.  ``learned`` marks
    the ids of the texts of the given roles and of the marks that end them.  A
    conversation of more than about four million ids gives several rows,
    numbered by ``part`` and returned one after another.

    Turns without a number come last.  Turns of one number are all kept, in an
    order that depends on their content alone.  Null roles and texts count as
    empty, rows without conv_id as one conversation, and other columns are ignored.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    turn_type = conversations.schema["turn"].dataType.simpleString()
    small = np.dtype(np.uint16 if _encoding(ranks).n_vocab <= 2**16 else np.uint32)
    turns = conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        lambda batches: _turns(batches, ranks, frozenset(learned), small),
        f"conv_id {id_type}, turn {turn_type}, piece binary, begin int, stop int",
    )
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "piece")
        .mapInArrow(lambda batches: _joined(batches, small), f"conv_id {id_type}, part int, ids array<int>, learned array<boolean>")
    )


class _Reader:
    """Digests of one conversation, fed row by row."""

    def __init__(self) -> None:
        self.n_turns = self.n_chars = self.n_learned = 0
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, encoding: tiktoken.Encoding, ids: np.ndarray, learned: np.ndarray) -> None:
        start, end = encoding.encode_single_token(START), encoding.encode_single_token(END)
        self.n_chars += len(encoding.decode(ids.tolist()))
        for first, last in zip(np.flatnonzero(ids == start), np.flatnonzero(ids == end), strict=True):
            head, _, text = encoding.decode(ids[first + 1 : last].tolist()).partition("\n")
            self.turns.update(f"{_role(head)}\n{unescape(text)}\n".encode())
            self.n_turns += 1
        edges = np.flatnonzero(np.diff(learned.astype(np.int8), prepend=0, append=0))
        for first, last in edges.reshape(-1, 2):
            stretch = ids[first:last]
            text = unescape(encoding.decode(stretch[(stretch != start) & (stretch != end)].tolist()))
            self.learned.update(text.encode())
            self.n_learned += len(text)


def conversation_digests(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """What the rows of ``format_conversations`` say when read back, one row per conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` and ``loss_chars`` all text that is learned, and
    ``formatted_chars`` counts the characters of the decoded ids.  The rows must
    come as ``format_conversations`` returns them, all parts of a conversation
    one after another.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        done: list[tuple] = []
        name, reader = None, None

        def finished() -> tuple:
            return name, reader.n_turns, reader.turns.hexdigest(), reader.n_learned, reader.learned.hexdigest(), reader.n_chars

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c) for c in zip(*done, strict=True)]
            return pa.RecordBatch.from_arrays([columns[0].cast(names_type), *columns[1:]], NAMES)

        for batch in batches:
            names_type = batch["conv_id"].type
            for i, part in enumerate(batch["part"].to_pylist()):
                if not part:
                    if reader:
                        done.append(finished())
                    name, reader = batch["conv_id"][i].as_py(), _Reader()
                reader.add(
                    encoding,
                    batch["ids"][i].values.to_numpy(),
                    batch["learned"][i].values.to_numpy(zero_copy_only=False),
                )
            if done:
                yield rows()
                done.clear()
        if reader:
            done.append(finished())
            yield rows()

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        read,
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
