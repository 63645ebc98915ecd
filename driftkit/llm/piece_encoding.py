"""Encoding texts as ids of a SentencePiece vocabulary, and decoding them.

Blanks become marks, and a text is cut before each run of marks, so every cut
piece is a marked word.  The distinct marked words of a batch are sorted, which
is the order of a depth-first walk through their trie: each word goes on from
the forward states of the characters it shares with the one before, and only
new characters are searched.

The pieces' trie has links from each node to the node of its longest proper
suffix (Aho and Corasick), so one node stands for all pieces begun so far, and
one step per character finds every piece that ends there.

The state of a prefix is its best segmentation's last piece.  For a unigram
vocabulary that is the one with the highest sum of scores.  For a vocabulary of
merges it is the only piece that merging would leave next to the piece before
it, so ids equal those of the merge algorithm.

Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from driftkit.llm.workers import returns_memory

MARK = "▁"
NEVER = -np.inf
TEXTS_AT_ONCE = 1024
CHARS_AT_ONCE = 2_000_000
WORDS_KEPT = 600_000


class Vocabulary:
    """Pieces of a model and the search for the best segmentation of words."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(i) for i in range(len(processor))]
        plain = [i for i in range(len(names)) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {i: processor.get_score(i) for i in plain}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(MARK in name.lstrip(MARK) for name in self.ids):
            raise ValueError("the vocabulary has pieces of several words; texts can't be cut into words for it")
        self.merges = all(score == int(score) for score in self.scores.values())
        self.bytes = [names[i].replace(MARK, " ").encode() if i in self.scores else b"" for i in range(len(names))]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.names = names
        self.sizes = [*map(len, names), 1]
        self.ranks = {name: self.scores[i] for name, i in self.ids.items()}
        self.histories: dict[int, list[tuple[float, str, str]]] = {}
        self.neighbours: list[dict[int, bool]] = [{} for _ in names]
        self._link()

    def _link(self) -> None:
        """Build the trie: per node its next nodes, its suffix node, and the pieces that end there, longest first."""
        self.steps: list[dict[str, int]] = [{}]
        own = [-1]
        for name, i in self.ids.items():
            node = 0
            for char in name:
                following = self.steps[node].get(char)
                if following is None:
                    following = self.steps[node][char] = len(own)
                    self.steps.append({})
                    own.append(-1)
                node = following
            own[node] = i
        self.suffix = [0] * len(own)
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(own)
        level = [0]
        while level:
            below = []
            for node in level:
                for char, following in self.steps[node].items():
                    suffix = self.suffix[following] = self._step(self.suffix[node], char) if node else 0
                    piece = own[following]
                    self.ending[following] = (((self.sizes[piece], piece),) if piece >= 0 else ()) + self.ending[suffix]
                    below.append(following)
            level = below

    def _step(self, node: int, char: str) -> int:
        """The node of the longest suffix, after one more character, that begins a piece."""
        while not (following := self.steps[node].get(char, 0)) and node:
            node = self.suffix[node]
        return following

    def _history(self, piece: int) -> list[tuple[float, str, str]]:
        """How merging builds a piece from its characters: each merge's score, and the first and last part before it.

        Neighbours merge best score first, and leftmost of equal ones.  The last
        entry is the whole piece, which merges no more; a piece that merging
        never builds has no entries.
        """
        known = self.histories.get(piece)
        if known is None:
            parts, known = list(self.names[piece]), []
            while True:
                ranks = [self.ranks.get(a + b, NEVER) for a, b in pairwise(parts)]
                best = max(ranks, default=NEVER)
                known.append((best, parts[0], parts[-1]))
                if best == NEVER:
                    break
                at = ranks.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self.histories[piece] = known if len(parts) == 1 else []
        return known

    def _stay_apart(self, before: int, piece: int) -> bool:
        """Whether merging builds both pieces before it would merge across their border."""
        left, right = self._history(before), self._history(piece)
        if not (left and right):
            return False
        i = j = 0
        while True:
            (merge_left, _, end), (merge_right, begin, _) = left[i], right[j]
            across = self.ranks.get(end + begin, NEVER)
            best = max(merge_left, across, merge_right)
            if best == NEVER:
                return True
            if merge_left == best:
                i += 1
            elif across == best:
                return False
            else:
                j += 1

    def _fits(self, before: int, piece: int) -> bool:
        """Whether merging leaves these two pieces side by side; ``before`` is -1 at a start."""
        known = self._stay_apart(before, piece) if before >= 0 else bool(self._history(piece))
        self.neighbours[piece][before] = known
        return known

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Ids of each of the sorted, distinct words.

        ``last``, ``total`` and ``nodes`` hold the state after each character of
        the current word: the last piece (-1: none), the sum of scores (not
        kept for merges) and the trie's node.
        """
        steps, suffix, ending, sizes, neighbours = self.steps, self.suffix, self.ending, self.sizes, self.neighbours
        merges, scores = self.merges, self.scores
        last, total, nodes = [-1], [0.0], [0]
        previous = ""
        for word in words:
            shared = 0
            for a, b in zip(word, previous, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], total[shared + 1 :], nodes[shared + 1 :]
            node = nodes[-1]
            for char in word[shared:]:
                while not (following := steps[node].get(char, 0)) and node:
                    node = suffix[node]
                node = following
                best = -1
                if merges:
                    for size, piece in ending[node]:
                        before = last[-size]
                        fits = neighbours[piece].get(before)
                        if fits or (fits is None and self._fits(before, piece)):
                            best = piece
                            break
                else:
                    score = total[-1]
                    for size, piece in ending[node]:
                        reached = total[-size] + scores[piece]
                        if best < 0 or reached > score:
                            best, score = piece, reached
                    total.append(score)
                last.append(best)
                nodes.append(node)
            previous = word
            ids: list[int] = []
            end = len(word)
            while end:
                piece = last[end]
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids += [self.byte_ids[b] for b in reversed(word[end - 1].encode("utf-8", "replace"))]
                end -= sizes[piece]
            ids.reverse()
            yield ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the blank that encoding puts first."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


_GAP = re.compile("(?<=[^ ]) ")


def _words(texts: list[str]) -> pa.ListArray:
    """The words of each text with the blanks before them; the first has one more.  Empty texts are null."""
    cut: list[str | None] = []
    for text in texts:
        text = text.replace(MARK, " ")
        if text[:1] == " " or "  " in text:
            cut.append(_GAP.sub(f"{MARK} ", f" {text}"))
        else:
            cut.append(" " + text.replace(" ", f"{MARK} ") if text else None)
    return pc.split_pattern(pa.array(cut, pa.large_string()), MARK)


class Encoder:
    """Encodes batches of texts and keeps the words met so far, up to a limit."""

    def __init__(self, model: bytes, words_kept: int = WORDS_KEPT) -> None:
        self.vocabulary = Vocabulary(model)
        self.words_kept = words_kept
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text ends in it."""
        if len(self.numbers) > self.words_kept:
            self.forget()
        cut = _words(texts)
        coded = cut.flatten().dictionary_encode()
        words = pc.replace_substring(coded.dictionary, " ", MARK).to_numpy(zero_copy_only=False)
        new = sorted([w for w in words if w not in self.numbers])
        encoded = list(self.vocabulary.encode_sorted(new))
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(encoded), np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*map(len, encoded)], dtype=np.int64)])

        order = np.fromiter(map(self.numbers.__getitem__, words), np.int64)[coded.indices.to_numpy()]
        lengths = self.ends[order + 1] - self.ends[order]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        source = np.arange(ends[-1]) + np.repeat(self.ends[order] - ends[:-1], lengths)
        return self.flat[source], ends[np.cumsum([0, *pc.list_value_length(cut).fill_null(0).to_pylist()])]


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Slices of a few texts, or of one long text, with their offset."""
    group: list[str | None] = []
    size = start = 0
    for i, value in enumerate(texts):
        text = value.as_py()
        if group and (len(group) == TEXTS_AT_ONCE or size + len(text or "") > CHARS_AT_ONCE):
            yield start, group
            group, size, start = [], 0, i
        group.append(text)
        size += len(text or "")
    if group:
        yield start, group


def encode_documents(documents: DataFrame, model: bytes, words_kept: int = WORDS_KEPT) -> DataFrame:
    """(doc_id, n_tokens, token_ids, round_trip) for every row of ``documents`` (doc_id, text).

    ``model`` is the content of a SentencePiece model file.  ``round_trip`` says
    whether decoding gives back the text; it is false for texts that hold the
    mark itself.  Null and empty texts have no ids.  ``words_kept`` bounds the words
    that a task remembers: fewer take less memory and more time, for the same ids.
    """

    @returns_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model, words_kept)
        for batch in batches:
            for start, texts in _groups(batch["text"]):
                ids, ends = encoder.encode([t or "" for t in texts])
                back = [
                    encoder.vocabulary.decode(ids[a:b].tolist()) == (t or "")
                    for a, b, t in zip(ends[:-1].tolist(), ends[1:].tolist(), texts, strict=True)
                ]
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), pa.array(np.diff(ends), pa.int64()), tokens, pa.array(back)],
                    ["doc_id", "n_tokens", "token_ids", "round_trip"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"
    )
