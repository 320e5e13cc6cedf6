"""SentencePiece encoding and decoding through a lattice of pieces.

A text is cut into words: runs of spaces, written as ``▁``, with the characters that
follow. Pieces never reach across a word, so a task encodes each distinct word once:

1. The substrings of many words at once, up to the longest piece, are matched with the
   table of pieces by array operations. What is found are the edges of the words' lattices.
2. The edges are grouped by word and folded into the word's pieces. For vocabularies of
   type BPE the fold merges the best-ranked edge first, since the best-scoring path
   (Viterbi) gives other ids there than the vocabulary was made for.
3. Documents look their words up in a dictionary of limited size, which ends with the task.

Texts stay where they lie: nothing is shuffled, and only the table of pieces, whose size
the vocabulary file sets, is sent to the tasks.

Characters without a piece become bytes, so any text can be restored from its ids. A
``▁`` in a text counts as a space.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .word_hashing import runs

SPACE = "▁"
WORD = f"{SPACE}+[^{SPACE}]*"
#: A task forgets the words it has encoded when they are more than these.
HELD_WORDS = 100_000
#: Words whose lattices are built at once.
LATTICE_WORDS = 10_000
#: Characters of a word that is folded together with others.
SHORT = 48
LENGTH_BITS, RANK_BITS, CODE_BITS = 8, 24, 21
NO_EDGE = 1 << RANK_BITS


class Pieces:
    """The pieces of a BPE vocabulary with byte fallback, small enough for every task."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.texts = {i: model.id_to_piece(i) for i in usual}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.texts.values()):
            raise ValueError(f"{path} has pieces that reach across words")
        self.characters = {piece: i for i, piece in self.texts.items() if len(piece) == 1}
        #: Ids of longer pieces, best score first.
        self.ranked = sorted((i for i in usual if len(self.texts[i]) > 1), key=lambda i: (-model.get_score(i), i))
        self.longest = max(map(len, self.texts.values()))
        self.data = {i: piece.encode() for i, piece in self.texts.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        if self.longest >= 1 << LENGTH_BITS or len(self.ranked) >= 1 << RANK_BITS:
            raise ValueError(f"{path} has too long or too many pieces")
        self._grow()

    def _grow(self) -> None:
        """Arrays of the tree of all beginnings of pieces. Node ``i + 1`` is reached by ``steps[i]``: the node before it and a character."""
        level, nodes, ranks = {"": 0}, [], {self.texts[i]: rank for rank, i in enumerate(self.ranked)}
        beginnings = {piece[:end] for piece in ranks for end in range(1, len(piece) + 1)}
        # Nodes are numbered by the order of their steps, which begin with the number of a shorter beginning.
        for length in range(1, self.longest + 1):
            step = sorted(((level[text[:-1]] << CODE_BITS) + ord(text[-1]), text) for text in beginnings if len(text) == length)
            level = {text: len(nodes) + i + 1 for i, (_, text) in enumerate(step)}
            nodes += step
        self.steps = np.array([key for key, _ in nodes], np.int64)
        self.ranks = np.array([-1, *(ranks.get(text, -1) for _, text in nodes)], np.int64)
        self.ranked_ids = np.array(self.ranked, np.int64)
        self.byte_ids = np.array([self.bytes[b] for b in range(256)], np.int32)
        self.letters = np.array(sorted((ord(letter), i) for letter, i in self.characters.items()), np.int64).T.copy()

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts in front. Ids without a text are skipped."""
        data = b"".join([self.data.get(i, b"") for i in ids])
        return data.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def vocabulary(path: str | None = None) -> Pieces:
    """The vocabulary file at ``path``, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    return Pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def fold(word: str, edges: list[int], pieces: Pieces) -> list[int]:
    """Ids of a word: neighbours are merged while an edge covers them, best rank first, then from the left.

    An edge is one number: its start, then ``LENGTH_BITS`` bits for its length and ``RANK_BITS`` for its rank.
    """
    known = {edge >> RANK_BITS: edge & ((1 << RANK_BITS) - 1) for edge in edges}
    size = len(word)
    # End of the symbol that starts at a place (0: none does), and start of the one that ends there.
    ends, starts = [*range(1, size + 1), 0], [0, *range(size)]
    waiting = [(rank, place >> LENGTH_BITS, 2) for place, rank in known.items() if place & ((1 << LENGTH_BITS) - 1) == 2]
    heapify(waiting)
    while waiting:
        _, start, length = heappop(waiting)
        middle, end = ends[start], start + length
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two has been merged with another
        ends[start], ends[middle], starts[end] = end, 0, start
        for left, right in ((starts[start], end) if start else (0, 0), (start, ends[end])):
            rank = known.get((left << LENGTH_BITS) + right - left) if 0 < right - left < 1 << LENGTH_BITS else None
            if rank is not None:
                heappush(waiting, (rank, left, right - left))
    cuts = [0]
    while cuts[-1] < size:
        cuts.append(ends[cuts[-1]])
    ids = []
    for start, end in zip(cuts, cuts[1:]):
        if end - start > 1:
            ids.append(pieces.ranked[known[(start << LENGTH_BITS) + end - start]])
        elif word[start] in pieces.characters:
            ids.append(pieces.characters[word[start]])
        else:
            ids += [pieces.bytes[b] for b in word[start].encode()]
    return ids


def _edges(codes: np.ndarray, stops: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, starts and ranks of all substrings that are pieces of two or more characters.

    Substrings grow by one character at a time from every place at once, up to ``stops``, and
    those that no longer start any piece are dropped.
    """
    at, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
    for length in range(1, pieces.longest + 1):
        inside = at + length <= stops[at]
        at, node = at[inside], node[inside]
        keys = (node << CODE_BITS) + codes[at + length - 1]
        found = np.minimum(np.searchsorted(pieces.steps, keys), len(pieces.steps) - 1)
        known = pieces.steps[found] == keys
        at, node = at[known], found[known] + 1
        ranks = pieces.ranks[node]
        yield length, at[ranks >= 0], ranks[ranks >= 0]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def fold_long(word: str, pieces: Pieces) -> list[int]:
    """Ids of one word of any length."""
    edges = [((at << LENGTH_BITS) + length << RANK_BITS) + ranks for length, at, ranks in _edges(_codes(word), np.full(len(word), len(word)), pieces)]
    return fold(word, np.concatenate(edges).tolist(), pieces)


def fold_all(words: list[str], pieces: Pieces) -> list[bytes]:
    """Ids of many short words as 32-bit numbers: each round merges the best edge of every word, as ``fold`` does."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes, n = _codes("".join(words)), int(sizes.sum())
    first = np.cumsum(sizes) - sizes
    ranks = np.full((n, pieces.longest + 1), NO_EDGE, np.int64)
    for length, at, found in _edges(codes, np.repeat(first + sizes, sizes), pieces):
        ranks[at, length] = found
    # A symbol is known by its start. No edge reaches into the next word, so words need no borders here.
    ends, before, whole = np.append(np.arange(1, n + 1), n + pieces.longest + 1), np.arange(-1, n), np.ones(n, bool)

    def pair(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rank and start of the edge that would join two symbols."""
        length = end - start
        return (ranks[start, np.where(length <= pieces.longest, length, 0)] << 32) + start

    waiting = pair(np.arange(n), ends[ends[:-1]])
    while True:
        best = np.minimum.reduceat(waiting, first)
        start = best[best < NO_EDGE << 32] & 0xFFFFFFFF
        if not len(start):
            break
        middle = ends[start]
        end = ends[middle]
        ends[start], before[end], whole[middle], waiting[middle] = end, start, False, NO_EDGE << 32
        waiting[start] = pair(start, ends[end])
        follows = before[start] >= 0
        left = before[start][follows]
        waiting[left] = pair(left, end[follows])

    symbols = np.flatnonzero(whole)
    lengths = ends[symbols] - symbols
    place = np.minimum(np.searchsorted(pieces.letters[0], codes[symbols]), len(pieces.letters[0]) - 1)
    letters = np.where(pieces.letters[0][place] == codes[symbols], pieces.letters[1][place], -1)
    ids = np.where(lengths > 1, pieces.ranked_ids[np.where(lengths > 1, ranks[symbols, lengths], 0)], letters).astype(np.int32)
    # Characters that are no piece give an id for each byte.
    strange = codes[symbols[ids < 0]]
    widths = np.ones(len(symbols), np.int64)
    widths[ids < 0] += sum((strange >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
    single = np.repeat(ids < 0, widths)
    ids = np.repeat(ids, widths)
    ids[single] = pieces.byte_ids[np.frombuffer(strange.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
    cuts = (np.append(0, np.cumsum(widths))[np.searchsorted(symbols, np.append(first, n))] * 4).tolist()
    data = ids.tobytes()
    return [data[i:j] for i, j in zip(cuts, cuts[1:])]


def encode_words(words: list[str], pieces: Pieces) -> dict[str, bytes]:
    """Ids of distinct words as 32-bit numbers."""
    ids = {word: array("i", fold_long(word, pieces)).tobytes() for word in words if len(word) > SHORT}
    short = [word for word in words if len(word) <= SHORT]
    for i in range(0, len(short), LATTICE_WORDS):
        part = short[i : i + LATTICE_WORDS]
        ids |= zip(part, fold_all(part, pieces))
    return ids


def encode_documents(docs: DataFrame, pieces: Pieces, held_words: int = HELD_WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``ids``, ``n_tokens`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back. Null and empty texts have
    no ids. Repeated rows are encoded each.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        data = pa.array([pieces.data.get(i, b"") for i in range(max(pieces.data) + 1)], pa.binary())
        for batch in runs(batches):
            texts = [SPACE + text.replace(" ", SPACE) if text else "" for text in batch.column("text").to_pylist()]
            split = [re.findall(WORD, text) for text in texts]
            if len(known) > held_words:
                known = {}
            known |= encode_words(list(set(chain.from_iterable(split)).difference(known)), pieces)
            packed = [b"".join(map(known.__getitem__, words)) for words in split]
            sizes = np.array([len(p) // 4 for p in packed], np.int32)
            cuts = np.append(0, np.cumsum(sizes)).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            # The bytes of all pieces in a row are the texts again.
            decoded = data.take(ids)
            ends = np.append(0, np.cumsum(pc.binary_length(decoded).to_numpy(zero_copy_only=False), dtype=np.int64))[cuts]
            body = decoded.buffers()[2].to_pybytes() if len(ids) else b""
            restored = [body[i:j] == text.encode() for text, i, j in zip(texts, ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts), ids), pa.array(sizes), pa.array(restored)],
                                             names=["doc_id", "ids", "n_tokens", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, n_tokens int, restored boolean")


def decode_documents(tokens: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and ``text`` for rows of (doc_id, ids); null ids count as none."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([pieces.decode(ids or []) for ids in batch.column("ids").to_pylist()], pa.string())], names=["doc_id", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def documents_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(read_table(spark, folder, "documents"), vocabulary())
