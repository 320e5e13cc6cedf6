"""Counts over whole texts, one narrow row per document, for filters and classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .word_hashing import Texts, mix, runs, windows

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?;:()[]{}=_/\\+~^@\""
#: Words in a window whose repetition counts.
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_marks", "n_same_next"]


def _flags(chars: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(chars)] = True
    return flags


_SYMBOL, _MARK, _UPPER = _flags(SYMBOLS), _flags(MARKS), _flags(bytes(range(65, 91)))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text of an array."""
    t = Texts(texts)
    n, words, first = len(texts), t.words(), t.first_word
    owner = np.repeat(np.arange(n), np.diff(first))
    salt = mix(np.arange(n, dtype=np.uint64))

    # Lines that hold a word and equal an earlier line of their text.
    breaks = np.flatnonzero(t.bytes == 10)
    starts = np.unique(np.concatenate([t.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(t.bytes)]
    ends = np.minimum(np.append(starts[1:], len(t.bytes)), np.append(breaks, len(t.bytes))[np.searchsorted(breaks, starts)])
    filled = np.concatenate([[0], np.cumsum(t.filled)])
    some = filled[ends] > filled[starts]
    starts, ends = starts[some], ends[some]
    line_owner = np.searchsorted(t.offsets, starts, side="right") - 1
    lines = t.hashes(starts, ends) ^ salt[line_owner]
    distinct = np.bincount(line_owner[np.unique(lines, return_index=True)[1]], minlength=n)

    # Words inside windows that occur twice or more in their text.
    spans = windows(words, WINDOW)
    inside = owner[: len(spans)] == owner[WINDOW - 1 :]
    at = np.flatnonzero(inside)
    at = at[_repeated(spans[at] ^ salt[owner[at]])]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + WINDOW, -1)
    repeated = np.cumsum(edge[:-1]) > 0

    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    return {
        "n_words": np.diff(first),
        "word_chars": t.count(t.filled & ((t.bytes & 0xC0) != 0x80)),
        "n_symbols": t.count(_SYMBOL[t.bytes]),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - distinct,
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
        "n_upper": t.count(_UPPER[t.bytes]),
        "n_marks": t.count(_MARK[t.bytes]),
        "n_same_next": np.bincount(owner[same], minlength=n),
    }


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts of its column ``text`` as longs.

    A null text counts as empty. Rows keep their order and partitions; nothing is shuffled.
    """
    kept = docs.select(*keep, "text")
    names = [f"kept_{i}" for i in range(len(keep))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            counts = count_texts(batch.column("text"))
            columns = [batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(counts[c], pa.int64()) for c in COUNTS], names=names + COUNTS)

    types = [kept.schema[i].dataType.simpleString() for i in range(len(keep))]
    schema = ", ".join([f"{n} {t}" for n, t in zip(names, types)] + [f"{c} long" for c in COUNTS])
    return kept.toDF(*names, "text").mapInArrow(count, schema).toDF(*keep, *COUNTS)
