"""Word boundaries and 64-bit word hashes of many texts at once.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. All texts of
an Arrow batch are handled in one pass of array operations over their UTF-8
bytes, so the cost per word does not depend on the Python interpreter. Hashes
depend only on the bytes and are equal on every machine. Two different words
share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are processed in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32


def _power(step: np.uint64, n: int) -> np.ndarray:
    """step**0 .. step**(n-1) modulo 2**64, kept between calls."""
    known = _powers.get(int(step))
    if known is None or len(known) < n:
        known = np.full(max(n, RUN_BYTES + 1), step, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * RUN_BYTES:
            _powers[int(step)] = known
    return known[:n]


class Texts:
    """The bytes, words and word hashes of some texts; text ``i`` owns the words
    ``first_word[i]`` to ``first_word[i + 1]``."""

    def __init__(self, texts: pa.Array, ignore_case: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        self.bytes = np.frombuffer(body, np.uint8)[ends[0] : ends[-1]] if body and ends[-1] > ends[0] else np.zeros(0, np.uint8)
        self.offsets = ends - ends[0]
        n = len(self.bytes)
        filled = ~SPACES[self.bytes]
        opens = np.zeros(n + 1, bool)
        opens[self.offsets] = True
        before = np.ones(n, bool)
        before[1:] = ~filled[:-1]
        self.starts = np.flatnonzero(filled & (before | opens[:-1]))
        after = np.ones(n, bool)
        after[:-1] = ~filled[1:]
        self.ends = np.flatnonzero(filled & (after | opens[1:])) + 1
        self.first_word = np.searchsorted(self.starts, self.offsets)
        values = _BYTE_VALUES[_LOWERED] if ignore_case else _BYTE_VALUES
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[self.bytes] * _power(_STEP, n), out=self._sums[1:])
        self.filled = filled

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        inverse = _power(_STEP_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _STEP + hashes[k : k + n]
    return mix(total)


def runs(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches where their texts reach ``RUN_BYTES``, which bounds the memory of a step."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // RUN_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
