"""Packing token sequences: pieces of documents share sequences of a fixed length, with little padding.

Longer documents are cut into full sequences and one remainder. The remainders are placed by
shortest-pack-first over the histogram of lengths. Lengths are taken longest first, and each
goes to the pack with the most room if it fits there. All packs of the same contents are one
pattern with a count, so the work depends on the number of lengths and not on that of
documents. Pieces of one length are interchangeable. A piece's rank among them therefore tells
its pattern, its sequence and its place there, by one join with a table of rank ranges.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import keyed_scan
from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table
from .secret_scan import encoding
from .word_hashing import SPACES, runs

SEQUENCE_LENGTH = 2048
#: Token that ends every document.
END = 1
#: Bytes of texts whose words are encoded at once.
BATCH_BYTES = 16 << 20


def plan_packs(lengths: dict[int, int], size: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how many packs follow each, for a histogram of lengths up to ``size``.

    New packs are opened only for a length that fits nowhere, and no more than the tokens still
    to be placed would fill.
    """
    room: dict[int, Counter] = defaultdict(Counter)
    tokens = sum(length * n for length, n in lengths.items())
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            widest = max(room, default=0)
            if widest < length:
                opened = min(left, -(-tokens // size))
                room[size - length][(length,)] += opened
                left, tokens = left - opened, tokens - opened * length
                continue
            pattern, packs = next(iter(room[widest].items()))
            placed = min(left, packs)
            tokens -= placed * length
            room[widest][pattern] -= placed
            room[widest] = +room[widest]
            if not room[widest]:
                del room[widest]
            room[widest - length][(*pattern, length)] += placed
            left -= placed
    return [(pattern, packs) for space in sorted(room) for pattern, packs in room[space].items()]


def pack(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = ("doc_id", "start"), size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is 1 to ``size``.

    Columns of these names are replaced. Pieces that agree in ``order`` are placed each.
    Sequences are numbered from 0 and filled without gaps from their start.
    """
    spark = pieces.sparkSession
    ranked = keyed_scan(pieces.drop("sequence_id", "offset"), length, order, row_number="_rank")
    # One count for each possible length.
    counts = {r[length]: r["count"] for r in pieces.groupBy(length).count().collect()}
    slots, taken, sequences = [], Counter(), 0
    for pattern, packs in plan_packs(counts, size):
        offset = 0
        for part in pattern:
            slots.append((part, taken[part], taken[part] + packs, sequences, offset))
            taken[part] += packs
            offset += part
        sequences += packs
    # The table of rank ranges is as long as the patterns, which the number of lengths bounds.
    table = spark.createDataFrame(slots, "_length int, _from long, _to long, _sequence long, offset long")
    inside = (F.col(length) == F.col("_length")) & (F.col("_rank") > F.col("_from")) & (F.col("_rank") <= F.col("_to"))
    placed = ranked.join(F.broadcast(table), inside).withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from") - 1)
    return placed.drop("_rank", "_length", "_from", "_to", "_sequence")


def tokenizer_file(path: str | None = None) -> str:
    """The rank file at ``path``, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the vocabulary surely starts a new token: at texts, and at white space behind another character.

    Behind characters that may be white space beyond ASCII nothing is cut, as they would join it.
    """
    filled = ~SPACES[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = filled[:-1] & ~filled[1:]
    starts[2:-1] &= data[:-2] != 0xC2
    starts[3:-1] &= ~np.isin(data[:-3], (0xE1, 0xE2, 0xE3))
    starts[offsets] = True
    starts[-1] = False
    return np.flatnonzero(starts)


def encode_words(words: pa.Array, tokens: tiktoken.Encoding, widths: np.ndarray) -> pa.Array:
    """Ids of distinct words as little-endian 32-bit numbers; ``widths`` has the bytes of each token.

    Words that start with white space and end otherwise are encoded as one text, since no token
    reaches from one into the next. The bytes of the tokens tell the words apart again.
    """
    joined = pc.match_substring_regex(words, r"(?s)^[ \t-\r].*[!-~]$").to_numpy(zero_copy_only=False)
    ids = np.array(tokens.encode_ordinary("".join(words.filter(pa.array(joined)).to_pylist())), np.uint32)
    ends = np.cumsum(pc.binary_length(words).to_numpy()[joined])
    cuts = np.append(0, np.searchsorted(np.cumsum(widths[ids]), ends, side="right")).astype(np.int64) * 4
    together = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
    alone = pa.array([np.array(tokens.encode_ordinary(word), np.uint32).tobytes() for word in words.filter(pa.array(~joined)).to_pylist()], pa.large_binary())
    order = np.empty(len(words), np.int64)
    order[np.append(np.flatnonzero(joined), np.flatnonzero(~joined))] = np.arange(len(words))
    return pa.concat_arrays([together, alone]).take(pa.array(order))


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_BYTES``, so that frequent words are encoded once for many texts."""
    held, size = [], 0
    for batch in runs(batches):
        held.append(batch)
        size += batch.nbytes
        if size >= BATCH_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def tokenize(docs: DataFrame, ranks: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, ``start`` in its document, ``length``, ``ids`` and ``doc_tokens``.

    ``ids`` are little-endian 32-bit numbers. Every document ends with the token ``END``, also
    null and empty ones, which have no other. Repeated rows give pieces each.
    """
    with open(ranks, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(shared.value)
        widths = np.array([len(tokens.decode_single_token_bytes(i)) for i in range(tokens.n_vocab)])
        for batch in gathered(batches):
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            starts = word_starts(body, offsets)
            words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(body)).astype(np.int64)), pa.py_buffer(body)]).dictionary_encode()
            ids = encode_words(words.dictionary, tokens, widths).take(words.indices)
            # Bytes of ids up to the end of each text.
            sums = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64))
            ends = sums[np.searchsorted(starts, offsets)].tolist()
            data = ids.buffers()[2].to_pybytes() if ends[-1] else b""
            rows = {"doc_id": [], "start": [], "length": [], "ids": [], "doc_tokens": []}
            for i, (first, last) in enumerate(zip(ends, ends[1:])):
                whole = data[first:last] + END.to_bytes(4, "little")
                for start in range(0, len(whole), 4 * size):
                    part = whole[start : start + 4 * size]
                    for name, value in zip(rows, (i, start // 4, len(part) // 4, part, len(whole) // 4)):
                        rows[name].append(value)
            owners = batch.column("doc_id").take(pa.array(rows.pop("doc_id"), pa.int64()))
            yield pa.RecordBatch.from_arrays([owners, *[pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in rows.items()]], names=["doc_id", *rows])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``ids``, as little-endian 32-bit numbers, from packed pieces that still hold theirs."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(ordered, F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = tokenize(read_table(spark, folder, "documents"), tokenizer_file())
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stage(checked, scratch_path(spark, "token-pieces"))).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
