"""Secret scans: credentials by their form, and random strings by their token count.

Three patterns find assigned passwords, access keys and long hexadecimal strings.
Beyond those, a long string is suspicious when a byte-pair vocabulary needs many
tokens for it: natural words and identifiers are made of frequent pieces, random
characters aren't. Digests of known length, UUIDs and strings without a digit are
left out first.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .word_hashing import runs

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Shortest string that the token test looks at.
LEAST_LENGTH = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
#: The whole string, its parts between slashes and equals signs, and those between any separators.
PARTS = [re.compile(rf"[{chars}]{{{LEAST_LENGTH},}}") for chars in ("A-Za-z0-9+/_=-", "A-Za-z0-9+_-", "A-Za-z0-9+")]
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST = re.compile(r"([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})")
#: How texts are split before their bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a ``.tiktoken`` file's content; built once in each worker."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def patterned(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the three patterns."""
    spans = []
    low = text.lower()
    if any(name in low for name in NAMES):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if any(len(word) >= LEAST_LENGTH for word in text.split()):
        spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
        spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return spans


def random_strings(text: str, tokens: tiktoken.Encoding, most_chars_per_token: float) -> list[tuple[str, int, int]]:
    """Spans of long strings that need more tokens than words or identifiers do."""
    if not any(len(word) >= LEAST_LENGTH for word in text.split()):
        return []
    def suspicious(part: str) -> bool:
        return (bool(re.search("[0-9]", part) and re.search("[A-Za-z]", part)) and not UUID.fullmatch(part) and not DIGEST.fullmatch(part)
                and len(part) < most_chars_per_token * len(tokens.encode_ordinary(part)))

    found = []
    for run in CANDIDATE.finditer(text):
        covered = bytearray(len(run[0]))
        # Ordinary words of a path or name can hide a random part, so smaller and smaller parts are tried.
        for parts in PARTS:
            for m in parts.finditer(text, run.start(), run.end()):
                here = slice(m.start() - run.start(), m.end() - run.start())
                if not any(covered[here]) and suspicious(m[0]):
                    found.append(("random", m.start(), m.end()))
                    covered[here] = b"\1" * len(m[0])
    return sorted(found, key=lambda x: x[1])


def beside(spans: list[tuple[str, int, int]], others: list[tuple[str, int, int]], size: int) -> list[tuple[str, int, int]]:
    """The ``spans`` of a text of ``size`` characters that overlap none of the ``others``."""
    if not spans or not others:
        return spans
    covered = bytearray(size)
    for _, start, end in others:
        covered[start:end] = b"\1" * (end - start)
    return [x for x in spans if not any(covered[x[1] : x[2]])]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    order = {kind: i for i, kind in enumerate(KINDS)}
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], order.get(x[0], len(order)), x[2])))


def find_secrets(docs: DataFrame, vocabulary: str | None = None, most_chars_per_token: float = 2.2) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text): counts per kind and all spans.

    Positions are code points of the whole text, ends exclusive; a null text is empty and
    repeated rows are scanned each. ``random`` spans that overlap a patterned one are left
    out, since that one already covers the string. ``vocabulary`` is the path of a
    ``.tiktoken`` file on the machine that plans the job and defaults to
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``; its content, whose size is
    fixed, travels to the tasks.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks.value)
        for batch in runs(batches):
            found = []
            for text in batch.column("text").to_pylist():
                base = patterned(text or "")
                more = beside(random_strings(text or "", tokens, most_chars_per_token), base, len(text or ""))
                found.append((base, more))
            counts = [pa.array([sum(k == kind for k, _, _ in base) for base, _ in found], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *counts, pa.array([len(more) for _, more in found], pa.int64()),
                pa.array([hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found]),
                pa.array([_joined(base + more) for base, more in found]),
            ], names=["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def documents_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, folder, "documents"))
