"""Language identification for documents that may mix several languages.

Each language has a distribution over byte trigrams. A document's trigrams come from
a mixture of these. Expectation-maximisation estimates the share of each language;
a penalised likelihood then decides how many languages the document really has, so
that a few foreign words don't count as a second language.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .word_hashing import runs

UNDETERMINED = "und"
#: Trigrams share this many counters.
BINS = 1 << 16
#: Labelled documents per language that the trigram distributions are learned from, about.
TRAINING_ROWS = 2000
#: Likelihood, in units of log(number of trigrams), that another language has to add.
PENALTY = 4.0

# Letters keep their byte (A-Z in lower case), everything else becomes one kind of gap.
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def trigrams(text: str | None) -> np.ndarray:
    """Counter numbers of all trigrams of a text, gaps of any length counting as one character."""
    codes = _LETTERS[np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), np.uint8)]
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def learn(docs: DataFrame, rows_per_language: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (doc_id, text, lang) and their trigram probabilities.

    About ``rows_per_language`` documents of each language are used, picked by a hash of their ids.
    """
    labelled = docs.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(1.0)
    for lang, count in sizes.items():
        if count > rows_per_language:
            share = F.when(F.col("lang") == lang, F.lit(rows_per_language / count)).otherwise(share)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 11) / F.lit(float(1 << 53))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                totals.setdefault(lang, np.zeros(BINS, np.int64))
                totals[lang] += np.bincount(trigrams(text), minlength=BINS)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([v.tobytes() for v in totals.values()], pa.binary())], names=["lang", "counts"])

    # Few partitions, so that the driver receives a handful of count vectors for each language.
    sample = labelled.filter(place < share).select("lang", "text").coalesce(8)
    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    languages = sorted(totals)
    counts = np.array([totals[x] for x in languages], float).reshape(-1, BINS) + 0.02
    return languages, counts / counts.sum(1, keepdims=True)


def mixture(chances: np.ndarray, counts: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Shares of the languages whose trigram probabilities are the rows of ``chances``, and the log-likelihood.

    ``counts`` tells how often the text has each of these trigrams.
    """
    shares = np.full(len(chances), 1 / len(chances))
    n = counts.sum()
    if len(chances) > 1:
        for _ in range(steps):
            new = shares * (chances @ (counts / (shares @ chances))) / n
            done = np.abs(new - shares).max() < 1e-3
            shares = new
            if done:
                break
    return shares, float(counts @ np.log(shares @ chances))


def languages_of(chances: np.ndarray, counts: np.ndarray, penalty: float = PENALTY) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``chances`` that a document mixes, largest share first, and their shares."""
    order = np.argsort(-mixture(chances, counts)[0], kind="stable")
    cost = penalty * np.log(counts.sum() + 1)
    chosen, (shares, best) = order[:1], mixture(chances[order[:1]], counts)
    for k in range(2, len(order) + 1):
        more, likelihood = mixture(chances[order[:k]], counts)
        if likelihood < best + cost:
            break
        chosen, shares, best = order[:k], more, likelihood
    largest = np.argsort(-shares, kind="stable")
    return chosen[largest], shares[largest]


def identify_languages(docs: DataFrame, languages: list[str], chances: np.ndarray) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the text, 0 to 1) and ``lang_set`` to ``docs``.

    Only ``text`` is looked at. A null text and one without letters get ``und`` with
    score 0 and an empty set, as do all texts if no language was learned. Other columns stay
    as they are, except that earlier ones with the added names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_set")]
    names = [f"kept_{i}" for i in range(len(kept))]
    text_at = kept.index("text")
    model = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(chances.T, np.float32))  # its size is fixed by BINS and the languages

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, names[text_at]):
            found = []
            for text in batch.column(text_at).to_pylist():
                if not languages or not has_letter(text):
                    found.append((UNDETERMINED, 0.0, []))
                    continue
                # No more columns than trigrams are told apart, however long the text is.
                seen, counts = np.unique(trigrams(text), return_counts=True)
                chosen, shares = languages_of(np.ascontiguousarray(model.value[seen].T), counts.astype(np.float32))
                found.append((languages[chosen[0]], min(1.0, float(shares[0])), [languages[i] for i in chosen]))
            labels, scores, sets = zip(*found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string()))],
                                             names=[*names, "lang_pred", "score", "lang_set"])

    types = [docs.schema[c].dataType.simpleString() for c in kept]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types)) + ", lang_pred string, score double, lang_set array<string>"
    return docs.select(kept).toDF(*names).mapInArrow(identify, schema).toDF(*kept, "lang_pred", "score", "lang_set")


def held_out(doc_id: Column) -> Column:
    """One document in five is never learned from: the CRC-32 of its id, written as text, is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def documents_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    languages, chances = learn(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), languages, chances).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_set")
