"""How the vocabulary of each source differs from the other sources of its language.

A term counts if several documents of its language hold it. These kept terms, in the order of
their bytes, form a minimal acyclic transducer: an automaton that shares equal beginnings and
equal endings, and whose steps add up to a term's ordinal. The texts are then streamed through
it again, which counts kept terms only, and by number. Rare terms, which are most of any
vocabulary, are never counted by source. Ordinals also order terms of equal rank.

A transducer covers a limited range of terms. Tasks hold as many as fit in a given memory, and
the texts are read once for each such set. Usually that is once.

Divergence is a sum of ``(p - q)² / q`` over smoothed shares of terms, in whole billionths.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.windows import keyed_scan, top_n_per_group
from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table
from .word_hashing import runs

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
#: Terms of one transducer.
RANGE_TERMS = 100_000
#: Bytes of all transducers that a task holds at once.
HELD_BYTES = 128 << 20
#: Shares that are compared in one step: those of a range of terms in all sources of a language.
CELLS = 1 << 21

_LETTERS = np.ones(256, bool)
_LETTERS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[0x41:0x5B] += 32


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts, and the text that each is from.

    A term is a run of letters A to Z, which become lower-case, and characters beyond ASCII.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # A gap in front of each text and behind the last keeps their terms apart.
    inside = np.insert(_LETTERS[data], offsets, False)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.append(0, np.cumsum(ends - starts))
    body = _LOWERED[data][_LETTERS[data]]
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(body)])
    return terms.dictionary_encode(), np.searchsorted(offsets + np.arange(len(offsets)), starts, side="right") - 1


def document_counts(docs: DataFrame) -> DataFrame:
    """How many documents (``n``) of each language hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            terms, owner = split_terms(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            codes, n = terms.indices.to_numpy(), max(1, len(terms.dictionary))
            once = np.unique(owner * n + codes)
            held, counts = np.unique(langs.indices.to_numpy()[once // n] * np.int64(n) + once % n, return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(held // n)), terms.dictionary.take(pa.array(held % n)).cast(pa.string()), pa.array(counts)], names=["lang", "term", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))


def build_transducer(terms: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer of sorted terms. Its last state is the root.

    Step ``i`` leads from the state and byte in ``keys[i]`` (state * 256 + byte) to ``targets[i]``.
    The ``skips`` on the way to a term add up to the number of terms before it.
    """
    register: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[list] = [[False, []]]
    last = b""

    def freeze(depth: int) -> None:
        """Finish the states of the last term beyond ``depth``; a state like an earlier one becomes that one."""
        while len(path) > depth:
            final, steps = path.pop()
            state = register.setdefault((final, *steps), len(register))
            if state == len(sizes):
                sizes.append(final + sum(sizes[target] for _, target in steps))
            if path:
                path[-1][1].append((last[len(path) - 1], state))

    for term in terms:
        common = next((i for i, (a, b) in enumerate(zip(term, last)) if a != b), min(len(term), len(last)))
        freeze(common + 1)
        path += [[False, []] for _ in term[common:]]
        path[-1][0] = True
        last = term
    freeze(0)
    keys, targets, skips = [], [], []
    for state, (final, *steps) in enumerate(register):
        before = int(final)
        for byte, target in steps:
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(before)
            before += sizes[target]
    return {"keys": np.array(keys, np.int64), "targets": np.array(targets, np.int64), "skips": np.array(skips, np.int64), "finals": np.array([f for f, *_ in register], bool)}


class Transducers:
    """Several transducers of one or more languages, as one. Rows hold lang, first, base and the arrays' bytes."""

    def __init__(self, rows: list[dict]):
        self.ranges: dict[str, tuple[list[bytes], list[int]]] = {}
        parts, roots, bases, states = {name: [] for name in ("keys", "targets", "skips", "finals")}, [], [], 0
        for number, row in enumerate(sorted(rows, key=lambda r: (r["lang"], r["first"]))):
            firsts, numbers = self.ranges.setdefault(row["lang"], ([], []))
            firsts.append(row["first"])
            numbers.append(number)
            for name, shift in (("keys", states * 256), ("targets", states), ("skips", 0)):
                parts[name].append(np.frombuffer(row[name], np.int64) + shift)
            parts["finals"].append(np.frombuffer(row["finals"], bool))
            states += len(parts["finals"][-1])
            roots.append(states - 1)
            bases.append(row["base"])
        self.keys, self.targets, self.skips, self.finals = (np.concatenate(parts[name]) for name in parts)
        self.roots, self.bases = np.array(roots), np.array(bases)

    def ordinals(self, lang: str, terms: pa.Array) -> np.ndarray:
        """The ordinal of each term in its language, or -1."""
        found = np.full(len(terms), -1, np.int64)
        if lang not in self.ranges or not len(terms):
            return found
        firsts, numbers = self.ranges[lang]
        place = np.array([bisect_right(firsts, term) for term in terms.cast(pa.large_binary()).to_pylist()]) - 1
        bounds = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset : terms.offset + len(terms) + 1]
        data = np.frombuffer(terms.buffers()[2], np.uint8)
        left = np.flatnonzero(place >= 0)
        number = np.array(numbers)[place[left]]
        at, end, state, total = bounds[:-1][left], bounds[1:][left], self.roots[number], self.bases[number]
        while len(left):
            done = at == end
            final = done.copy()
            final[done] = self.finals[state[done]]
            found[left[final]] = total[final]
            left, at, end, state, total = (x[~done] for x in (left, at, end, state, total))
            keys = state * 256 + data[at]
            step = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[step] == keys
            step = step[known]
            left, at, end, total = left[known], at[known] + 1, end[known], total[known] + self.skips[step]
            state = self.targets[step]
        return found


def vocabulary(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The kept terms of each language with their ordinals from 0: lang, term, ordinal."""
    kept = document_counts(docs).filter(F.col("n") >= least).select("lang", "term")
    numbered = keyed_scan(kept, "lang", ["term"], row_number="ordinal")
    return numbered.select("lang", "term", (F.col("ordinal") - 1).cast("long").alias("ordinal"))


def transducers(terms: DataFrame, range_terms: int = RANGE_TERMS) -> DataFrame:
    """One row for each range of ``range_terms`` ordinals of a language."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("ordinal")
        ordered = table["term"].cast(pa.binary()).to_pylist()
        arrays = build_transducer(ordered)
        size = sum(array.nbytes for array in arrays.values())
        return pa.table({"lang": table["lang"][:1], "first": pa.array([ordered[0]], pa.binary()), "base": table["ordinal"][:1], "bytes": pa.array([size], pa.int64()),
                         **{name: pa.array([array.tobytes()], pa.binary()) for name, array in arrays.items()}})

    ranged = terms.groupBy("lang", F.expr(f"ordinal div {range_terms}").alias("part"))
    return ranged.applyInArrow(build, "lang string, first binary, base long, bytes long, keys binary, targets binary, skips binary, finals binary")


def term_counts(docs: DataFrame, built: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """How often (``n``) each source has each kept term: lang, source, ordinal, n. Absent terms have no row."""
    spark = docs.sparkSession

    def count(shared) -> DataFrame:
        def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Transducers(shared.value)
            for batch in runs(batches):
                terms, owner = split_terms(batch.column("text"))
                langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
                codes, n, width = terms.indices.to_numpy(), max(1, len(terms.dictionary)), len(sources.dictionary)
                group = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
                pairs, counts = np.unique(group[owner] * n + codes, return_counts=True)
                lang, source, code = pairs // n // width, pairs // n % width, pairs % n
                ordinals = np.full(len(pairs), -1, np.int64)
                for i, name in enumerate(langs.dictionary.to_pylist()):
                    here = np.flatnonzero(lang == i)
                    distinct, back = np.unique(code[here], return_inverse=True)
                    ordinals[here] = known.ordinals(name, terms.dictionary.take(pa.array(distinct)))[back]
                kept = ordinals >= 0
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[kept])), sources.dictionary.take(pa.array(source[kept])), pa.array(ordinals[kept]), pa.array(counts[kept])],
                                                 names=["lang", "source", "ordinal", "n"])
        return docs.select("lang", "source", "text").mapInArrow(stream, "lang string, source string, ordinal long, n long")

    counted = spark.createDataFrame([], "lang string, source string, ordinal long, n long")
    ranges = built.select("lang", "base", "bytes").orderBy("lang", "base").collect()
    while ranges:
        held, size = [], 0
        while ranges and (not held or size + ranges[0]["bytes"] <= held_bytes):
            held.append(ranges.pop(0))
            size += held[-1]["bytes"]
        low, high = (F.struct(F.lit(held[i]["lang"]).alias("lang"), F.lit(held[i]["base"]).cast("long").alias("base")) for i in (0, -1))
        between = F.struct("lang", "base").between(low, high)
        counted = counted.unionByName(count(spark.sparkContext.broadcast(built.filter(between).toArrow().to_pylist())))
    return counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _share(count: Column, total: Column) -> Column:
    """A smoothed share in whole billionths, exact for counts of any size."""
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_values(shares: DataFrame, sources: dict[str, tuple[list[str], list[int], int]]) -> DataFrame:
    """The summed distance between all sources of each language, from shares ``p`` of the terms that occur.

    A ``part`` holds the ordinals that make ``CELLS`` shares with all sources of the language. ``sources`` has the names, the shares of an absent term and the number of terms by language.
    """
    def compare(table: pa.Table) -> pa.Table:
        names, absent, size = sources[table["lang"][0].as_py()]
        width = max(1, CELLS // len(names))
        first = table["part"][0].as_py() * width
        held = np.repeat(np.array(absent, np.int64)[:, None], min(width, size - first), axis=1)
        number = {name: i for i, name in enumerate(names)}
        held[[number[name] for name in table["source"].to_pylist()], table["ordinal"].to_numpy() - first] = table["p"].to_numpy()
        values = np.stack([((p - held) ** 2 // held).sum(1) for p in held])
        n = len(names)
        return pa.table({"lang": table["lang"].slice(0, 1).take(pa.array(np.zeros(n * n, np.int64))), "source": np.repeat(names, n).tolist(), "item": names * n, "value": values.ravel()})

    compared = shares.select("lang", "part", "source", "ordinal", "p").groupBy("lang", "part").applyInArrow(compare, "lang string, source string, item string, value long")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, range_terms: int = RANGE_TERMS, held_bytes: int = HELD_BYTES) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) on every source of ``docs`` (text, lang, source).

    Part ``pair`` has the distance to each other source of the language; part ``term`` the
    ``top`` terms that the source uses more than its language does. Null values count as empty
    text. Repeated rows are documents each. A language without kept terms has distances of 0.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stage(vocabulary(docs, least), scratch_path(spark, "kept-terms"))
    built = stage(transducers(terms, range_terms), scratch_path(spark, "term-transducers"))
    counts = stage(term_counts(docs, built, held_bytes), scratch_path(spark, "term-counts"))

    # The result has a row for every pair of a language's sources, so a table of the sources is small beside it.
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    found = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["n", "terms"])
    groups = groups.withColumn("in_lang", F.sum("n").over(Window.partitionBy("lang"))).withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("n") + F.col("terms"))))
    groups = stage(groups, scratch_path(spark, "source-totals"))

    everywhere = F.sum("n").over(Window.partitionBy("lang", "ordinal"))
    part = F.expr(f"greatest(1, {CELLS} div count(*) over (partition by lang))")
    totals = groups.select("lang", "source", part.alias("width"), (F.col("n") + F.col("terms")).alias("total"), (F.col("in_lang") + F.col("terms")).alias("lang_total"))
    shares = counts.withColumn("everywhere", everywhere).join(F.broadcast(totals), ["lang", "source"]).select(
        "lang", "source", "ordinal", F.expr("ordinal div width").alias("part"), _share(F.col("n"), F.col("total")).alias("p"), _share(F.col("everywhere"), F.col("lang_total")).alias("q"))
    shares = stage(shares, scratch_path(spark, "term-shares"))

    above = shares.filter("p > q").select("lang", "source", "ordinal", _distance(F.col("p"), F.col("q")).alias("value"))
    best = top_n_per_group(above, ["lang", "source"], [F.desc("value"), F.asc("ordinal")], top)
    by_term = best.join(terms, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")

    sources: dict[str, tuple[list[str], list[int], int]] = {}
    for row in groups.filter("terms > 0").toLocalIterator():
        names, absent, _ = sources.setdefault(row["lang"], ([], [], row["terms"]))
        names.append(row["source"])
        absent.append(row["absent"])
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    distances = others.join(_pair_values(shares, sources), ["lang", "source", "item"], "left") if sources else others.withColumn("value", F.lit(0))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    by_pair = distances.withColumn("value", F.coalesce("value", F.lit(0)).cast("long")).select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.cast("int").alias("rank"))
    return by_pair.unionByName(by_term)


def documents_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all sources of the documents."""
    return audit_sources(read_table(spark, folder, "documents"))
