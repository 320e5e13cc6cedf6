"""N-gram Jaccard join: documents whose sets of word shingles are nearly equal.

The join is exact: two documents link if and only if their sets reach the similarity.
It avoids comparing documents one by one through groups and their tokens (a token is
the hash of a shingle):

1. Equal sets become one. Every set lists its smallest tokens, a little more than the
   part in which two linked sets may differ. Linked sets therefore share a known number
   of listed tokens. Sets that share fewer with all others are done, and of the rest those
   that share too few of all their tokens.
2. The remaining sets are partitioned into groups of similar ones: sets with the same
   smallest token under a random order meet a leader and join it if they resemble it.
   Members of a group are compared with each other, block by block.
3. A matrix of tokens and groups holds each group's union of tokens. Whatever links with
   a set in another group must share the required part of its tokens with that group's
   union. Sets for which no other group reaches this bound are done, and the rest are
   held against each other once more.
4. Only the groups that reach it are opened, and the set is compared with their members.

Linked documents get a common ``component_id``. No group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table
from .word_hashing import Texts, mix, runs, windows

#: Listed tokens beyond the necessary ones, as a share of a set in percent. Linked sets share that many.
SPARE_PERCENT = 6
#: Orders under which similar sets meet a leader.
ROUNDS = 6
#: Similarity to a leader that puts sets into one group.
ALIKE_PERCENT = 50
#: Sets of a group that are compared with others in one step.
BLOCK_SETS = 256
#: Tokens that a task handles at once.
RANGE_TOKENS = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text. A shorter text is one shingle; one without words has none."""
    t = Texts(texts, ignore_case=True)
    words = t.words()
    shingles = windows(words, width)
    for first, last in zip(t.first_word[:-1], t.first_word[1:]):
        if last - first >= width:
            yield np.unique(shingles[first : last - width + 1])
        elif last > first:
            yield windows(words[first:last], int(last - first)) + np.uint64(last - first)
        else:
            yield words[:0]


def _spare(size: np.ndarray | int) -> np.ndarray | int:
    return 1 + size * SPARE_PERCENT // 100


def _listed(size: int, percent: int) -> int:
    """How many tokens a set lists: those in which a linked set may differ, and the spare ones."""
    return min(size, size - (percent * size + 99) // 100 + _spare(size))


def _needed(size: Column, percent: int) -> Column:
    """Listed tokens that a set shares at least with each set it links with; the other one may be smaller."""
    return 1 + F.floor(F.ceil(size * percent / 100) * SPARE_PERCENT / 100)


def _tokenize(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, 128-bit identity and listed tokens of every document's set."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            sizes, keys, listed = [], [], []
            for tokens in shingle_sets(batch.column("text"), width):
                sizes.append(len(tokens))
                keys.append((int(mix(tokens).sum()), int(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum())))
                listed.append(tokens[: _listed(len(tokens), percent)].view(np.int64))
            offsets = np.cumsum([0, *map(len, listed)])
            keys = np.array(keys, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(listed)))],
                names=["doc_id", "n_shingles", "key", "key2", "listed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenize, "doc_id long, n_shingles long, key long, key2 long, listed array<long>")


def _whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """All tokens of each document, and its smallest one under each round's order."""
    orders = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            sets = list(shingle_sets(batch.column("text"), width))
            meet = [[int(mix(s ^ o).min().view(np.int64)) if len(s) else 0 for o in orders] for s in sets]
            offsets = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))),
                pa.array(meet, pa.list_(pa.int64()))], names=["doc_id", "tokens", "meet"])

    return docs.mapInArrow(tokenize, "doc_id long, tokens array<long>, meet array<long>")


def _shared_tokens(rows: DataFrame) -> DataFrame:
    """How many tokens of each ``owner`` also occur in another ``class``, from rows (owner, class, tokens).

    Tokens travel packed, by ranges of their hash. Each task first settles what its own rows
    share and sends on one entry for such a token, so a token that very many rows hold
    arrives at most once from each task. Owners that share nothing don't appear.
    """
    total = rows.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0))).first()[0]
    ranges = max(1, int(total) // RANGE_TOKENS)

    def tally(owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(owners, return_counts=True)

    def settle(tokens: np.ndarray, classes: np.ndarray, owners: np.ndarray, known: np.ndarray):
        """Sort by token; return where each token starts and whether two classes hold it or that is known."""
        order = np.argsort(tokens, kind="stable")
        tokens, classes, owners, known = tokens[order], classes[order], owners[order], known[order]
        starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        shared = (np.minimum.reduceat(classes, starts) != np.maximum.reduceat(classes, starts)) | np.logical_or.reduceat(known, starts)
        return tokens, classes, owners, known, starts, shared, np.repeat(shared, np.diff(np.append(starts, len(tokens))))

    def flush(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).filter(pc.greater(pc.list_value_length(pa.Table.from_batches(held)["tokens"]), 0))
        if not len(table):
            return
        lists = table["tokens"].combine_chunks()
        begins = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))[:-1]
        sums = np.add.reduceat(lists.flatten().to_numpy(), begins)
        # Copies of a set count once, however many there are.
        table = table.take(np.unique(np.stack([table["owner"].to_numpy(), sums]), axis=1, return_index=True)[1])
        lists = table["tokens"].combine_chunks()
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        tokens = lists.flatten().to_numpy()
        owners, classes = (np.repeat(table[c].to_numpy(), sizes) for c in ("owner", "class"))
        tokens, classes, owners, _, starts, shared, here = settle(tokens, classes, owners, np.zeros(len(tokens), bool))
        names, counts = tally(owners[here])
        # What is settled here is sent once, for the other tasks; the rest with its owners.
        send = ~here
        send[starts[shared]] = True
        tokens, classes, owners, known = tokens[send], classes[send], owners[send], here[send]
        place = ((mix(tokens.view(np.uint64)) >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        for r in np.unique(place):
            at = place == r
            first = r == place.min()
            yield pa.RecordBatch.from_pydict({
                "range": [int(r)], "tokens": [tokens[at].tobytes()], "classes": [classes[at].tobytes()], "owners": [owners[at].tobytes()],
                "known": [known[at].tobytes()], "names": [names.tobytes() if first else b""], "counts": [counts.tobytes() if first else b""]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes // 8
            if size > RANGE_TOKENS:
                yield from flush(held)
                held, size = [], 0
        if held:
            yield from flush(held)

    def count(table: pa.Table) -> pa.Table:
        read = lambda c, kind: np.frombuffer(b"".join(table[c].to_pylist()), kind)
        tokens, classes, owners, known = read("tokens", np.int64), read("classes", np.int64), read("owners", np.int64), read("known", bool)
        *_, owners, known, _, _, here = settle(tokens, classes, owners, known)
        names, counts = tally(owners[here & ~known])
        names, counts = np.append(names, read("names", np.int64)), np.append(counts, read("counts", np.int64))
        part = mix(names.view(np.uint64)) % np.uint64(ranges)
        parts = [(int(k), part == k) for k in np.unique(part)]
        return pa.table({"part": pa.array([k for k, _ in parts], pa.int64()), "names": pa.array([names[at].tobytes() for _, at in parts], pa.binary()),
                         "counts": pa.array([counts[at].tobytes() for _, at in parts], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        names, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("names", "counts"))
        owners, place = np.unique(names, return_inverse=True)
        return pa.table({"owner": owners, "n": np.bincount(place, counts, len(owners)).astype(np.int64)})

    packed = rows.select("owner", "class", "tokens").mapInArrow(pack, "range long, tokens binary, classes binary, owners binary, known binary, names binary, counts binary")
    return packed.groupBy("range").applyInArrow(count, "part long, names binary, counts binary").groupBy("part").applyInArrow(add, "owner long, n long")


def _links(a: str, b: str, percent: int) -> Column:
    """Whether two token arrays reach the similarity, computed in whole numbers."""
    both = F.size(F.array_intersect(a, b))
    return (100 * F.least(F.size(a), F.size(b)) >= percent * F.greatest(F.size(a), F.size(b))) & (100 * both >= percent * (F.size(a) + F.size(b) - both))


def _similar_groups(sets: DataFrame) -> DataFrame:
    """Partition ``sets`` (doc_id, tokens, meet): ``node`` and ``component`` of those that are at least ``ALIKE_PERCENT`` similar to a leader."""
    found = None
    for i in range(ROUNDS):
        keyed = sets.select("doc_id", "tokens", F.col("meet")[i].alias("meeting"))
        leaders = keyed.groupBy("meeting").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("meeting", "a")
        leaders = leaders.join(sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("leader")), "a")
        alike = keyed.join(leaders, "meeting").filter(F.col("doc_id") != F.col("a")).filter(_links("tokens", "leader", ALIKE_PERCENT)).select("a", F.col("doc_id").alias("b"))
        found = alike if found is None else found.unionByName(alike)
    return connected_components(found)


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Number of common tokens of every set of ``a`` with every set of ``b``."""
    tokens, place = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    row = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in [*a, *b]])
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    common = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(tokens), 4096):
        low, high = np.searchsorted(place, [start, start + 4096])
        held = np.zeros((len(a) + len(b), 4096), np.float32)
        held[row[low:high], place[low:high] - start] = 1
        common += held[: len(a)] @ held[len(a) :].T
    return common


def _links_in_groups(grouped: DataFrame, percent: int) -> DataFrame:
    """Links within each group of (doc_id, tokens, group): enough of them to connect all that are linked.

    A group is cut into blocks, and each pair of blocks is compared in one step.
    """
    blocks = grouped.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    dealt = grouped.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    paired = dealt.select("doc_id", "tokens", "group", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    paired = paired.select("doc_id", "tokens", "group", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        ids, block = table["doc_id"].to_numpy(), table["block"].to_numpy()
        sets = [np.asarray(x) for x in table["tokens"].combine_chunks().to_numpy(zero_copy_only=False)]
        sizes = np.array([len(s) for s in sets])
        left, right = np.flatnonzero(block == table["i"][0].as_py()), np.flatnonzero(block == table["j"][0].as_py())
        linked = np.zeros((len(ids), len(ids)), bool)
        if len(left) and len(right):
            common = _overlaps([sets[k] for k in left], [sets[k] for k in right])
            close = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
            linked[np.ix_(left, right)] = close
            linked |= linked.T
        np.fill_diagonal(linked, True)
        lowest = ids.copy()
        while True:
            new = np.where(linked, lowest, lowest.max()).min(1)
            if (new == lowest).all():
                break
            lowest = new
        moved = lowest != ids
        return pa.table({"a": lowest[moved], "b": ids[moved]})

    return paired.groupBy("group", "i", "j").applyInArrow(compare, "a long, b long")


def _open_sets(grouped: DataFrame, percent: int) -> DataFrame:
    """Those of (doc_id, tokens, group) that may link with a set of another group: the other groups hold the required part of their tokens."""
    shared = _shared_tokens(grouped.select(F.col("doc_id").alias("owner"), F.col("group").alias("class"), "tokens"))
    reaching = grouped.join(shared, grouped["doc_id"] == shared["owner"]).filter(100 * F.col("n") >= percent * F.size("tokens"))
    return stage(reaching.select(grouped.columns), scratch_path(grouped.sparkSession, "open-sets"))


def _links_between_groups(grouped: DataFrame, percent: int) -> DataFrame:
    """All links between sets of different groups of (doc_id, tokens, group), by way of the token-group matrix."""
    spark = grouped.sparkSession
    # Both ends of a link are open. So sets that aren't can't keep others open, such as a large
    # group whose tokens are scattered over a few sets that resemble it too little.
    queries = _open_sets(_open_sets(grouped, percent), percent)

    rows = queries.select("doc_id", "group", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    matrix = stage(rows.select("token", "group").distinct(), scratch_path(spark, "token-groups"))
    spread = matrix.groupBy("token").agg(F.count(F.lit(1)).alias("groups"))
    # A set must share one of its rarest tokens with any group that reaches the bound.
    ranked = rows.join(spread, "token").groupBy("doc_id", "group", "size").agg(F.sort_array(F.collect_list(F.struct("groups", "token"))).alias("ranked"))
    rarest = ranked.select("doc_id", "group", "size", F.explode(F.slice("ranked", 1, (F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).cast("int"))).alias("rare"))
    candidates = (rarest.filter("rare.groups > 1").select("doc_id", "group", "size", F.col("rare.token").alias("token"))
                  .join(matrix.withColumnRenamed("group", "other"), "token").filter("group <> other").select("doc_id", "size", "other").distinct())
    reached = (candidates.join(rows.select("doc_id", "token"), "doc_id").join(matrix.withColumnRenamed("group", "other"), ["token", "other"])
               .groupBy("doc_id", "other").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("size"))
               .filter(100 * F.col("n") >= percent * F.col("size")).select("doc_id", "other"))
    members = queries.select(F.col("doc_id").alias("a"), F.col("group").alias("other"), F.col("tokens").alias("member"))
    opened = reached.join(queries.select("doc_id", "tokens"), "doc_id").join(members, "other")
    return opened.filter(_links("tokens", "member", percent)).select("a", F.col("doc_id").alias("b"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles and component_id.

    Documents link when their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. ``component_id`` is the smallest doc_id reachable by
    links, itself included. Null texts and texts without words link with nothing. Rows that
    repeat a doc_id count as one document with several texts.
    """
    spark = docs.sparkSession
    sets = stage(_tokenize(docs, width, percent), scratch_path(spark, "shingle-sets"))
    filled = sets.filter("n_shingles > 0")
    same = ["n_shingles", "key", "key2"]
    first = stage(filled.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), scratch_path(spark, "distinct-sets"))

    # Sets that share enough of their listed tokens with any other set.
    shared = _shared_tokens(filled.select(F.col("key").alias("owner"), F.col("key").alias("class"), F.col("listed").alias("tokens"))).withColumnRenamed("n", "n_shared")
    # Copies in several tasks are counted by each, which lets a few more sets pass and loses none.
    near = first.join(shared, first["key"] == shared["owner"]).filter(F.col("n_shared") >= _needed(F.col("n_shingles"), percent))
    near = stage(near.select(F.col("first_id").alias("doc_id")).distinct(), scratch_path(spark, "near-ids"))
    whole = _whole_sets(docs.select(F.col("doc_id").cast("long"), "text").join(near, "doc_id"), width).filter(F.size("tokens") > 0)
    whole = stage(whole, scratch_path(spark, "whole-sets"))

    # Of those, the sets that share enough of all their tokens.
    shared = _shared_tokens(whole.select(F.col("doc_id").alias("owner"), F.col("doc_id").alias("class"), "tokens"))
    alike = whole.join(shared, whole["doc_id"] == shared["owner"]).filter(100 * F.col("n") >= percent * F.size("tokens")).select(whole.columns)
    alike = stage(alike, scratch_path(spark, "alike-sets"))
    groups = _similar_groups(alike)
    grouped = alike.join(groups, alike["doc_id"] == groups["node"], "left").select("doc_id", "tokens", F.coalesce("component", "doc_id").alias("group"))
    grouped = stage(grouped, scratch_path(spark, "grouped-sets"))

    copies = filled.join(first.filter("n > 1"), same).filter("doc_id > first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    links = _links_in_groups(grouped, percent).unionByName(_links_between_groups(grouped, percent)).unionByName(copies)
    components = connected_components(links)
    return sets.join(components, sets["doc_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def documents_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal documents by four-word shingles at 85 percent."""
    return similar_documents(read_table(spark, folder, "documents"), width=4, percent=85)
