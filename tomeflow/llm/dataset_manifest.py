"""A Merkle manifest of a dataset: one root digest, and for every record the proof that it belongs to it.

Records are the leaves of one tree per group (such as a source), in the order of their
keys. Up to ``ARITY`` neighbours become the digest of their concatenated digests until one
node is left, the group's subroot. The subroots form the top tree in the same way, and its
last node is the root. A record that changed, even by one character, no longer folds to
the root.

The trees are built by time-forward processing. Every node has a label, its level and
place, and sends its digest to its parent's label. A queue ordered by label hands each node
what its children sent. A second sweep in the reverse order hands every node the siblings
that lie on its way to the root. Within a block of ``ARITY ** LEVELS`` neighbours the queue
is a heap; from block to block Spark's shuffle is the queue, which sorts and spills. So a
group of any size is spread over blocks of a fixed size, and a few rounds reach the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.windows import global_row_number, keyed_scan
from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table

ARITY = 3
#: Levels that one block climbs, so that it holds 2,187 nodes at most.
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(fields: Sequence[Column]) -> Column:
    """Hexadecimal SHA-256 of a record: each field as its UTF-8 length, a colon and its text, or ``-`` for null."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[written(f) for f in fields]), 256)


def send_up(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """Digests of a block's nodes by label (level, place), in the order of their labels."""
    nodes = {}
    queue = [(0, place, 0, digest) for place, digest in enumerate(digests)]
    while queue:
        level, place = label = queue[0][:2]
        received = []
        while queue and queue[0][:2] == label:
            received.append(heappop(queue)[3])
        nodes[label] = sha256("".join(received).encode()).hexdigest() if level else received[0]
        if level < levels:
            heappush(queue, (level + 1, place // ARITY, place, nodes[label]))
    return nodes


def send_down(nodes: dict[tuple[int, int], str], proof: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each leaf of a block, given that of its top node.

    A proof lists, level by level, the digests before and after the node on the way up.
    """
    received = {next(reversed(nodes)): proof}
    for level, place in reversed(nodes):
        if level == 0:
            break
        above = received.pop((level, place))
        children = [(level - 1, child) for child in range(place * ARITY, (place + 1) * ARITY) if (level - 1, child) in nodes]
        digests = [nodes[child] for child in children]
        for i, child in enumerate(children):
            received[child] = [("".join(digests[:i]), "".join(digests[i + 1 :])), *above]
    return [received[label] for label in sorted(received)]


def _block(table: pa.Table, levels: int) -> tuple[pa.Table, dict[tuple[int, int], str]]:
    """A block's rows in order, and its nodes. Only the first block of a tree may end below ``levels``, with the tree."""
    table = table.sort_by("_place")
    if table["_place"][0].as_py() == 0:
        levels = next(level for level in range(levels + 1) if ARITY**level >= len(table))
    return table, send_up(table["_digest"].to_pylist(), levels)


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Rounds of nodes (_tree, _place, _digest), from ``nodes`` to the one that is left of each tree."""
    spark = nodes.sparkSession

    def up(table: pa.Table) -> pa.Table:
        table, found = _block(table, levels)
        return pa.table({"_tree": table["_tree"][:1], "_place": [table["_place"][0].as_py() // ARITY**levels], "_digest": [next(reversed(found.values()))]})

    rounds = [nodes]
    while len(rounds) == 1 or rounds[-1].agg(F.max("_place")).first()[0]:
        blocks = rounds[-1].select("_tree", "_place", "_digest").groupBy("_tree", F.expr(f"_place div {ARITY ** levels}").alias("_block"))
        rounds.append(stage(blocks.applyInArrow(up, "_tree string, _place long, _digest string"), scratch_path(spark, "manifest-nodes")))
    return rounds


def _descend(rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to the first of ``rounds``, given those of the last one's nodes."""
    def down(table: pa.Table, top: pa.Table) -> pa.Table:
        table, nodes = _block(table, levels)
        proofs = send_down(nodes, [(step["before"], step["after"]) for step in top["proof"][0].as_py()])
        steps = [step for proof in proofs for step in proof]
        ends = [0]
        for proof in proofs:
            ends.append(ends[-1] + len(proof))
        before, after = (pa.array([step[i] for step in steps], pa.string()) for i in (0, 1))
        table = table.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([before, after], ["before", "after"])))
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array([top[name][0].as_py()] * len(table), pa.string()))
        return table.drop_columns("_block")

    for nodes in reversed(rounds[:-1]):
        schema = StructType(nodes.schema.fields + tops.select("proof", "subroot", "root").schema.fields)
        members = nodes.withColumn("_block", F.expr(f"_place div {ARITY ** levels}")).groupBy("_tree", "_block")
        tops = members.cogroup(tops.select("_tree", "_place", "proof", "subroot", "root").groupBy("_tree", "_place")).applyInArrow(down, schema)
    return tops


def with_proofs(leaves: DataFrame, key: str = "doc_id", group: str = "source", digest: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold a key, a group and a digest.

    Columns of these names are replaced and all others stay. Null groups form a group of their
    own, the first one; null keys come first in their group. Rows that repeat a key are leaves
    each, in the order of their digests. An empty table has no root and no rows.
    """
    spark = leaves.sparkSession
    # A letter in front tells an empty group from none and keeps the order.
    named = leaves.drop("subroot", "root", "proof").withColumns({"_tree": F.coalesce(F.concat(F.lit("g"), F.col(group).cast("string")), F.lit("")), "_digest": F.col(digest)})
    placed = keyed_scan(named, "_tree", [key, "_digest"], row_number="_place").withColumn("_place", F.col("_place").cast("long") - 1)
    rounds = _climb(stage(placed, scratch_path(spark, "manifest-leaves")), levels)

    subroots = global_row_number(rounds[-1].select(F.col("_tree").alias("_name"), "_digest"), ["_name"], "_place")
    subroots = stage(subroots.select("_name", F.lit("").alias("_tree"), (F.col("_place") - 1).alias("_place"), "_digest"), scratch_path(spark, "manifest-subroots"))
    top_rounds = _climb(subroots, levels)
    root = top_rounds[-1].select("_tree", "_place", F.expr("cast(array() as array<struct<before:string,after:string>>)").alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("_digest").alias("root"))
    tops = _descend(top_rounds, root, levels).select(F.col("_name").alias("_tree"), F.lit(0).cast("long").alias("_place"), "proof", F.col("_digest").alias("subroot"), "root")
    return _descend(rounds, tops, levels).drop("_tree", "_place", "_digest")


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a record's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the record to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def documents_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which every other one lost its line breaks."""
    docs = read_table(spark, folder, "documents")
    altered = [F.translate("text", "\n", "") if name == "text" else F.col(name) for name in FIELDS]
    leaf = record_digest([F.col(name) for name in FIELDS])
    changes = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(changes, record_digest(altered)).alias("altered"))
    # Texts are read once; sorting the leaves by ranges would read them again for its sample.
    proven = with_proofs(stage(leaves, scratch_path(spark, "manifest-digests")))
    folded = fold_proof(F.coalesce("altered", "leaf"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
