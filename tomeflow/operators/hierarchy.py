"""Parent-pointer hierarchies (org charts, mentorships).

``ancestor_chains`` gives every node its chain of ancestors, nearest first,
by pointer jumping: each round joins a node to the node at the end of its
current chain and appends that node's chain, so chains double in length
per round and a hierarchy of depth ``d`` needs about ``log2(d)`` rounds
instead of ``d`` frontier joins. Each round is checkpointed to cut the
lineage.

Every chain ends in one of three ways, kept in ``chain_end``:

* ``root``: the last ancestor has no parent;
* ``missing``: the last ancestor's parent is not a node;
* ``cycle``: the walk came back to a node already on it; the chain is cut
  before the repeat, so each ancestor appears once and a node in a cycle
  lists the other members but not itself.

Totals over everyone below a node need no chains (see ``subtree_totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components


def _cut_at_repeat(chain, self_id):
    """Cut ``chain`` before the first element equal to ``self_id`` or to an earlier element."""
    ids = F.transform(chain, lambda e: e["id"])
    flags = F.transform(
        ids, lambda v, i: (v == self_id) | (F.array_position(ids, v) < i + 1)
    )
    first = F.array_position(flags, True)
    return first, F.when(first > 0, F.slice(chain, 1, first - 1)).otherwise(chain)


def ancestor_chains(nodes: DataFrame, id_col: str, parent_col: str,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Ancestor chain of every node.

    Returns ``id``, ``chain`` (array of ``struct(id, *carry)`` nearest
    ancestor first) and ``chain_end``. ``carry`` columns of each ancestor
    (for example its name) travel with it. Node ids must be unique.
    """
    spark = nodes.sparkSession
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), *carry)
    member = F.struct(F.col("p.id").alias("id"), *[F.col(f"p.{c}").alias(c) for c in carry])
    start = base.alias("n").join(base.alias("p"), F.col("n.parent") == F.col("p.id"), "left").select(
        F.col("n.id").alias("id"),
        # An empty chain keeps the element type by filtering the one-element array.
        F.when(F.col("p.id").isNotNull(), F.array(member))
        .otherwise(F.filter(F.array(member), lambda e: F.lit(False))).alias("chain"),
        F.when(F.col("n.parent").isNull(), F.lit("root"))
        .when(F.col("p.id").isNull(), F.lit("missing")).alias("chain_end"),
    )
    return _jump(spark, start)


def _jump(spark, chains: DataFrame) -> DataFrame:
    chains = chains.checkpoint(eager=True)
    while not chains.filter(F.col("chain_end").isNull()).isEmpty():
        x = chains.alias("x")
        y = chains.alias("y")
        last_id = F.try_element_at(F.col("x.chain"), F.lit(-1))["id"]
        joined = x.join(y, (last_id == F.col("y.id")) & F.col("x.chain_end").isNull(), "left")
        grown = F.when(F.col("x.chain_end").isNull(), F.concat(F.col("x.chain"), F.col("y.chain"))).otherwise(
            F.col("x.chain")
        )
        step = joined.select(F.col("x.id").alias("id"), grown.alias("chain"),
                             F.col("x.chain_end").alias("old_end"), F.col("y.chain_end").alias("next_end"))
        first, cut = _cut_at_repeat(F.col("chain"), F.col("id"))
        chains = step.select(
            "id",
            cut.alias("chain"),
            F.when(F.col("old_end").isNotNull(), F.col("old_end"))
            .when(first > 0, F.lit("cycle"))
            .otherwise(F.col("next_end")).alias("chain_end"),
        ).checkpoint(eager=True)
    return chains


def cycle_members(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """Nodes that are their own ancestors, with the smallest ``id`` of their cycle as ``cycle``.

    Every node steps up 1, 2, 4 and so on levels. Where all nodes end shrinks until only
    cycles are left.
    """
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("up")).filter("up is not null")
    steps, ends, before = edges, edges.select("up").distinct().count(), -1
    while ends and ends != before:
        above = steps.select(F.col("id").alias("up"), F.col("up").alias("next"))
        steps = steps.join(above, "up").select("id", F.col("next").alias("up")).checkpoint()
        before, ends = ends, steps.select("up").distinct().count()
    inside = steps.select(F.col("up").alias("id")).distinct()
    around = connected_components(edges.join(inside, "id"), "id", "up").select(F.col("node").alias("id"), F.col("component").alias("cycle"))
    # A node that is its own parent is a cycle alone.
    return inside.join(around, "id", "left").withColumn("cycle", F.coalesce("cycle", "id"))


def subtree_totals(nodes: DataFrame, id_col: str, parent_col: str, values: list[str]) -> DataFrame:
    """``id``, ``people`` and the sums of ``values`` over everyone below each node that has someone below it.

    Members of a cycle are below each other, but never below themselves; so are all who are
    below one of them. Sums ignore nulls and are null where nothing else is there.

    A cycle counts as one node. Then sums jump up the tree by doubling distances: what a node
    has gathered from fewer than 2**k levels goes to its ancestor 2**k levels up. There is never
    more than one row for each node.
    """
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), *values)
    known = base.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    base = base.join(known, "parent", "left").select("id", F.when(F.col("known"), F.col("parent")).alias("parent"), *values).checkpoint()
    cycles = cycle_members(base).checkpoint()
    placed = base.join(cycles, "id", "left").join(cycles.select(F.col("id").alias("parent"), F.col("cycle").alias("above")), "parent", "left")
    folded = placed.select("id", F.coalesce("cycle", "id").alias("node"), F.when(F.col("cycle").isNull(), F.coalesce("above", "parent")).alias("up"), *values).checkpoint()

    counted = ["people", *[f"n_{v}" for v in values], *values]
    state = folded.groupBy("node").agg(F.first("up").alias("up"), F.count(F.lit(1)).alias("people"),
                                       *[F.count(v).alias(f"n_{v}") for v in values], *[F.coalesce(F.sum(v), F.lit(0)).cast("decimal(38,2)").alias(v) for v in values]).checkpoint()
    while not state.filter("up is not null").isEmpty():
        gained = state.filter("up is not null").groupBy(F.col("up").alias("node")).agg(*[F.sum(c).alias(f"more_{c}") for c in counted])
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        joined = state.join(gained, "node", "left").join(above, "up", "left")
        state = joined.select("node", F.col("next").alias("up"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).cast(state.schema[c].dataType).alias(c) for c in counted]).checkpoint()

    own = folded.select("id", "node", *[F.col(v).alias(f"own_{v}") for v in values])
    below = own.join(state, "node").filter("people > 1")
    totals = [F.when(F.col(f"n_{v}") > F.col(f"own_{v}").isNotNull().cast("int"), F.col(v) - F.coalesce(f"own_{v}", F.lit(0))).cast("decimal(38,2)").alias(v) for v in values]
    return below.select("id", (F.col("people") - 1).alias("people"), *totals)


def descendants(nodes: DataFrame, id_col: str, parent_col: str, root) -> DataFrame:
    """``id`` and ``depth`` of all nodes below ``root``, found by walking down from it one level at a time."""
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).filter(F.col("id") != F.lit(root))
    level = edges.filter(F.col("parent") == F.lit(root)).select("id", F.lit(1).alias("depth")).checkpoint()
    found = level
    while not level.isEmpty():
        below = edges.join(level.withColumnRenamed("id", "parent"), "parent").select("id", (F.col("depth") + 1).alias("depth"))
        level = below.join(found.select("id"), "id", "left_anti").checkpoint()
        found = found.unionByName(level)
    return found
