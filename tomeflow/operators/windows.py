"""Window computations: per-key rankings, lags and running sums, and
whole-table orderings computed without funnelling the table into one task.

Whole-table orderings (global row numbers, equal-count tiles, running
totals) are computed in three steps:

1. range-partition the rows on the (unique) ordering and sort inside each
   partition, so every partition holds a contiguous, bounded slice;
2. number and sum rows inside each partition;
3. add the counts and sums of all earlier partitions, taken from a table
   with one row per partition (bounded by the partition count, so it is
   safe to broadcast).

The numbered slices are checkpointed once, so both uses see the same
partitions even if adaptive execution or a lost executor would otherwise
recompute them differently.

A plain ``Window.orderBy`` without ``partitionBy`` would put every row in a
single task; these helpers are used instead whenever the input grows with
the data. The ordering must be a total order (include a unique
tie-breaker) so that recomputed partitions give the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """Range-partitioned on ``order``, sorted inside partitions, with partition
    id ``_pid`` and in-partition index ``_lix`` (0-based)."""
    return _sliced(df.repartitionByRange(_partitions(df, n), *order).sortWithinPartitions(*order))


def _sliced(df: DataFrame) -> DataFrame:
    """``df`` in its present partitions, with partition id ``_pid`` and in-partition index ``_lix`` (0-based)."""
    numbered = df.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_lix"),
    ).drop("_mid")
    # The slice numbers are read twice (per-partition totals and the rows
    # themselves). Recomputing them could coalesce or sample partitions
    # differently, so they are written once to the checkpoint folder.
    return numbered.checkpoint(eager=True)


def _sort_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def partition_row_number(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Add a 1-based row number over the whole table, in no particular order.

    Rows are numbered where they lie, so nothing is sorted or moved.
    """
    sliced = _sliced(df)
    counts = sliced.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    numbered = sliced.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_lix") + 1)
    return numbered.drop("_pid", "_lix", "_off")


def global_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "row_number",
                      num_partitions: int | None = None, with_total: bool = False) -> DataFrame:
    """Add a 1-based row number over the whole table in ``order``.

    With ``with_total`` a ``_total`` column holds the table's row count.
    """
    order = _sort_cols(order)
    ranged = _ranged(df, order, num_partitions)
    per_part = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_total"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_lix") + 1).cast("long")
    )
    drop = ["_pid", "_lix", "_off"] + ([] if with_total else ["_total"])
    return out.drop(*drop)


def tile_of(row_number: Column, total: Column, n: int) -> Column:
    """Equal-count tile (1..n) of a 1-based row number among ``total`` rows.

    The first ``total mod n`` tiles hold one extra row, as SQL ``NTILE`` does.
    """
    q = F.floor(total / n)
    r = total % n
    big = r * (q + 1)
    return F.when(
        row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1
    ).otherwise(r + F.floor((row_number - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def ntile_score(df: DataFrame, order: Sequence[str | Column], n: int, name: str,
                num_partitions: int | None = None) -> DataFrame:
    """``NTILE(n) OVER (ORDER BY order)`` over the whole table, distributed."""
    numbered = global_row_number(df, order, "_rn", num_partitions, with_total=True)
    return numbered.withColumn(name, tile_of(F.col("_rn"), F.col("_total"), n)).drop("_rn", "_total")


def global_running_sum(df: DataFrame, order: Sequence[str | Column], value: str, name: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` over the whole table in ``order`` (ROWS frame).

    Each partition's running sum is computed locally (the window's groups
    are the bounded range partitions) and shifted by the totals of all
    earlier partitions.
    """
    order = _sort_cols(order)
    ranged = _ranged(df, order, num_partitions)
    local_w = Window.partitionBy("_pid").orderBy("_lix").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(local_w))
    per_part = ranged.groupBy("_pid").agg(F.sum(value).alias("_psum"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.sum("_psum").over(before).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    total = F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))
    return out.withColumn(name, total).drop("_pid", "_lix", "_local", "_off")


# ------------------------------------------------------------- per-key windows

def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` with their rank.

    Filtering directly on ``row_number() <= n`` lets the planner insert a
    per-partition group limit before the shuffle, so a group with very many
    rows sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group: the first by ``order`` (see ``top_n_per_group``)."""
    return top_n_per_group(df, keys, order, 1, "_best").drop("_best")


def running_sum_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                       name: str, frame: str = "rows") -> DataFrame:
    """Running sum per key; ``frame="range"`` lets rows tied on ``order`` share a total."""
    w = Window.partitionBy(*keys).orderBy(*order)
    w = (w.rowsBetween if frame == "rows" else w.rangeBetween)(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def lag_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               columns: dict[str, str]) -> DataFrame:
    """Add the previous row's values per key: ``{new_name: source_column}``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({new: F.lag(src).over(w) for new, src in columns.items()})


def calendar_spine(daily: DataFrame, day: str = "day") -> DataFrame:
    """Every day from the first to the last day of ``daily`` (one row per day)."""
    bounds = daily.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias(day))


def resample_daily(daily: DataFrame, day: str, value: str) -> DataFrame:
    """Daily values on a gap-free calendar from first to last day; missing days are 0."""
    spine = calendar_spine(daily, day)
    return spine.join(daily, day, "left").withColumn(value, F.coalesce(F.col(value), F.lit(0)))


def keyed_scan(df: DataFrame, key: str, order: Sequence[str], sums: dict[str, str] | None = None,
               lags: dict[str, str] | None = None, row_number: str | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Per-key running sums, previous-row values and row numbers that stay balanced
    when one key holds a large share of the rows.

    Rows are range-partitioned on ``(key, *order)``, so a hot key is split
    across several partitions; each partition computes its part locally and
    the few keys that cross a partition boundary get the counts, sums and
    last values of their earlier slices added. Only boundary keys are
    carried, at most two per partition, so the carry table is bounded by the
    partition count and broadcast. ``order`` must make rows of a key unique.

    ``sums``: ``{output: input}`` running sums (ROWS frame); ``lags``:
    ``{output: input}`` value of the previous row of the key; ``row_number``:
    output name of the 1-based position within the key.
    """
    sums, lags = dict(sums or {}), dict(lags or {})
    ordering = [F.col(key), *[F.col(o) for o in order]]
    ranged = _ranged(df, ordering, num_partitions)
    w = Window.partitionBy("_pid", key).orderBy("_lix")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns(
        {
            "_lrn": F.row_number().over(w),
            **{f"_ls_{o}": F.sum(i).over(upto) for o, i in sums.items()},
            **{f"_ll_{o}": F.lag(i).over(w) for o, i in lags.items()},
        }
    )
    # Totals and last values of every (partition, key) slice of boundary keys only.
    edges = ranged.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    boundary = edges.select(F.explode(F.array("_first", "_last")).alias(key)).distinct()
    slices = ranged.join(F.broadcast(boundary), key, "left_semi").groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(i).alias(f"_tot_{o}") for o, i in sums.items()],
        *[F.max_by(i, "_lix").alias(f"_end_{o}") for o, i in lags.items()],
    )
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prev = Window.partitionBy(key).orderBy("_pid")
    carry = slices.select(
        "_pid", key,
        F.sum("_cnt").over(before).alias("_c_cnt"),
        *[F.sum(f"_tot_{o}").over(before).alias(f"_c_{o}") for o in sums],
        *[F.lag(f"_end_{o}").over(prev).alias(f"_c_{o}") for o in lags],
    )
    out = local.join(F.broadcast(carry), ["_pid", key], "left")
    cols = {}
    if row_number:
        cols[row_number] = F.col("_lrn") + F.coalesce(F.col("_c_cnt"), F.lit(0))
    for o in sums:
        cols[o] = F.col(f"_ls_{o}") + F.coalesce(F.col(f"_c_{o}"), F.lit(0))
    for o in lags:
        cols[o] = F.when(F.col("_lrn") == 1, F.col(f"_c_{o}")).otherwise(F.col(f"_ll_{o}"))
    helper = ["_pid", "_lix", "_lrn", "_c_cnt", *[f"_ls_{o}" for o in sums], *[f"_ll_{o}" for o in lags],
              *[f"_c_{o}" for o in [*sums, *lags]]]
    return out.withColumns(cols).drop(*helper)
