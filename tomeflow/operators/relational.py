"""Joins and keyed selection.

Joins carry no broadcast hints: adaptive execution broadcasts a side when its
real size allows and splits skewed keys otherwise. "Latest row per key" is an
aggregate (``max(struct(...))``), which combines map-side before the shuffle,
so a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_status(left: DataFrame, right: DataFrame, on: Sequence[str],
                     status_col: str = "match_status") -> DataFrame:
    """Left join tagged ``MATCHED`` or ``MISSING`` (orphan rows of ``left``)."""
    marked = right.withColumn("_matched", F.lit(True))
    return left.join(marked, list(on), "left").withColumn(
        status_col, F.when(F.col("_matched"), F.lit("MATCHED")).otherwise(F.lit("MISSING"))
    ).drop("_matched")


def point_in_time_join(fact: DataFrame, dim: DataFrame, key: str, ts: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       how: str = "left") -> DataFrame:
    """Attach the dimension version valid at the fact's time.

    Equi-join on ``key`` plus ``valid_from <= ts < valid_to`` (open end counts
    as infinity). Versions of one key do not overlap, so each fact row gets
    at most one version.
    """
    d = dim.alias("_d")
    f = fact.alias("_f")
    cond = (
        (F.col(f"_f.{key}") == F.col(f"_d.{key}"))
        & (F.col(f"_d.{valid_from}") <= F.col(f"_f.{ts}"))
        & (F.col(f"_d.{valid_to}").isNull() | (F.col(f"_f.{ts}") < F.col(f"_d.{valid_to}")))
    )
    return f.join(d, cond, how)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    Implemented as ``max(struct(order..., rest...))`` per key, which
    aggregates map-side, so hot keys are reduced before the shuffle. Ties on
    ``order`` are broken by the remaining columns, so the choice is stable.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c) for c in rest],
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])
    )
