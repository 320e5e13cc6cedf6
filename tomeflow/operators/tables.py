"""Table changes as snapshot-to-snapshot transformations.

Parquet tables have no in-place ``UPDATE``, ``DELETE`` or ``MERGE``; each
function takes the current snapshot and returns the next one, which the
caller writes to a new location (never over the path it is reading).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .relational import latest_per_key


def update_where(df: DataFrame, predicate: Column, sets: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE``; every right-hand side sees the old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str], sets: Mapping[str, str]) -> DataFrame:
    """``UPDATE target SET col = source.col FROM source WHERE keys match``.

    ``source`` must be unique on ``on`` (it is deduplicated to make the
    result deterministic); ``sets`` maps target columns to source columns.
    """
    on = list(on)
    src = source.dropDuplicates(on).select(
        *on, F.lit(True).alias("_hit"), *[F.col(s).alias(f"_src_{t}") for t, s in sets.items()]
    )
    joined = target.join(src, on, "left")
    out = joined.withColumns({t: F.when(F.col("_hit"), F.col(f"_src_{t}")).otherwise(F.col(t)) for t in sets})
    return out.select(*target.columns)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE ... WHERE``; rows where the predicate is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE``: incoming rows replace target rows with the same key.

    With ``order`` the row with the largest order value wins instead (an
    older incoming row does not replace a newer stored one); the choice is
    a map-side-combined aggregate per key.
    """
    keys = list(keys)
    if order:
        return latest_per_key(target.unionByName(rows.select(*target.columns)), keys, list(order)).select(
            *target.columns
        )
    incoming = rows.select(*target.columns).dropDuplicates(keys)
    return target.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)


def add_column(df: DataFrame, name: str, dtype: str, backfill: Column | None = None) -> DataFrame:
    """Add a nullable column, optionally backfilled from an expression."""
    value = backfill if backfill is not None else F.lit(None)
    return df.withColumn(name, value.cast(dtype))



def delete_with_children(parent: DataFrame, child: DataFrame, predicate: Column, parent_key: str,
                         child_fk: str, mode: str = "cascade") -> tuple[DataFrame, DataFrame]:
    """Delete parents matching ``predicate`` with ``ON DELETE CASCADE`` or ``RESTRICT``.

    Cascade returns (remaining parents, remaining children). Restrict
    deletes nothing when a doomed parent still has children and returns
    (unchanged parents, the blocking parents).
    """
    doomed = parent.filter(F.coalesce(predicate, F.lit(False))).select(parent_key)
    if mode == "restrict":
        blockers = doomed.join(child.select(F.col(child_fk).alias(parent_key)), parent_key, "left_semi")
        return parent, blockers
    kept_parents = parent.join(doomed, parent_key, "left_anti")
    kept_children = child.join(doomed.select(F.col(parent_key).alias(child_fk)), child_fk, "left_anti")
    return kept_parents, kept_children
