"""Data-quality rules evaluated in one pass over a frame.

A rule is ``(error_type, column_name, violated)`` where ``violated`` is a
boolean expression; as with SQL CHECK constraints, a rule whose test is
NULL passes. All rules of a row are evaluated together into an array,
compacted and exploded, so a table is scanned once however many rules it
has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str | None, Column]


def violations(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """One row per (row, failed rule): ``keep`` columns, ``rule`` and ``column_name``."""
    checks = F.array_compact(
        F.array(*[
            F.when(F.coalesce(cond, F.lit(False)),
                   F.struct(F.lit(rule).alias("rule"), F.lit(col).cast("string").alias("column_name")))
            for rule, col, cond in rules
        ])
    )
    return df.select(*keep, F.explode(checks).alias("v")).select(*keep, "v.rule", "v.column_name")


def flag_rows(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Every row once per failed rule, and passing rows once with NULL ``rule``."""
    checks = F.array_compact(
        F.array(*[
            F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, _col, cond in rules
        ])
    )
    return df.select(*keep, F.explode_outer(F.array_distinct(checks)).alias("rule"))


def duplicate_keys(df: DataFrame, key: Column, id_col: str, entity: str) -> DataFrame:
    """Keys held by two or more ids: ``entity``, ``key_value``, ``rows`` and sorted ``ids``.

    NULL keys never collide. Holder counts are aggregated map-side first;
    only duplicated keys are collected into id lists.
    """
    keyed = df.select(key.alias("key_value"), F.col(id_col).alias("_id")).filter(F.col("key_value").isNotNull())
    counts = keyed.groupBy("key_value").agg(F.countDistinct("_id").alias("rows")).filter("rows > 1")
    ids = keyed.join(counts.select("key_value"), "key_value").groupBy("key_value").agg(
        F.sort_array(F.collect_set("_id")).alias("ids")
    )
    return counts.join(ids, "key_value").select(F.lit(entity).alias("entity"), "key_value", "rows", "ids")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str) -> DataFrame:
    """Non-NULL references of ``child`` with no parent: ``relation``, ``missing_key``, ``child_rows``."""
    refs = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("missing_key")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    return refs.join(parent.select(F.col(pk).alias("missing_key")), "missing_key", "left_anti").select(
        F.lit(relation).alias("relation"), "missing_key", "child_rows"
    )
