"""Grouped aggregates and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start


def count_by_period(df: DataFrame, key: str, ts: str, grain: str = "month") -> DataFrame:
    """Rows per key and period: ``month`` (calendar month, first day) or
    ``month_of_year`` (1-12, merging years)."""
    period = month_start(ts) if grain == "month" else F.month(ts)
    return df.groupBy(F.col(key), period.alias("period")).agg(F.count(F.lit(1)).alias("rows"))


def collect_by_key(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Values per key as a list in ``order``; the list is the result, so each key's
    values end in one row."""
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v"))
    return df.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(packed)), lambda s: s["_v"]).alias(f"{value}s")
    )


def sum_matrix(df: DataFrame, index: str, column: str, value: str) -> DataFrame:
    """Summed ``value`` for every ``index`` and every ``column`` value that occurs, in long form; empty cells are 0.

    Each index value gets the list of column values, so their number has no limit and
    none of them passes through the driver's plan. ``df`` is read three times.
    """
    cells = df.select(index).distinct().withColumn("_all", df.agg(F.collect_set(column)).scalar()).select(index, F.explode("_all").alias(column))
    sums = df.groupBy(F.col(index).alias("_i"), F.col(column).alias("_c")).agg(F.sum(value).alias("_sum"))
    joined = cells.join(sums, cells[index].eqNullSafe(sums["_i"]) & (cells[column] == sums["_c"]), "left")
    return joined.select(index, column, F.coalesce("_sum", F.lit(0)).alias(value))
