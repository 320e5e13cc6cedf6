"""Calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key, date_parts, day_name, month_name


def build_dim_date(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One row per day between the dates of ``bounds[lo]`` and ``bounds[hi]`` (a one-row frame).

    Columns: integer ``yyyyMMdd`` key, date, year, quarter, month, full month
    name, day, ISO weekday (Monday 1), full day name, ISO week and weekend
    flag (ISO day 6 or 7).
    """
    days = bounds.select(F.explode(F.sequence(F.to_date(lo), F.to_date(hi))).alias("full_date"))
    parts = date_parts("full_date")
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        parts["year"].alias("year"),
        parts["quarter"].alias("quarter"),
        parts["month"].alias("month"),
        month_name("full_date").alias("month_name"),
        parts["day"].alias("day"),
        parts["day_of_week"].alias("day_of_week"),
        day_name("full_date").alias("day_name"),
        parts["week_of_year"].alias("week_of_year"),
        (parts["day_of_week"] >= 6).alias("is_weekend"),
    )
