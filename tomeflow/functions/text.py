"""Text expressions (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column, case: str | None = None, blank_as_null: bool = False) -> Column:
    """Trim, then optionally upper- or lower-case; blank strings optionally become NULL."""
    out = F.trim(_col(c))
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    if blank_as_null:
        out = F.when(out == "", F.lit(None)).otherwise(out)
    return out


def upper_code(c: str | Column) -> Column:
    """Codes such as statuses, countries and segments: trimmed, upper-case."""
    return normalize_text(c, "upper")






def case_insensitive_key(c: str | Column) -> Column:
    """Key for comparing e-mail addresses ignoring case and surrounding space."""
    return F.lower(F.trim(_col(c)))


def read_bigint(c: str | Column) -> Column:
    """Text read as an integer after trimming; unreadable text gives NULL."""
    return F.expr("try_cast(trim({}) AS BIGINT)".format(_sql(c)))


def read_int(c: str | Column) -> Column:
    return F.expr("try_cast(trim({}) AS INT)".format(_sql(c)))


def read_decimal(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Text read as ``decimal(precision, scale)`` after trimming; NULL when unreadable."""
    return F.expr(f"try_cast(trim({_sql(c)}) AS DECIMAL({precision},{scale}))")


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name for SQL-form readers")
