"""Date and time expressions.

The session time zone is UTC, so ``to_date`` of a timestamp is its UTC
calendar day. Weekdays follow ISO numbering (Monday is 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd", strict: bool = False) -> Column:
    """Formatted date parse; lenient mode gives NULL on text that does not match."""
    col = _col(c)
    return F.to_date(col, fmt) if strict else F.try_to_date(col, fmt)


def parse_timestamp(c: str | Column, fmt: str | None = None, strict: bool = False) -> Column:
    col = _col(c)
    if strict:
        return F.to_timestamp(col, fmt) if fmt else F.to_timestamp(col)
    return F.try_to_timestamp(col, F.lit(fmt)) if fmt else F.try_to_timestamp(col)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def day_of(c: str | Column) -> Column:
    return F.to_date(_col(c))


def iso_weekday(c: str | Column) -> Column:
    """ISO day of week, Monday 1 through Sunday 7."""
    return F.weekday(_col(c)) + 1


def date_parts(c: str | Column) -> dict[str, Column]:
    """Calendar attributes of a date: year, quarter, month, day, ISO weekday and week."""
    d = F.to_date(_col(c))
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": iso_weekday(d),
        "week_of_year": F.weekofyear(d),
    }


def date_key(c: str | Column) -> Column:
    """Integer key ``yyyyMMdd``."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def month_label(c: str | Column) -> Column:
    """``yyyy-MM`` text label of a month."""
    return F.date_format(_col(c), "yyyy-MM")


def month_name(c: str | Column) -> Column:
    return F.date_format(_col(c), "MMMM")


def day_name(c: str | Column) -> Column:
    return F.date_format(_col(c), "EEEE")


def months_between_calendar(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months between two dates: ``12 * years + months``."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar days between the UTC dates of two values."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))


def stamp(as_of=None) -> Column:
    """Load-time column: a fixed instant when given (reruns agree), else now."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
