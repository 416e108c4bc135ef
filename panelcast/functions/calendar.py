"""Calendar features: seasons, monsoon flag, cyclic month, horizon index."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season calendar: December to February is Winter, March to May Summer,
# June to September Monsoon, October and November Post-Monsoon.  December
# stays in its own calendar year.
SEASON_MONTHS: dict[str, tuple[int, ...]] = {
    "Winter": (12, 1, 2),
    "Summer": (3, 4, 5),
    "Monsoon": (6, 7, 8, 9),
    "Post-Monsoon": (10, 11),
}
ALL_SEASONS = "All"
MONSOON_MONTHS = SEASON_MONTHS["Monsoon"]
# Origin of the forecast's month index: January of this year is 1.
HORIZON_ORIGIN_YEAR = 2025


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of_month(month: Column | str,
                    calendar: dict[str, tuple[int, ...]] = SEASON_MONTHS) -> Column:
    """Season name of a month number 1-12 (NULL for NULL)."""
    m = _col(month)
    expr = None
    for name, months in calendar.items():
        cond = m.isin(list(months))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_flag(month: Column | str, season: str,
                calendar: dict[str, tuple[int, ...]] = SEASON_MONTHS) -> Column:
    """1 when the month belongs to ``season``, else 0."""
    return _col(month).isin(list(calendar[season])).cast("int")


def monsoon_flag(month: Column | str) -> Column:
    """1 for June to September, else 0."""
    return _col(month).isin(list(MONSOON_MONTHS)).cast("int")


def sin_month(month: Column | str) -> Column:
    return F.sin(F.lit(2 * math.pi) * _col(month) / F.lit(12))


def cos_month(month: Column | str) -> Column:
    return F.cos(F.lit(2 * math.pi) * _col(month) / F.lit(12))


def horizon_index(date: Column | str, origin_year: int = HORIZON_ORIGIN_YEAR) -> Column:
    """Months since December of the year before ``origin_year`` (Jan = 1)."""
    d = _col(date)
    return ((F.year(d) - F.lit(origin_year)) * 12 + F.month(d)).cast("int")


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """year, month, quarter, is_monsoon, sin_month, cos_month of a date."""
    d = _col(date)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "is_monsoon": monsoon_flag(F.month(d)),
        "sin_month": sin_month(F.month(d)),
        "cos_month": cos_month(F.month(d)),
    }


def first_of_month(text: Column | str) -> Column:
    """First day of a month written ``YYYY-MM`` (NULL when not such text)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}\z"),
                  F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))


def months_between_inclusive(start: Column, end: Column) -> Column:
    """Number of month starts from ``start`` to ``end`` inclusive, 0 if end < start."""
    n = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start) + 1
    return F.greatest(n, F.lit(0)).cast("int")
