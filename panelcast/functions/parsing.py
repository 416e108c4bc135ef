"""Typed parsing of the raw feed's text fields.

The feed is all text.  A value is accepted only when it has the exact shape
of a date or a finite decimal number; anything else becomes NULL so that
the cleaning policies can count, drop or zero-fill it.  Everything is a
built-in expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for each field.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
TAG_PREFIX = "#"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_tag_row(date_text: Column | str, prefix: str = TAG_PREFIX) -> Column:
    """True for the tag row that heads every delivered file (never NULL)."""
    return F.coalesce(_col(date_text).startswith(prefix), F.lit(False))


def trimmed(text: Column | str) -> Column:
    """The text with surrounding spaces removed."""
    return F.trim(_col(text))


def parse_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """A real calendar date written ``YYYY-MM-DD`` (after trimming), else NULL."""
    t = trimmed(text)
    return F.when(t.rlike(DATE_SHAPE), F.try_to_date(t, fmt))


def parse_decimal(text: Column | str) -> Column:
    """A finite decimal number (after trimming), else NULL.

    ``NaN``, ``n/a``, ``trace``, ``1.5.2`` and blanks are rejected by shape,
    overflow to infinity by the finiteness test.  Sentinels such as -9999 are
    kept; they are numbers.
    """
    t = trimmed(text)
    v = F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_integer(text: Column | str) -> Column:
    """An integer (after trimming) as BIGINT, else NULL."""
    t = trimmed(text)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("bigint"))
