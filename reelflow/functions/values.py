"""Expressions that type and repair scalar values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tagline and overview texts that mean "no value" once spaces are trimmed
#: and the text is lower-cased.
TEXT_PLACEHOLDERS = ("no tagline", "no overview", "no data", "")

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: str | Column) -> Column:
    """The value as a double; text that is not a number gives NULL."""
    return _col(c).try_cast("double")


def iso_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real day; anything else gives NULL."""
    s = _col(c)
    return F.when(s.rlike(_ISO_DAY), F.try_to_date(s, "yyyy-MM-dd"))


def zero_to_null(c: str | Column) -> Column:
    """NULL where the value is 0; negatives, NaN and NULL stay as they are."""
    return F.nullif(_col(c), F.lit(0))


def in_millions(c: str | Column, places: int = 4) -> Column:
    """Whole units as millions, rounded half away from zero on the exact value.

    The division runs in decimal arithmetic, so 150 gives 0.0002 rather than
    the 0.0001 a binary double would round to.
    """
    exact = _col(c).try_cast("decimal(38,6)") / F.lit(1_000_000)
    return F.round(exact, places).cast("double")


def placeholder_to_null(c: str | Column, placeholders: Iterable[str] = TEXT_PLACEHOLDERS) -> Column:
    """NULL where the trimmed, lower-cased text is a placeholder.

    Only the space character is trimmed for the test; any other value comes
    back unchanged, untrimmed.
    """
    s = _col(c)
    return F.when(~F.lower(F.trim(s)).isin(list(placeholders)), s)


def null_unless_counted(value: str | Column, count: str | Column) -> Column:
    """NULL where ``count`` is 0; a NULL count keeps the value."""
    return F.when(~_col(count).eqNullSafe(0), _col(value))


def ratio_above_floor(numerator: str | Column, denominator: str | Column, floor: float = 10.0) -> Column:
    """``numerator / denominator`` where the denominator is at least ``floor``."""
    d = _col(denominator)
    n = _col(numerator)
    return F.when((d >= floor) & n.isNotNull(), F.try_divide(n, d))


def filled_count(columns: Iterable[str]) -> Column:
    """How many of ``columns`` are not NULL in a row (NaN and '' count)."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
