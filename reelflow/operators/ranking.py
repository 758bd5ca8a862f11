"""Top-k rankings and substring searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(column: str, ascending: bool, nulls_first: bool | None = None) -> Column:
    """An ordering on ``column``.  By default NULLs sort first ascending and
    last descending; NaN sorts above every number."""
    c = F.col(column)
    if nulls_first is None:
        nulls_first = ascending
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def top_k(df: DataFrame, metric: str, ascending: bool = False, limit: int = 10,
          tiebreak: Sequence[str] = ("id",), drop_nulls: bool = False,
          nulls_first: bool | None = None) -> DataFrame:
    """The first ``limit`` rows by ``metric``, ties broken by ``tiebreak``
    ascending.  No rank column is added.

    Sort and limit stay adjacent, so Spark plans a bounded top-k (each task
    keeps ``limit`` rows; one task merges them) instead of a global sort.
    """
    if drop_nulls:
        df = df.filter(F.col(metric).isNotNull())
    order = [sort_key(metric, ascending, nulls_first)] + [F.col(t).asc_nulls_first() for t in tiebreak]
    return df.orderBy(*order).limit(limit)


def ordered(df: DataFrame, metric: str, ascending: bool = False,
            tiebreak: Sequence[str] = ("id",), nulls_first: bool | None = None) -> DataFrame:
    """All rows sorted by ``metric`` then ``tiebreak`` (a range-partitioned
    sort, for unbounded result lists)."""
    order = [sort_key(metric, ascending, nulls_first)] + [F.col(t).asc_nulls_first() for t in tiebreak]
    return df.orderBy(*order)
