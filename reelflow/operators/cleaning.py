"""Deduplication and row filters."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.functions.values import filled_count


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str | Column,
                   tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """Keep one row per key: the row with the greatest ``order_by``.

    NULL keys form one group.  Planned as a window with a group limit of one,
    so Spark keeps only each map partition's newest row per key *before* the
    shuffle: a key holding a large share of the rows costs one row per map
    partition on the wire, not all of its copies.
    """
    o = F.col(order_by) if isinstance(order_by, str) else order_by
    order = [o.desc_nulls_last()] + [F.col(t).asc_nulls_first() if isinstance(t, str) else t
                                     for t in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    marker = "__latest_rank"
    return (df.withColumn(marker, F.row_number().over(w))
              .filter(F.col(marker) == 1)
              .drop(marker))


def require_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with NULL, or NaN for floating columns, in any listed column
    the frame has.  Empty strings pass."""
    cond = F.lit(True)
    for c in columns:
        if c not in df.columns:
            continue
        cond = cond & F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
    # Written as a conjunction so each term can be pushed on its own: the
    # terms on a deduplication key move below the window into the scan.
    return df.filter(cond)


def min_filled(df: DataFrame, columns: Iterable[str], minimum: int) -> DataFrame:
    """Keep rows with at least ``minimum`` non-NULL values among ``columns``
    (those the frame has).  NaN and '' count as filled."""
    present = [c for c in columns if c in df.columns]
    return df.filter(filled_count(present) >= minimum)


def keep_equal(df: DataFrame, column: str, value: object, drop: bool = True) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (NULL fails) and
    optionally drop the column.  No-op when the column is absent."""
    if column not in df.columns:
        return df
    kept = df.filter(F.col(column) == F.lit(value))
    return kept.drop(column) if drop else kept


def columns_first(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The same rows with the columns named in ``order`` first, as far as the
    frame has them; the others follow in their earlier order."""
    listed = [c for c in order if c in df.columns]
    return df.select(*[F.col(f"`{c}`") for c in listed + [c for c in df.columns if c not in listed]])


def explode_pieces(df: DataFrame, column: str, out: str, keep: Sequence[str], sep: str = "|") -> DataFrame:
    """One row per piece of joined text: split at every ``sep``, trimmed,
    empty pieces dropped.  NULL text gives no rows.

    Written as split, explode, trim and filter so the whole step stays in
    generated code (no lambda).
    """
    return (df.select(*keep, F.explode(F.split(F.col(column), re.escape(sep))).alias(out))
              .withColumn(out, F.trim(F.col(out)))
              .filter(F.col(out) != ""))
