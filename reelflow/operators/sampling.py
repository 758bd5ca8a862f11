"""Bounded, reproducible point samples for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_points(df: DataFrame, columns: Sequence[str], limit: int = 10_000,
                    key: str = "id", seed: int = 42) -> DataFrame:
    """At most ``limit`` rows whose ``columns`` are all non-NULL and not NaN.

    The rows kept are those with the smallest seeded hash of ``key``, so the
    same rows come back under any partitioning; with at most ``limit``
    qualifying rows all of them are returned.  Planned as a bounded top-k.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
    h = F.xxhash64(F.lit(seed), F.col(key))
    return (df.filter(cond)
              .orderBy(h, F.col(key))
              .limit(limit)
              .select(*columns))
