"""Exact medians of groups of any size.

A group's values are never gathered.  Its median is closed in on: the values
are counted by range, and only the range that holds the median is looked at
again, until few values are left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import config

#: Ranges into which a group's values are split at a time.
RANGES = 64
#: Values of one group that are sorted in one task, at most.
SORTED_VALUES = 100_000


def lower_medians(spark: SparkSession, rows: DataFrame, keys: Sequence[str], value: str,
                  sorted_values: int = SORTED_VALUES) -> DataFrame:
    """``keys, n, median`` of every group: the number of its values, and the
    value at rank ``ceil(n / 2)`` in ascending order.

    ``rows`` is read once for every round, so it should be stored.  NULL keys
    are groups of their own; NULL values are left out.
    """
    config.ensure_checkpoint_dir(spark)
    # NULL keys would not meet in a join, so groups go by their keys in a struct.
    valued = rows.filter(F.col(value).isNotNull()).select(F.struct(*keys).alias("key"), F.col(value).alias("x"))
    groups = valued.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high"))
    open_ = groups.select("key", "n", "low", "high", F.col("n").alias("inside"),
                          F.ceil(F.col("n") / 2).alias("place")).checkpoint()
    few = (F.col("inside") <= sorted_values) | (F.col("low") == F.col("high"))
    ready = open_.filter(few)
    while not (crowded := open_.filter(~few)).isEmpty():
        open_ = _narrowed(valued, crowded).checkpoint()
        ready = ready.unionByName(open_.filter(few))

    # Equal values are counted before the rest is sorted.
    counted = _inside(valued, ready).groupBy("key", "n", "place", "x").agg(F.count(F.lit(1)).alias("copies"))
    upto = F.sum("copies").over(Window.partitionBy("key").orderBy("x"))
    reached = counted.withColumn("upto", upto).filter(F.col("upto") >= F.col("place"))
    return reached.groupBy("key", "n").agg(F.min("x").alias("median")).select("key.*", "n", "median")


def _inside(valued: DataFrame, groups: DataFrame) -> DataFrame:
    return valued.join(groups, "key").filter(F.col("x").between(F.col("low"), F.col("high")))


def _narrowed(valued: DataFrame, groups: DataFrame) -> DataFrame:
    """The same groups with the range that holds the median, and the median's
    place in it."""
    inner = _inside(valued, groups)
    shares = [i / RANGES for i in range(1, RANGES)]
    borders = inner.groupBy("key").agg(F.array_distinct(F.percentile_approx("x", shares)).alias("borders"))
    # A border is a range of its own, so a value that fills a group gets one too.
    below = F.size(F.filter("borders", lambda b: b < F.col("x")))
    upto = F.size(F.filter("borders", lambda b: b <= F.col("x")))
    counted = inner.join(borders, "key").groupBy("key", "n", "place", (below + upto).alias("range")).agg(
        F.count(F.lit(1)).alias("inside"), F.min("x").alias("low"), F.max("x").alias("high"))
    before = F.sum("inside").over(Window.partitionBy("key").orderBy("range")) - F.col("inside")
    holds = (F.col("before") < F.col("place")) & (F.col("place") <= F.col("before") + F.col("inside"))
    return counted.withColumn("before", before).filter(holds).select(
        "key", "n", "low", "high", "inside", (F.col("place") - F.col("before")).alias("place"))
