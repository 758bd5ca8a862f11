"""Value profiles and count tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Accuracy handed to ``percentile_approx``: the rank error stays below
#: n / ACCURACY, comfortably inside a 1e-4 relative rank tolerance.
ACCURACY = 100_000


def value_counts(df: DataFrame, columns: Sequence[str], top: int = 20) -> DataFrame:
    """The ``top`` most frequent values of each column as
    ``(column_name, value, rows)``.

    NULL is a value; values are compared as text.  Ties go to the smaller
    value, NULL first.  One scan: the columns are unpivoted, counted in one
    aggregation (combined per task before the shuffle) and cut to ``top`` per
    column with a group-limited window, which also limits per task first.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.column_name", "p.value")
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first())
    return (counted.withColumn("__r", F.row_number().over(w))
                   .filter(F.col("__r") <= top).drop("__r"))


def unpivot_counts(df: DataFrame, names: Sequence[str], key: str = "stage", value: str = "rows") -> DataFrame:
    """A one-row frame of counts as ``(key, value)`` rows, in ``names`` order."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(key), F.col(n).cast("bigint").alias(value)) for n in names])).alias("s")
    ).select(f"s.{key}", f"s.{value}")
