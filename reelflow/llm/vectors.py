"""Vector tables prepared for searching: usable rows, equal vectors collapsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column, allow_zero: bool = True) -> Column:
    """Is the vector non-NULL, with only finite components (and, if asked, at
    least one that is not zero)?"""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    ok = vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)
    if not allow_zero:
        ok = ok & F.exists(vector, lambda x: x != 0)
    return F.coalesce(ok, F.lit(False))


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """``vector, ids``: every distinct vector with its ``k + 1`` smallest ids.

    A search for ``k`` neighbours that breaks ties by id never needs more of a
    vector's copies, so a vector that fills much of the table costs no more
    than any other.  ``rows`` has ``id, vector``.  Copies are cut down per part
    of the ids first, so they never meet in one task.
    """
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
    parts = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(32)))
    few = parts.withColumn("n", first("vector", "part")).filter(F.col("n") <= k + 1)
    return (few.withColumn("n", first("vector")).filter(F.col("n") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))


def best_per_query(found: DataFrame, queries: DataFrame, k: int, best_first: Column) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for every query.

    ``found`` has ``query`` (number of a distinct query vector), ``ids`` and
    ``score``; ``queries`` has ``query, query_id``.  A query is no result of
    its own.
    """
    rows = found.select("query", "score", F.explode("ids").alias("vec_id"))
    place = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(best_first, "vec_id"))
    # One more than asked for, as a query may be among its own neighbours.
    few = rows.withColumn("n", place("query")).filter(F.col("n") <= k + 1).drop("n")
    own = few.join(queries, "query").filter(F.col("vec_id") != F.col("query_id"))
    return (own.withColumn("rank", place("query_id")).filter(F.col("rank") <= k)
               .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
