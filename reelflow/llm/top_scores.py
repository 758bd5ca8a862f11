"""Exact top-k inner products by a three-phase uniform threshold.

Vectors are turned into integers and cut into ``SEGMENTS`` parts, so that a
query's score is the sum of one partial score from each segment, and every
segment has its own lists of partial scores:

1. every list reports its best entries and its smallest score; the exact
   totals of the reported vectors give a cutoff that the k-th best total
   cannot fall below;
2. the cutoff, shared out evenly over the segments, goes back to the lists,
   which report every entry that reaches its share.  A total above the cutoff
   needs at least one such entry, so no result is missed;
3. the totals of the reported vectors are completed exactly.

Queries and vectors meet in blocks of bounded size, which hold one segment
each and are worked through as integer matrices.

Defined results: vectors that are NULL or hold a NULL or non-finite component
take no part; vectors are compared with vectors of the same length; ties go to
the smaller id; a query with fewer candidates gets fewer rows; an empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.shipping import ship_by_value
from reelflow.llm.vectors import best_per_query, distinct_vectors, usable
from reelflow.sources import tables

SEGMENTS = 2
#: Best entries that a list reports in phase 1, ``k + 1`` at least.  Longer
#: reports bring the cutoff nearer to the k-th best total, so that fewer entries
#: reach it in phase 2.
HEAD = 64
#: Vectors and queries in one block.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048

_CELL = ["length", "segment", "vector_block", "query_block"]


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def _matrix(part: pa.Table) -> np.ndarray:
    """Doubles hold the integers and their sums exactly, and multiply faster."""
    return part.column("part").combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1).astype(np.float64)


def _sides(cell: pa.Table):
    asked = cell.column("asked").to_numpy()
    vectors, queries = cell.filter(pa.array(~asked)), cell.filter(pa.array(asked))
    return vectors, queries, vectors.num_rows and queries.num_rows


def list_heads(k: int):
    """Phase 1: each query's best entries of a block's list, and the smallest
    score as an entry without vector."""
    def run(cell: pa.Table) -> pa.Table:
        vectors, queries, some = _sides(cell)
        segment = cell.column("segment")[0].as_py()
        found = []
        if some:
            scores = _matrix(queries) @ _matrix(vectors).T
            most = min(k, scores.shape[1])
            best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
            number, query = vectors.column("number").to_numpy(), queries.column("number").to_numpy()
            found = [(np.repeat(query, most), number[best].ravel(), np.take_along_axis(scores, best, 1).ravel()),
                     (query, np.full(len(query), -1), scores.min(axis=1))]
        return _entries(found, segment)

    return run


def sufficient_entries(cell: pa.Table) -> pa.Table:
    """Phase 2: every entry that reaches its query's threshold."""
    vectors, queries, some = _sides(cell)
    found = []
    if some:
        x, number = _matrix(vectors).T, vectors.column("number").to_numpy()
        q, query = _matrix(queries), queries.column("number").to_numpy()
        threshold = queries.column("threshold").to_numpy()
        for start in range(0, len(q), 256):
            scores = q[start:start + 256] @ x
            row, col = np.nonzero(scores >= threshold[start:start + 256, None])
            found.append((query[start + row], number[col], scores[row, col]))
    return _entries(found, cell.column("segment")[0].as_py())


def _entries(found: list, segment: int) -> pa.Table:
    query, number, score = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    return pa.table({"query": query.astype(np.int64), "number": number.astype(np.int64),
                     "segment": np.full(len(query), segment, dtype=np.int64), "partial": score.astype(np.int64)})


_ENTRIES = "query bigint, number bigint, segment bigint, partial bigint"


def _inner_product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("bigint"), lambda total, x: total + x)


def top_inner_products(spark: SparkSession, rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows where ``is_query``
    holds: the ``k`` highest integer inner products among all other rows."""
    config.ensure_checkpoint_dir(spark)
    valid = rows.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    pairs = valid.select(F.col(id_col).alias("id"), integer_vector(F.col(vector_col)).alias("vector"),
                         is_query.alias("asked"))
    distinct = distinct_vectors(pairs, k).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = distinct.select("vector", F.col("number").alias("query"))
    asked = pairs.filter("asked").join(numbered, "vector").select(F.col("id").alias("query_id"), "query").checkpoint()
    questions = distinct.join(asked.select(F.col("query").alias("number")).distinct(), "number", "left_semi")

    blocks = max(1, -(-distinct.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-questions.count() // BLOCK_QUERIES))

    def cells(queries: DataFrame) -> DataFrame:
        """Vectors and queries, each segment in every block it is needed in."""
        size = F.ceil(F.size("vector") / SEGMENTS).cast("int")
        segment = F.explode(F.sequence(F.lit(0), F.least(F.lit(SEGMENTS), F.size("vector")) - 1)).alias("segment")
        part = F.slice("vector", F.col("segment") * size + 1, size).alias("part")
        own = lambda n: F.pmod(F.xxhash64("number"), F.lit(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

        def lay_out(side: DataFrame, asked_: bool, threshold: Column) -> DataFrame:
            cut = side.select("*", segment).select("number", F.size("vector").alias("length"), "segment", part,
                                                   F.lit(asked_).alias("asked"), threshold.alias("threshold"))
            cut = cut.filter(F.size("part") > 0)
            if asked_:
                return cut.withColumn("query_block", own(query_blocks)).withColumn("vector_block", every(blocks))
            return cut.withColumn("vector_block", own(blocks)).withColumn("query_block", every(query_blocks))

        threshold = F.element_at("thresholds", F.col("segment") + 1) if "thresholds" in queries.columns else F.lit(0.0)
        return lay_out(distinct, False, F.lit(0.0)).unionByName(lay_out(queries, True, threshold))

    # Phase 1: list heads, and the exact totals of the vectors they name.
    head = max(HEAD, k + 1)
    heads = cells(questions).groupBy(*_CELL).applyInArrow(list_heads(head), _ENTRIES).checkpoint()
    place = F.row_number().over(Window.partitionBy("query", "segment").orderBy(F.col("partial").desc(), "number"))
    named = heads.filter("number >= 0").withColumn("n", place).filter(F.col("n") <= head).select("query", "number")
    totals = _with_totals(named.distinct(), distinct)
    counted = totals.join(distinct.select("number", F.size("ids").alias("copies")), "number")
    # The cutoff is the total of the (k+1)-th best row, copies counted, as a
    # query may be among its own results.
    upto = Window.partitionBy("query").orderBy(F.col("score").desc(), "number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = counted.withColumn("rows", F.sum("copies").over(upto)).filter(F.col("rows") >= k + 1)
    cutoff = reached.groupBy("query").agg(F.max("score").alias("cutoff"))
    least = heads.filter("number < 0").groupBy("query", "segment").agg(F.min("partial").alias("least"))
    least = least.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("segment", "least")))["least"].alias("least"))

    # Phase 2: scores are counted from each list's smallest one, so that none
    # is negative, and the cutoff is shared out evenly.  Without a cutoff
    # (fewer rows than asked for) every entry is sufficient.
    offset = F.aggregate("least", F.lit(0).cast("bigint"), lambda total, x: total + x)
    share = (F.col("cutoff") - offset) / F.size("least")
    limits = least.join(cutoff, "query", "left").select(
        F.col("query").alias("number"),
        F.transform("least", lambda x: F.coalesce(x + share, x.cast("double"))).alias("thresholds"))
    entries = cells(questions.join(limits, "number")).groupBy(*_CELL).applyInArrow(sufficient_entries, _ENTRIES)

    # Phase 3: complete the totals.
    found = _with_totals(entries.select("query", "number").distinct(), distinct)
    found = found.join(distinct.select("number", "ids"), "number")
    return best_per_query(found, asked, k, F.col("score").desc())


def _with_totals(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``query, number, score``: exact inner products of pairs of vectors."""
    x = distinct.select("number", F.col("vector").alias("x"))
    q = distinct.select(F.col("number").alias("query"), F.col("vector").alias("q"))
    return pairs.join(x, "number").join(q, "query").select("query", "number", _inner_product("x", "q").alias("score"))


def top_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-scoring vectors for every fiftieth vector."""
    rows = tables.read_table(spark, folder, "embeddings")
    return top_inner_products(spark, rows, F.col("vec_id") % 50 == 0)


ship_by_value(__name__)
