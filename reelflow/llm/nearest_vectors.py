"""Approximate nearest neighbours by cross-polytope hashing.

A vector is scaled to length 1 and turned by a pseudo-random rotation: three
rounds of random signs and a fast Hadamard transform.  Its hash is the signed
axis it lies nearest to.  Every table has rotations of its own.  A query looks
into the buckets of its nearest axes in every table (multiprobe), equally many
however large the table is, and the candidates found there are ranked by their
exact distance.  A query that meets too few vectors this way looks into all
buckets of one table, which hold every vector once.

Rows are dealt by table and bucket, and each task compares one bucket's queries
with its vectors as a block of numbers, keeping only the best for each query.
Buckets are dealt in pieces, more for larger tables, so a bucket holding most
of the rows still fits its tasks.

Defined results: vectors that are NULL, zero, or hold a NULL or non-finite
component take no part; vectors are compared with vectors of the same length;
ties go to the smaller id; a query with fewer candidates gets fewer rows; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.shipping import ship_by_value
from reelflow.llm.vectors import best_per_query, distinct_vectors, usable
from reelflow.sources import tables

TABLES = 16
PROBES = 8
#: Vectors that a piece of a bucket is meant to hold.
PIECE = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of every row; the width is a power of two."""
    width, step = rows.shape[1], 1
    while step < width:
        halves = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
        rows, step = rows.reshape(len(rows), width), step * 2
    return rows


def nearest_axes(vectors: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """The ``probes`` signed axes (None: all) nearest to each vector after the
    table's rotation, nearest first."""
    size = vectors.shape[1]
    width = max(2, 1 << (size - 1).bit_length())
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], size=(3, width))
    turned = np.zeros((len(vectors), width))
    turned[:, :size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for s in signs:
        turned = hadamard(turned * s) / np.sqrt(width)
    return np.argsort(np.concatenate([-turned, turned], axis=1), axis=1, kind="stable")[:, :probes]


def hashed(rows: DataFrame, tables_: int, probes: int | None) -> DataFrame:
    """One row for every table and probe: ``number, vector, table, bucket``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                vectors = part.column("vector").flatten().to_numpy().reshape(-1, length).astype(np.float64)
                for table in range(tables_):
                    for axis in nearest_axes(vectors, table, probes).T:
                        # Vectors of different lengths never share a bucket.
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns, pa.array(np.full(len(axis), table)), pa.array(axis + int(length) * 2**32)],
                            names=["number", "vector", "table", "bucket"])

    return rows.select("number", F.col("vector").cast("array<double>").alias("vector")).mapInArrow(
        run, "number bigint, vector array<double>, table bigint, bucket bigint")


def nearest_in_block(k: int):
    """For one piece of a bucket: every query's ``k`` nearest vectors."""
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query", "number", "score"]
        if not index.num_rows or not queries.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        x, q = matrix(index), matrix(queries)
        number, asked, out = index.column("number").to_numpy(), queries.column("number").to_numpy(), []
        squares = (x * x).sum(axis=1)
        for start in range(0, len(q), 512):
            part = q[start:start + 512]
            rough = squares - 2 * part @ x.T
            most = min(k, len(x))
            # Rounding must not push out a tie: everything up to the k-th
            # nearest and a little beyond is measured exactly.
            limit = np.partition(rough, most - 1, axis=1)[:, most - 1:most]
            row, col = np.nonzero(rough <= limit + 1e-9 * (1 + np.abs(limit)))
            exact = np.sqrt(((part[row] - x[col]) ** 2).sum(axis=1))
            out.append((asked[start + row], number[col], exact))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=names)

    return run


def nearest_neighbours(spark: SparkSession, rows: DataFrame, is_query: Column, k: int = 10, tables_: int = TABLES,
                       probes: int = PROBES, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` (Euclidean distance) for the rows of
    ``rows`` where ``is_query`` holds, searched among all rows."""
    config.ensure_checkpoint_dir(spark)
    valid = rows.filter(usable(F.col(vector_col), allow_zero=False) & F.col(id_col).isNotNull())
    pairs = valid.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asked"))
    distinct = distinct_vectors(pairs, k).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    asked = pairs.filter("asked").join(distinct.select("vector", F.col("number").alias("query")), "vector")
    asked = asked.select(F.col("id").alias("query_id"), "query", "vector").checkpoint()

    table = distinct.agg(F.count(F.lit(1)).alias("vectors"), F.max(F.size("vector")).alias("length")).first()
    axes = 2 << max(1, ((table["length"] or 1) - 1).bit_length())
    pieces = max(1, table["vectors"] // (axes * PIECE))
    index = hashed(distinct, tables_, 1).withColumn("piece", F.pmod(F.xxhash64("number"), F.lit(pieces).cast("bigint")))
    every_piece = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(pieces - 1).cast("bigint")))
    key = ["table", "bucket", "piece"]

    def met(queries: DataFrame, tables_: int, probes: int | None) -> DataFrame:
        probing = hashed(queries, tables_, probes).withColumn("piece", every_piece)
        return index.filter(F.col("table") < tables_).groupBy(*key).cogroup(probing.groupBy(*key)).applyInArrow(
            nearest_in_block(k + 1), "query bigint, number bigint, score double")

    queries = asked.select(F.col("query").alias("number"), "vector").dropDuplicates(["number"])
    near = met(queries, tables_, probes).groupBy("query", "number").agg(F.min("score").alias("score")).checkpoint()
    enough = near.groupBy("query").count().filter(F.col("count") > k).select(F.col("query").alias("number"))
    short = queries.join(enough, "number", "left_anti").checkpoint()
    if not short.isEmpty():
        near = near.unionByName(met(short, 1, None))
    found = near.groupBy("query", "number").agg(F.min("score").alias("score"))
    found = found.join(distinct.select("number", "ids"), "number")
    return best_per_query(found, asked.select("query", "query_id"), k, F.col("score").asc())


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector."""
    rows = tables.read_table(spark, folder, "embeddings")
    return nearest_neighbours(spark, rows, F.col("vec_id") % 100 == 0)


ship_by_value(__name__)
