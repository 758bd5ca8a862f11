"""Vector searches against brute force, on vectors made up for the tests and on
the smallest tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm import nearest_vectors, top_scores

SCHEMA = "vec_id long, embedding array<double>, score string"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, one of them very often, and rows that take no part."""
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=12).tolist(), "x") for i in range(600)]
    rows += [(i, rows[7][1], "x") for i in range(600, 900)]
    return rows + [(900, None, "x"), (950, [], "x"), (1000, [0.0] * 12, "x"), (1050, [float("nan")] * 12, "x"),
                   (1100, [None] + [1.0] * 11, "x"), (1150, [float("inf")] * 12, "x"), (None, [1.0] * 12, "x")]


def expected(rows, step, k, score, zero_counts):
    usable = [(i, np.array(v)) for i, v, _ in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and (zero_counts or any(v))]
    out = []
    for i, q in usable:
        if i % step == 0:
            order = sorted((score(q, v), j) for j, v in usable if j != i)
            out += [(i, rank + 1, j, s) for rank, (s, j) in enumerate(order[:k])]
    return sorted(out)


def test_top_scores_are_exact(spark, vectors):
    integers = lambda v: np.floor(256 * v).astype(int)
    score = lambda a, b: -int(integers(a) @ integers(b))
    found = top_scores.top_inner_products(spark, spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 50 == 0)
    assert sorted((r.query_id, r["rank"], r.vec_id, -r.score) for r in found.collect()) == \
        expected(vectors, 50, 5, score, True)


@pytest.mark.parametrize("count", [0, 1, 4])
def test_fewer_vectors_than_asked_for(spark, vectors, count):
    table = spark.createDataFrame(vectors[:count], SCHEMA)
    for search in (top_scores.top_inner_products, nearest_vectors.nearest_neighbours):
        found = search(spark, table, F.col("vec_id") >= 0).collect()
        assert len(found) == count * max(0, count - 1)


def test_nearest_vectors_of_a_small_table(spark, vectors):
    found = nearest_vectors.nearest_neighbours(spark, spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 100 == 0)
    distance = lambda a, b: float(np.sqrt(((a - b) ** 2).sum()))
    rows = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())
    wanted = expected(vectors, 100, 10, distance, False)
    assert [r[:3] for r in rows] == [r[:3] for r in wanted]
    assert np.allclose([r[3] for r in rows], [r[3] for r in wanted], rtol=0, atol=1e-12)


def test_buckets_looked_into_do_not_depend_on_the_number_of_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1200, 16)))]
    asked, hashed = [], nearest_vectors.hashed
    monkeypatch.setattr(nearest_vectors, "hashed", lambda df, tables, probes: asked.append(probes) or hashed(df, tables, probes))
    for count in (300, 1200):
        table = spark.createDataFrame(rows[:count], "vec_id long, embedding array<double>")
        nearest_vectors.nearest_neighbours(spark, table, F.col("vec_id") % 100 == 0)
    assert asked == [1, nearest_vectors.PROBES] * 2


def test_recall_of_bucket_search(spark):
    """Looking into few of the buckets still finds most true neighbours."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 64))
    x = (centres[rng.integers(60, size=4000)] + 0.7 * rng.normal(size=(4000, 64))).round(6)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_neighbours(spark, table, F.col("vec_id") % 40 == 0).collect()
    got = {(r.query_id, r.vec_id) for r in found}
    true = set()
    for i in range(0, 4000, 40):
        apart = ((x - x[i]) ** 2).sum(axis=1)
        apart[i] = np.inf
        true |= {(i, int(j)) for j in np.argsort(apart)[:10]}
    assert len(got & true) >= 0.9 * len(true)


def test_stored_vectors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    queries = spark.read.parquet(f"{folder}/embeddings.parquet").filter("vec_id % 50 = 0").count()
    assert top_scores.top_scores_job(spark, folder).count() == 5 * queries
