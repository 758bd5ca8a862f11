"""Influence scores, similar casts and exact medians against plain Python."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelflow.operators.graph import member_scores
from reelflow.operators.selection import lower_medians
from reelflow.plans import network
from support import cast


# ---- influence --------------------------------------------------------------

def solved(groups, damping=0.85):
    """The scores by solving the equations directly."""
    members = sorted(set().union(*groups))
    place = {m: i for i, m in enumerate(members)}
    share = np.zeros((len(members), len(groups)))
    for g, own in enumerate(groups):
        share[[place[m] for m in own], g] = 1
    flow = (share / share.sum(axis=0)) @ (share / share.sum(axis=1, keepdims=True)).T
    base = np.full(len(members), (1 - damping) / len(members))
    return dict(zip(members, np.linalg.solve(np.eye(len(members)) - damping * flow, base)))


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_influence(spark, data_dir, sub):
    lists = defaultdict(set)
    for r in pq.read_table(f"{data_dir}/{sub}/movie_records.parquet", columns=["id", "fetched_at", "credits"]).to_pylist():
        credits = r["credits"] or {}
        named = {p["id"] for p in (credits.get("cast") or []) + (credits.get("crew") or []) if p and p["id"] is not None}
        lists[r["id"] if r["id"] is not None else r["fetched_at"]] |= named
    want = solved([own for own in lists.values() if own])
    got = {r["person_id"]: r["rank"] for r in network.person_influence_job(spark, f"{data_dir}/{sub}").collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[p] / want[p] - 1) for p in want) < 1e-4
    assert math.isclose(sum(got.values()), 1, rel_tol=1e-4)


def test_influence_where_one_member_is_everywhere(spark):
    """Separate parts, a single member, and one member of nearly all groups."""
    groups = [{0, i, i + 1} for i in range(1, 60)] + [{100, 101}, {100, 102}, {200}]
    rows = [(g, m) for g, own in enumerate(groups) for m in own]
    scores = member_scores(spark, spark.createDataFrame(rows, "group long, member long")).collect()
    want = solved(groups)
    assert max(abs(r.score / want[r.member] - 1) for r in scores) < 1e-4 and len(scores) == len(want)
    assert member_scores(spark, spark.createDataFrame([], "group long, member long")).collect() == []


def test_influence_takes_few_rounds(spark, monkeypatch):
    """Every round moves all memberships, and stores its scores once."""
    rng = np.random.default_rng(5)
    rows = sorted({(g, int(m)) for g in range(200) for m in rng.zipf(1.5, 20) % 150})
    table, stored = spark.createDataFrame(rows, "group long, member long"), []
    store = type(table).checkpoint
    monkeypatch.setattr(type(table), "checkpoint", lambda df, *args: stored.append(1) or store(df, *args))
    scores = {r.member: r.score for r in member_scores(spark, table).collect()}
    want = solved([{m for h, m in rows if h == g} for g in range(200)])
    assert max(abs(scores[m] / want[m] - 1) for m in want) < 1e-4
    assert len(stored) <= 12


# ---- similar sets -----------------------------------------------------------


# ---- medians ----------------------------------------------------------------

@pytest.mark.parametrize("sorted_values", [100_000, 5])
def test_medians_of_large_and_odd_groups(spark, sorted_values):
    """One value that fills a group, few values, a long tail, missing keys."""
    rng = np.random.default_rng(4)
    groups = {"tail": (rng.pareto(1, 3001) * 10).tolist(), "same": [2.5] * 900 + [1.0, 9.0], "two": [4.0, 3.0],
              None: rng.integers(-50, 50, 400).astype(float).tolist(), "halves": [1.0] * 50 + [2.0] * 50}
    rows = [(k, None, x) for k, own in groups.items() for x in [*own, None]]
    table = spark.createDataFrame(rows, "a string, b int, x double").repartition(4)
    got = {r.a: (r.b, r.n, r["median"]) for r in lower_medians(spark, table, ["a", "b"], "x", sorted_values).collect()}
    assert got == {k: (None, len(own), sorted(own)[(len(own) - 1) // 2]) for k, own in groups.items()}


# ---- names ------------------------------------------------------------------
