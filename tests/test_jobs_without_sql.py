"""Jobs whose result SQL cannot state exactly: checked against brute force
in plain Python, rank tolerances or held-out accuracy; plus plan checks."""

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from reelflow.plans import fetching, modeling, quality
from support import assert_same_rows


def _brute_fetch(folder):
    requests = pq.read_table(f"{folder}/movie_requests.parquet").to_pylist()
    replies = pq.read_table(f"{folder}/api_responses.parquet").to_pylist()
    first = {}
    for r in sorted(replies, key=lambda r: r["response_id"]):
        first.setdefault((r["movie_id"], r["attempt"]), r)
    out = {}
    for k in {r["movie_id"] for r in requests if r["movie_id"] is not None}:
        result = (k, False, None, "Max retries reached.", 6)
        for a in range(1, 7):
            r = first.get((k, a))
            if r is None or r["http_status"] is None or r["http_status"] >= 400:
                continue
            try:
                body = json.loads(r["body"])
            except (TypeError, ValueError):
                continue
            if isinstance(body, dict) and body.get("status_code") == 34:
                result = (k, False, None, "Movie not found", a)
            else:
                result = (k, True, r["body"], None, a)
            break
        out[k] = result
    return out


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_fetch_outcomes_match_brute_force(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    got = {r["movie_id"]: tuple(r) for r in fetching.fetch_movie_details_job(spark, folder).collect()}
    assert got == _brute_fetch(folder)


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_api_status_by_day(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    assert_same_rows(fetching.api_status_by_day_job(spark, folder), folder, fetching.API_STATUS_BY_DAY_SQL)


def test_latency_quantiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    replies = pq.read_table(f"{folder}/api_responses.parquet").to_pylist()
    by_class = defaultdict(list)
    for r in replies:
        s = r["http_status"]
        by_class["timeout" if s is None else f"{s // 100}xx"].append(r["elapsed_ms"])
    rows = fetching.fetch_latency_quantiles_job(spark, folder).collect()
    assert len(rows) == 3 * len(by_class)
    for r in rows:
        values = sorted(by_class[r["status_class"]])
        n = len(values)
        assert r["n"] == n
        target, tol = math.ceil(r["q"] * n), math.ceil(0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["latency_ms"]]
        assert any(abs(k - target) <= tol for k in ranks)


def test_distinct_people_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = pq.read_table(f"{folder}/movie_records.parquet", columns=["id", "release_date", "credits"]).to_pylist()
    exact = defaultdict(set)
    import datetime
    for r in rows:
        if r["id"] is None:
            continue
        year = None
        d = r["release_date"]
        if d and len(d) == 10 and d[4] == "-" and d[7] == "-":
            try:
                year = datetime.date.fromisoformat(d).year
            except ValueError:
                year = None
        people = exact[year]
        c = r["credits"] or {}
        for k in ("cast", "crew"):
            people.update(p["id"] for p in (c.get(k) or []) if p and p["id"] is not None)
    got = {r["release_year"]: r["people"] for r in quality.distinct_people_per_year_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for y, ids in exact.items():
        assert abs(got[y] - len(ids)) <= 0.05 * len(ids)


def test_revenue_model_beats_the_mean_on_held_out_movies(spark, data_dir):
    row = modeling.revenue_model_job(spark, f"{data_dir}/sf0.01").first()
    assert row["n_train"] > 0 and row["n_test"] > 0
    assert row["rmse"] < row["baseline_rmse"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_key_list_coverage_matches_brute_force(spark, data_dir, sub):
    from reelflow.plans import movies_sql
    from support import duck_rows
    folder = f"{data_dir}/{sub}"
    outcomes = _brute_fetch(folder)
    requests = pq.read_table(f"{folder}/movie_requests.parquet").to_pylist()
    landed = {r["id"] for r in pq.read_table(f"{folder}/movie_records.parquet", columns=["id"]).to_pylist()
              if r["id"] is not None}
    kept = {int(r[0]) for r in duck_rows(folder, movies_sql.CLEAN_MOVIES_SQL)[1]}
    lists = defaultdict(set)
    for r in requests:
        if r["movie_id"] is not None:
            lists[r["list_name"]].add(r["movie_id"])
    want = {name: (len(ids), sum(outcomes[i][1] for i in ids), len(ids & landed), len(ids & kept))
            for name, ids in lists.items()}
    got = {r["list_name"]: tuple(r)[1:] for r in fetching.key_list_coverage_job(spark, folder).collect()}
    assert got == want
