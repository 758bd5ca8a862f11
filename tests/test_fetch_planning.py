"""Request timelines, next key lists and the clean table from landed lines,
against plain Python."""

import json

import pyarrow.parquet as pq
import pytest

from reelflow.operators.cleaning import columns_first
from reelflow.plans import fetch_planning, fetching, movies
from reelflow.sources import landing
from reelflow.sources.fetch import NOT_FOUND, classify_replies, replay_fetch
from support import ts

FOLDERS = pytest.mark.parametrize("sub", ["sf0.001", "odd"])


def _rows(data_dir, sub, table):
    return pq.read_table(f"{data_dir}/{sub}/{table}.parquet").to_pylist()


def _outcomes(spark, data_dir, sub):
    tables = [spark.read.parquet(f"{data_dir}/{sub}/{t}.parquet") for t in ("movie_requests", "api_responses")]
    return replay_fetch(*tables).collect()


@FOLDERS
def test_request_timeline(spark, data_dir, sub):
    took = {}
    for r in sorted(_rows(data_dir, sub, "api_responses"), key=lambda r: r["response_id"]):
        took.setdefault((r["movie_id"], r["attempt"]), r["elapsed_ms"])
    want = []
    for r in _outcomes(spark, data_dir, sub):
        start = 0
        for attempt in range(1, r.attempts + 1):
            end = start + took.get((r.movie_id, attempt), 10_000)
            want.append((r.movie_id, attempt, "en-US", start, end))
            start = end + 2000
    got = fetch_planning.fetch_request_timeline_job(spark, f"{data_dir}/{sub}").collect()
    assert sorted(map(tuple, got)) == sorted(want)


@FOLDERS
def test_next_key_list(spark, data_dir, sub):
    wanted, landed = {}, {}
    for latest, table, key, time in ((wanted, "movie_requests", "movie_id", "requested_at"),
                                     (landed, "movie_records", "id", "fetched_at")):
        for r in _rows(data_dir, sub, table):
            if r[key] is not None:
                latest[r[key]] = max(latest.get(r[key], r[time]), r[time])
    unknown = {r.movie_id for r in _outcomes(spark, data_dir, sub) if r.error == NOT_FOUND}
    want = [(i, "requested_again" if i in landed else "never_landed", at, landed.get(i)) for i, at in wanted.items()
            if i not in unknown and (i not in landed or landed[i] < at)]
    got = fetch_planning.next_key_list_job(spark, f"{data_dir}/{sub}").collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert want


def test_attempts_outside_known_runs_are_one_row(spark):
    """An attempt logged twice, a run without attempts, and missing or unknown runs."""
    at = [ts(f"2026-03-01T00:00:0{i}") for i in range(5)]
    runs = spark.createDataFrame([(1, "popular", at[0]), (2, "idle", at[0])], "run_id long, list_name string, started_at timestamp_ntz")
    log = spark.createDataFrame([
        (1, 1, 7, 1, at[1], 500), (2, 1, 7, 2, at[2], 200), (3, 1, 7, 2, at[2], 200), (4, 1, 8, 1, at[1], None),
        (5, None, 7, 1, at[3], 404), (6, 99, 7, 1, at[4], 200)],
        "log_id long, run_id long, movie_id long, attempt int, ended_at timestamp_ntz, http_status int")
    got = {r.run_id: tuple(r)[1:] for r in fetch_planning.fetch_run_report(runs, log).collect()}
    assert got == {1: ("popular", at[0], 3, 1, 2, 1, at[2]), 2: ("idle", at[0], 0, 0, 0, 0, None),
                   None: (None, None, 2, 0, 1, 0, at[4])}


def test_replies_are_parsed_once(spark, data_dir):
    replies = spark.read.parquet(f"{data_dir}/sf0.001/api_responses.parquet")
    plan = classify_replies(replies).filter("verdict != 'fail'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


# ---- landed lines -----------------------------------------------------------

@FOLDERS
def test_clean_table_from_landed_files(spark, data_dir, tmp_path, sub):
    last = {}
    for r in sorted(_rows(data_dir, sub, "landed_lines"), key=lambda r: (r["file_name"].encode(), r["line_no"])):
        if landing.classify_line(r["line"]) == "ok":
            last[json.loads(r["line"])["id"]] = r["line"].strip()
    (tmp_path / "last.jsonl").write_text("\n".join(last.values()), encoding="utf-8")
    want = movies.clean(landing.read_records(spark, str(tmp_path / "last.jsonl"))).drop("fetched_at")
    got = fetching.clean_landed_files_job(spark, f"{data_dir}/{sub}")
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.count() > 10


def test_deeply_nested_line_is_malformed():
    """A line made up of opening brackets only is no record."""
    assert landing.classify_line("[" * 100_000) == "malformed"
    assert landing.classify_line('{"id": ' + "[" * 100_000) == "malformed"


def test_landed_bodies_find_their_keys(spark, tmp_path):
    """Two keys share a body; text beyond ASCII stays as it is."""
    rows = [(1, True, '{"id":1}'), (2, True, '{"t":"Ünï"}'), (3, True, '{"id":1}'), (4, False, None)]
    outcomes = spark.createDataFrame(rows, "movie_id long, ok boolean, body string")
    landing.land_bodies(outcomes, str(tmp_path / "landed"))
    got = landing.read_landed_lines(spark, str(tmp_path / "landed"), outcomes)
    assert sorted(map(tuple, got.collect())) == [(i, body) for i, ok, body in rows if ok]


def test_columns_in_order_keep_unlisted_ones(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "extra int, b int, `own.name` int, a int")
    ordered = columns_first(df, ["a", "absent", "b"])
    assert ordered.columns == ["a", "b", "extra", "own.name"]
    assert tuple(ordered.first()) == (4, 2, 1, 3)
