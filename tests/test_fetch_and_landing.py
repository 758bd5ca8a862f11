"""Fetching with retries (replayed and live with a fake transport), landing
and line classification."""

import datetime
import json
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from reelflow.sources import fetch, landing, resumable

FAKE_KEY = "not-a-real-key-123"  # made up for the test


def fake_transport(key, attempt):
    """Scripted replies by key % 10 (made up for the test)."""
    body = json.dumps({"id": key, "title": f"Film {key}", "popularity": 1.5})
    kind = key % 10
    if kind == 0:
        return fetch.Reply(404, json.dumps({"status_code": 34}))
    if kind == 1:
        return fetch.Reply(200, json.dumps({"success": False, "status_code": 34}))
    if kind == 2 and attempt <= 2:
        raise fetch.TransportTimeout(f"timed out https://api/movie/{key}?api_key={FAKE_KEY}")
    if kind == 3:
        return fetch.Reply(500, "<html>error</html>")
    if kind == 4 and attempt == 1:
        return fetch.Reply(429, "{}")
    if kind == 5 and attempt == 1:
        return fetch.Reply(200, '{"id": 5, "title": ')
    return fetch.Reply(200, body)


def test_live_fetch_with_fake_transport(spark):
    keys = spark.createDataFrame([(k,) for k in range(20, 30)] + [(None,), (22,)], "movie_id bigint")
    got = {r["movie_id"]: r for r in fetch.http_fetch(keys, lambda: fake_transport, partitions=3,
                                                      secrets=(FAKE_KEY,)).collect()}
    assert len(got) == 10
    # By default an HTTP error is retried like any failed attempt.
    assert (got[20]["ok"], got[20]["error"], got[20]["attempts"]) == (False, fetch.GAVE_UP, 6)
    assert (got[21]["ok"], got[21]["attempts"]) == (False, 1)
    assert (got[22]["ok"], got[22]["attempts"]) == (True, 3)
    assert (got[23]["ok"], got[23]["error"], got[23]["attempts"]) == (False, fetch.GAVE_UP, 6)
    assert (got[24]["ok"], got[24]["attempts"]) == (True, 2)
    assert (got[25]["ok"], got[25]["attempts"]) == (True, 2)
    assert all(r["ok"] and r["attempts"] == 1 for k, r in got.items() if k % 10 >= 6)
    assert all(FAKE_KEY not in (r["error"] or "") for r in got.values())


def test_fail_fast_statuses(spark):
    out = fetch.fetch_one(20, fake_transport, retry_statuses=(429, 500, 502, 503))
    assert out["attempts"] == 1 and out["error"] == fetch.NOT_FOUND
    out = fetch.fetch_one(23, fake_transport, retry_statuses=(429,))
    assert out["attempts"] == 1 and "500" in out["error"]


def _replies(spark, rows):
    t0 = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(i, m, a, t0, s, 10, b) for i, (m, a, s, b) in enumerate(rows)],
        "response_id bigint, movie_id bigint, attempt int, received_at timestamp_ntz, http_status int, "
        "elapsed_ms int, body string")


def test_replay_rules(spark):
    rec = '{"id": 1, "popularity": NaN}'
    replies = _replies(spark, [
        (1, 1, 503, "<html>"), (1, 2, 200, rec), (1, 3, 200, '{"id": 1}'),
        (2, 1, 200, '{"success": false, "status_code": 34}'),
        (3, 1, 200, '{"id": 3'), (3, 1, 200, '{"id": 3}'), (3, 2, None, None),
        (4, 7, 200, '{"id": 4}'),
    ])
    keys = spark.createDataFrame([(1,), (2,), (3,), (4,), (1,), (None,)], "movie_id bigint")
    got = {r["movie_id"]: r for r in fetch.replay_fetch(keys, replies).collect()}
    assert (got[1]["ok"], got[1]["body"], got[1]["attempts"]) == (True, rec, 2)
    assert (got[2]["ok"], got[2]["error"], got[2]["attempts"]) == (False, fetch.NOT_FOUND, 1)
    # The first logged reply of attempt 1 (cut off) decides it; attempt 2 timed out.
    assert (got[3]["ok"], got[3]["error"], got[3]["attempts"]) == (False, fetch.GAVE_UP, 6)
    assert (got[4]["ok"], got[4]["attempts"]) == (False, 6)


def test_resumable_fetch_survives_stops(spark, tmp_path):
    replies = _replies(spark, [(k, 1, 200 if k % 3 else 404, json.dumps({"id": k})) for k in range(1, 40)])
    keys = spark.createDataFrame([(k,) for k in range(1, 40)], "movie_id bigint")
    store = str(tmp_path / "store")
    calls = []

    def counted_fetch(chunk_keys):
        calls.append(1)
        return fetch.replay_fetch(chunk_keys, replies)

    runs = 0
    while not resumable.run_resumable_fetch(spark, keys, counted_fetch, store, chunks=4, stop_after_steps=1):
        runs += 1
    assert runs > 4
    assert len(calls) == 4  # every chunk fetched exactly once across restarts
    out = resumable.read_outcomes(spark, store)
    assert out.count() == 39 and out.select("movie_id").distinct().count() == 39
    full = {r["movie_id"]: tuple(r) for r in fetch.replay_fetch(keys, replies).collect()}
    assert {r["movie_id"]: tuple(r) for r in out.collect()} == full
    landed = resumable.read_landed(spark, store)
    assert landed.count() == sum(1 for v in full.values() if v[1])


def test_landing_round_trip(spark, tmp_path):
    bodies = ['{"id": 7, "title": "Ünïcode 東京"}', '{"id": 8, "title": "x"}', '{"id": NaN}']
    outcomes = spark.createDataFrame([(7, True, bodies[0], None, 1), (8, True, bodies[1], None, 1),
                                      (9, False, None, "Movie not found", 1), (10, True, bodies[2], None, 1),
                                      (11, True, bodies[2], None, 1)], fetch.OUTCOME_SCHEMA)
    path = str(tmp_path / "landed")
    landing.land_bodies(outcomes, path)
    got = {r["movie_id"]: r["line"] for r in landing.read_landed_lines(spark, path, outcomes).collect()}
    assert got == {7: bodies[0], 8: bodies[1], 10: bodies[2], 11: bodies[2]}
    recs = landing.read_records(spark, path)
    assert sorted(r["title"] for r in recs.collect() if r["title"]) == ["x", "Ünïcode 東京"]


def test_line_verdicts():
    c = landing.classify_line
    assert c("") == "blank" and c("  \r") == "blank"
    assert c('{"id": 1') == "malformed" and c("[1]") == "malformed"
    assert c('{"success": false, "status_code": 34}') == "error_reply"
    assert c('{"id": 1, "budget": "oops"}') == "bad_type"
    assert c('{"id": 1, "runtime": 98.5}') == "bad_type"
    assert c('{"id": 1, "title": 12}') == "bad_type"
    assert c('{"id": 1, "genres": [{"id": 1, "name": 3}]}') == "bad_type"
    assert c('{"id": 1, "popularity": NaN, "vote_average": 7}') == "ok"
    assert c('{"title": "x"}') == "no_id" and c('{"id": null}') == "no_id"
    assert c(' {"id": 5, "extra": {"z": 1}, "status_code": 1} \r') == "ok"


def test_classify_lines_in_spark(spark):
    df = spark.createDataFrame([("a", 1, ""), ("a", 2, '{"id": 1}'), ("a", 3, "{")],
                               "file_name string, line_no bigint, line string")
    got = [r["verdict"] for r in landing.classify_lines(df).orderBy("line_no").collect()]
    assert got == ["blank", "ok", "malformed"]


def test_replies_must_be_one_json_value(spark):
    """Replay and live fetch read made-up replies alike."""
    replies = {'{"a": NaN}': "ok", "NaN": "ok", "[NaN]": "ok", "[1, 2]": "ok", '{"status_code": "34"}': "ok",
               '{"status_code": 34}': "not_found", '{"a": 1': None, "<html>": None, "{'id': 1}": None,
               '{"id": 1} x': None, '{"id": 1}{"id": 2}': None, "": None, None: None}
    df = spark.createDataFrame([(b,) for b in replies], "b string")
    assert {r.b: r.k for r in df.select("b", fetch.reply_kind(F.col("b")).alias("k")).collect()} == replies
    for body, kind in replies.items():
        live = fetch.fetch_one(1, lambda key, attempt: fetch.Reply(200, body), max_attempts=1)
        assert (live["ok"], live["error"] == fetch.NOT_FOUND) == (kind == "ok", kind == "not_found")


def test_replies_become_python_strings_one_at_a_time():
    """Forty replies of 1 MB each, made up for the test."""
    bodies = pa.array(['{"overview": "' + "x" * 1_000_000 + '"}'] * 38 + [None, '{"status_code": 34}'])
    tracemalloc.start()
    kinds = fetch.read_replies(bodies).to_pylist()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert kinds == ["ok"] * 38 + [None, "not_found"]
    assert most < 10_000_000
