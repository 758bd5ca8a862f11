"""Streams restarted mid-way and late records; graph jobs against brute force.
All records here are made up for the tests."""

import collections

from reelflow.plans import movies, network, upsert
from reelflow.schema import LANDED_RECORD
from reelflow.streaming import clean_stream, monitors
from reelflow.streaming.sources import stream_folder
from support import cast, crew, full_record, record, records_df, ts


def _write_part(spark, rows, folder, n):
    records_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={n}")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_stream_restarts_and_ignores_late_records(spark, tmp_path):
    src = str(tmp_path / "landing")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    batches = [
        [full_record(1, ts("2026-03-01 00:00:00")), full_record(2, ts("2026-03-01 00:00:00"))],
        # id 1 refetched and no longer released; id 3 arrives broken
        [full_record(1, ts("2026-03-03 00:00:00"), status="Post Production"),
         record(id=3, status="Released", fetched_at=ts("2026-03-02 00:00:00"))],
        # late records, older than what was applied, and an exact copy
        [full_record(1, ts("2026-03-02 00:00:00")), full_record(3, ts("2026-03-01 00:00:00")),
         full_record(2, ts("2026-03-01 00:00:00"))],
    ]
    everything = [r for b in batches for r in b]
    for n, rows in enumerate(batches):
        _write_part(spark, rows, src, n)
        # a restart after every batch, on the same checkpoint
        clean_stream.run_clean_stream(spark, stream_folder(spark, src, LANDED_RECORD, 1), store, ckpt)
    got = _sorted(upsert.clean_view(spark, store))
    want = _sorted(movies.clean(records_df(spark, everything)))
    assert got == want and [r[0] for r in got] == [2.0]


def test_merge_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "store")
    old = [full_record(i, ts("2026-03-01 00:00:00")) for i in range(1, 6)]
    new = [full_record(2, ts("2026-05-02 00:00:00"), title="Renamed"),
           record(id=3, fetched_at=ts("2026-05-02 00:00:00")), full_record(9, ts("2026-05-03 00:00:00"))]
    buckets = upsert.create_store(spark, store, buckets=3)
    upsert.write_store(upsert.newest_states(records_df(spark, old), buckets), store)
    upsert.merge_into_store(spark, store, records_df(spark, new))
    first = _sorted(upsert.clean_view(spark, store))
    upsert.merge_into_store(spark, store, records_df(spark, new))
    assert _sorted(upsert.clean_view(spark, store)) == first
    assert first == _sorted(movies.clean(records_df(spark, old + new)))


def test_monitors_count_every_row_once_across_restarts(spark, tmp_path):
    src = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    batches = [
        [full_record(1, ts("2026-03-01 10:05:00"), popularity=5.0), full_record(1, ts("2026-03-01 10:05:00"), popularity=5.0)],
        [full_record(2, ts("2026-03-01 10:55:00"), popularity=float("nan")), full_record(1, ts("2026-03-01 09:59:00"), popularity=9.0)],
        [record(id=None, fetched_at=ts("2026-03-01 10:10:00"))],
    ]
    for n, rows in enumerate(batches):
        _write_part(spark, rows, src, n)
        for _ in range(2):
            monitors.run_projection_stream(stream_folder(spark, src, LANDED_RECORD, 1),
                                           monitors.fetch_hours, out, ckpt)
    hours = monitors.read_projection(spark, out, monitors.fetch_hours, LANDED_RECORD)
    got = {str(r["window_start"]): (r["records"], r["movies"]) for r in monitors.hourly_fetch_counts(hours).collect()}
    assert got == {"2026-03-01 10:00:00": (4, 2), "2026-03-01 09:00:00": (1, 1)}
    top = monitors.trending_movies(monitors.popularity_days(records_df(spark, [r for b in batches for r in b])))
    assert [(r["id"], r["rank"], r["peak_popularity"]) for r in top.orderBy("rank").collect()] == [(1, 1, 9.0)]


def _brute(rows):
    adj = collections.defaultdict(set)
    nodes = set()
    for r in rows:
        c = r["credits"]
        ids = {p["id"] for k in ("cast", "crew") for p in ((c or {}).get(k) or []) if p and p["id"] is not None}
        nodes |= ids
        for a in ids:
            adj[a] |= ids - {a}
    return nodes, adj


def test_components_and_separation_match_brute_force(spark):
    # a chain 1-2-3-4 across records, a separate pair 10-11, a loner 20,
    # repeated copies of one record and a person listed twice
    rows = [record(id=1, fetched_at=ts("2026-03-01 00:00:00"),
                   credits={"cast": [cast(1, "a"), cast(2, "b"), cast(2, "b")], "crew": []}),
            record(id=2, fetched_at=ts("2026-03-01 00:00:00"),
                   credits={"cast": [cast(3, "c")], "crew": [crew(2, "b", "Director")]})] * 3 + [
            record(id=3, fetched_at=ts("2026-03-01 00:00:00"),
                   credits={"cast": [cast(4, "d"), cast(3, "c"), cast(None, "x")], "crew": None}),
            record(id=4, fetched_at=ts("2026-03-01 00:00:00"),
                   credits={"cast": [cast(11, "k"), cast(10, "j")], "crew": []}),
            record(id=5, fetched_at=ts("2026-03-01 00:00:00"), credits={"cast": [cast(20, "z")], "crew": []}),
            record(id=6, fetched_at=ts("2026-03-01 00:00:00"), credits=None)]
    df = records_df(spark, rows)
    nodes, adj = _brute(rows)
    comp = {r["person_id"]: r["component_id"] for r in network.collaboration_components(spark, df).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 20: 20}
    sep = {r["person_id"]: r["degree"] for r in network.separation_from_person(spark, df, source=1).collect()}
    assert sep == {1: 0, 2: 1, 3: 2, 4: 3}
    assert network.separation_from_person(spark, df, source=999).count() == 0
    assert set(comp) == nodes and all(adj[p] <= set(comp) for p in nodes)


def test_components_on_table_match_union_find(spark, data_dir):
    import pyarrow.parquet as pq
    folder = f"{data_dir}/sf0.001"
    rows = pq.read_table(f"{folder}/movie_records.parquet", columns=["credits"]).to_pylist()
    nodes, adj = _brute(rows)
    want = {}
    for n in sorted(nodes):
        if n in want:
            continue
        stack, want[n] = [n], n
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in want:
                    want[y] = n
                    stack.append(y)
    got = {r["person_id"]: r["component_id"] for r in network.collaboration_components_job(spark, folder).collect()}
    assert got == want


def test_streams_read_tables_of_several_files(spark, data_dir, tmp_path):
    """A table stored as a folder of part files gives the same monitors."""
    from reelflow.streaming import monitors
    single = f"{data_dir}/sf0.001"
    for table in ("movie_records", "api_responses"):
        spark.read.parquet(f"{single}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (monitors.stream_hourly_fetch_counts_job, monitors.stream_api_failures_job):
        rows = sorted(job(spark, single).collect())
        assert rows and sorted(job(spark, str(tmp_path)).collect()) == rows
