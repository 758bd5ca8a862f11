"""Helpers shared by the tests: DuckDB comparison and record builders."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from reelflow.schema import LANDED_RECORD

TABLES = ("movie_records", "movie_requests", "api_responses", "landed_lines", "fetch_runs", "fetch_log")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float) and math.isnan(x):
            out.append((1, ""))
        elif isinstance(x, float):
            out.append((2, f"{x:.6e}"))
        else:
            out.append((3, str(x)))
    return tuple(out)


def _same(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        x, y = float(x), float(y)
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return x == y


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> int:
    """The DataFrame holds the same rows (and columns) as the DuckDB query."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = duck_rows(folder, sql)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert list(df.columns) == cols
    assert len(got) == len(want)
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    bad = [(a, b) for a, b in zip(got, want) if not all(_same(u, v) for u, v in zip(a, b))]
    assert not bad, bad[:3]
    return len(got)


def record(**fields) -> dict:
    """A landed record with every field NULL except those given."""
    row = {f: None for f in LANDED_RECORD.fieldNames()}
    row.update(fields)
    return row


def records_df(spark, rows: list[dict]):
    return spark.createDataFrame(rows, LANDED_RECORD)


def full_record(id_, fetched_at, **over) -> dict:
    """A record that passes every quality rule (made-up values)."""
    base = dict(
        id=id_, title=f"Movie {id_}", tagline="A tagline", release_date="2020-05-17",
        genres=[{"id": 1, "name": "Action"}], belongs_to_collection=None,
        original_language="en", budget=20_000_000, revenue=50_000_000,
        production_companies=[{"id": 1, "logo_path": None, "name": "Studio", "origin_country": "US"}],
        production_countries=[{"iso_3166_1": "US", "name": "United States"}],
        vote_count=100, vote_average=7.0, popularity=10.0, runtime=100, overview="Story",
        spoken_languages=[{"english_name": "English", "iso_639_1": "en", "name": "English"}],
        poster_path="/p.jpg", backdrop_path="/b.jpg", origin_country=["US"], status="Released",
        credits={"cast": [cast(1, "Actor One")], "crew": [crew(2, "Director Two", "Director")]},
        fetched_at=fetched_at,
    )
    base.update(over)
    return record(**base)


def cast(pid, name, order=0) -> dict:
    return {"adult": False, "gender": 0, "id": pid, "known_for_department": "Acting", "name": name,
            "original_name": name, "popularity": 1.0, "profile_path": None, "cast_id": pid,
            "character": "x", "credit_id": f"c{pid}", "order": order}


def crew(pid, name, job) -> dict:
    return {"adult": False, "gender": 0, "id": pid, "known_for_department": "Directing", "name": name,
            "original_name": name, "popularity": 1.0, "profile_path": None, "credit_id": f"k{pid}",
            "department": "Directing", "job": job}


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)
