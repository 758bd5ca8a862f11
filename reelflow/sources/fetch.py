"""Fetching movie records from the catalogue API, with retries.

Two ways to run the same outcome rules:

* ``replay_fetch`` evaluates them declaratively against a table of recorded
  replies (one row per attempt).  It is a pair of group-limited windows and
  one join, so it runs JVM-side on any number of keys.
* ``http_fetch`` calls a live API from the executors: the key table is split
  into partitions and each partition's keys are fetched by a Python function
  (``mapInPandas``) with an injected transport.  The partition count bounds
  the number of concurrent requests.

Outcome rules, per key, attempts 1 to ``max_attempts``: an attempt fails when
there is no reply, the HTTP status is missing or at least 400, or the body is
not valid JSON; a failed attempt leads to the next one.  Otherwise a JSON
object whose ``status_code`` is 34 stops with ``Movie not found``, and any
other reply stops with success and the body unchanged.  After
``max_attempts`` failures the outcome is ``Max retries reached.``.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.shipping import ship_by_value

#: Attempts per key before giving up.
MAX_ATTEMPTS = 6
#: Pause before a live request is repeated, in seconds.
RETRY_DELAY_S = 2.0
#: Longest wait for a live reply, in seconds.
TIMEOUT_S = 10.0
#: The language that live requests ask for.
LANGUAGE = "en-US"
#: The catalogue's "no such record" code inside an error object.
NOT_FOUND_CODE = 34
NOT_FOUND = "Movie not found"
GAVE_UP = "Max retries reached."

OUTCOME_SCHEMA = "movie_id bigint, ok boolean, body string, error string, attempts int"


def read_reply(body: str | None) -> str | None:
    """What a reply's text is: None if it is not one valid JSON value (NaN
    counts as a number), ``not_found`` for an object whose ``status_code`` is
    the number 34, else ``ok``."""
    try:
        parsed = json.loads(body) if body is not None else None
    except (ValueError, RecursionError):
        return None
    if body is None:
        return None
    code = parsed.get("status_code") if isinstance(parsed, dict) else None
    return "not_found" if not isinstance(code, bool) and code == NOT_FOUND_CODE else "ok"


def read_replies(bodies: pa.Array) -> pa.Array:
    """``read_reply`` of every text.  A batch holds whole replies, so only one at
    a time becomes a Python string."""
    return pa.array((read_reply(body.as_py()) for body in bodies), pa.string())


def reply_kind(body: Column) -> Column:
    """``read_reply`` of every text.  Spark's JSON functions accept single
    quotes and trailing text, so the strict test runs in Arrow batches."""
    @F.arrow_udf("string")
    def kind(bodies: pa.Array) -> pa.Array:
        return read_replies(bodies)

    # Not deterministic, so that Spark does not parse again where the result is filtered.
    return kind.asNondeterministic()(body)


def _first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    # Group-limited window: each task keeps its first row per key before the
    # shuffle, so a key with very many rows costs one row per task.
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") == 1).drop("__n")


def first_replies(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The reply to each (movie_id, attempt): its row with the smallest
    ``response_id``."""
    return _first_per_key(replies.filter(F.col("attempt").between(1, max_attempts)),
                          ["movie_id", "attempt"], [F.col("response_id").asc()])


def classify_replies(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The reply to each (movie_id, attempt) with its ``verdict``: ``fail``,
    ``not_found`` or ``ok``."""
    first = first_replies(replies, max_attempts).select(
        "movie_id", "attempt", "response_id", "http_status", "body", "received_at")
    answered = F.col("http_status") < 400
    kinds = first.withColumn("kind", reply_kind(F.when(answered, F.col("body"))))
    return kinds.withColumn("verdict", F.coalesce("kind", F.lit("fail"))).drop("kind")


def replay_fetch(keys: DataFrame, replies: DataFrame, max_attempts: int = MAX_ATTEMPTS,
                 key: str = "movie_id", keep_received_at: bool = False) -> DataFrame:
    """One outcome row per distinct non-NULL key, from recorded replies.

    ``keys`` holds the ids to fetch in column ``key``; ``replies`` has
    ``movie_id, attempt, response_id, http_status, body, received_at``.
    Attempts recorded after the stopping one are ignored.
    """
    wanted = keys.select(F.col(key).cast("bigint").alias("movie_id")).filter(F.col("movie_id").isNotNull()).distinct()
    stops = _first_per_key(
        classify_replies(replies, max_attempts).filter(F.col("verdict") != "fail"),
        ["movie_id"], [F.col("attempt").asc()])
    joined = wanted.join(stops, "movie_id", "left")
    ok = F.col("verdict") == "ok"
    out = joined.select(
        "movie_id",
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, F.col("body")).alias("body"),
        F.when(F.col("verdict").isNull(), F.lit(GAVE_UP))
         .when(F.col("verdict") == "not_found", F.lit(NOT_FOUND)).alias("error"),
        F.coalesce(F.col("attempt"), F.lit(max_attempts)).cast("int").alias("attempts"),
        *([F.when(ok, F.col("received_at")).alias("received_at")] if keep_received_at else []),
    )
    return out


# --------------------------------------------------------------------------
# Live fetch from the executors
# --------------------------------------------------------------------------

@dataclass
class Reply:
    """What a transport returns for one request."""
    status: int | None
    body: str | None


class TransportTimeout(TimeoutError):
    """Raised by a transport when a request gets no reply in time.

    A ``TimeoutError`` (hence an ``OSError``), so the retry loop recognises
    it even when the class reaches a worker through a different import."""


#: ``transport(key, attempt) -> Reply``; raise ``TransportTimeout`` (or any
#: ``OSError``) when no reply came.
Transport = Callable[[int, int], Reply]

_SECRET = re.compile(r"(api_key=)[^&\s]+", re.IGNORECASE)


def redact(text: str, secrets: tuple[str, ...] = ()) -> str:
    """Remove API keys from error text before it is stored."""
    text = _SECRET.sub(r"\1***", text)
    for s in secrets:
        if s:
            text = text.replace(s, "***")
    return text


def fetch_one(key: int, transport: Transport, max_attempts: int = MAX_ATTEMPTS,
              delay_s: float = 0.0, retry_statuses: tuple[int, ...] | None = None,
              secrets: tuple[str, ...] = ()) -> dict:
    """Fetch one key with retries; returns an outcome row as a dict.

    By default every failed attempt is retried, as in the replay.  With
    ``retry_statuses`` set, an HTTP error outside that set (for example 401 or
    404) stops at once instead of using up the attempts.
    """
    for attempt in range(1, max_attempts + 1):
        try:
            reply = transport(key, attempt)
        except OSError:
            reply = None
        if reply is not None and reply.status is not None and reply.status < 400:
            kind = read_reply(reply.body)
            if kind:
                if kind == "not_found":
                    return {"movie_id": key, "ok": False, "body": None, "error": NOT_FOUND, "attempts": attempt}
                return {"movie_id": key, "ok": True, "body": reply.body, "error": None, "attempts": attempt}
        elif (reply is not None and reply.status is not None and retry_statuses is not None
              and reply.status not in retry_statuses):
            if read_reply(reply.body) == "not_found":
                return {"movie_id": key, "ok": False, "body": None, "error": NOT_FOUND, "attempts": attempt}
            return {"movie_id": key, "ok": False, "body": None,
                    "error": redact(f"HTTP {reply.status}", secrets), "attempts": attempt}
        if attempt < max_attempts and delay_s > 0:
            time.sleep(delay_s)
    return {"movie_id": key, "ok": False, "body": None, "error": GAVE_UP, "attempts": max_attempts}


def http_fetch(keys: DataFrame, transport_factory: Callable[[], Transport], partitions: int = 8,
               max_attempts: int = MAX_ATTEMPTS, delay_s: float = RETRY_DELAY_S,
               retry_statuses: tuple[int, ...] | None = None, secrets: tuple[str, ...] = (),
               key: str = "movie_id") -> DataFrame:
    """Fetch every distinct non-NULL key from a live API on the executors.

    ``transport_factory`` is called once per partition on the executor (so a
    connection pool or session is built there, not pickled from the driver).
    Each task retries its own keys; failures come back as rows.  Task retries
    repeat requests, so land the outcome once and read it back rather than
    recomputing it.
    """
    wanted = (keys.select(F.col(key).cast("bigint").alias("movie_id"))
                  .filter(F.col("movie_id").isNotNull()).distinct()
                  .repartition(partitions, "movie_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            rows = [fetch_one(int(k), transport, max_attempts, delay_s, retry_statuses, secrets)
                    for k in batch["movie_id"]]
            out = pd.DataFrame(rows, columns=["movie_id", "ok", "body", "error", "attempts"])
            yield out.astype({"movie_id": "int64", "ok": "bool", "attempts": "int32"})

    return wanted.mapInPandas(run, OUTCOME_SCHEMA)


def http_transport(base_url: str, api_key: str, timeout_s: float = TIMEOUT_S,
                   language: str = LANGUAGE) -> Transport:
    """A transport that GETs ``{base_url}/movie/{key}`` with credits appended,
    using only the standard library."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def call(key: int, attempt: int) -> Reply:
        q = urllib.parse.urlencode({"api_key": api_key, "language": language, "append_to_response": "credits"})
        url = f"{base_url.rstrip('/')}/movie/{int(key)}?{q}"
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as r:
                return Reply(r.status, r.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            return Reply(e.code, e.read().decode("utf-8", "replace"))
        except (urllib.error.URLError, TimeoutError) as e:
            raise TransportTimeout(redact(str(e), (api_key,))) from None

    return call


# Functions of this module run inside Python workers; ship them with the task
# so executors need not have the package installed.
ship_by_value(__name__)
