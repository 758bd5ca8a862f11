"""A fetch run that survives being stopped and started again.

Keys are split into a fixed number of chunks by a hash of the key.  Each
chunk goes through three durable steps, each a Spark write into the shared
store:

1. ``outcomes/chunk=<c>/a=<attempt>``  the fetch outcomes of the chunk's keys;
2. ``landed/chunk=<c>/a=<attempt>``    the successful bodies as JSON Lines;
3. ``done/chunk=<c>/a=<attempt>``      an empty marker written last.

Every write goes to a fresh attempt folder and nothing is deleted; a step
counts once an attempt of it is committed (``_SUCCESS``), and the first
committed attempt is the one read.  A restart therefore skips every
committed step: chunks with a marker are done, chunks whose outcomes are
recorded are landed from the record (their keys are not requested again),
and the rest are fetched.  A stop in the middle of a write leaves an
uncommitted attempt that is simply never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.sources import versions
from reelflow.sources.landing import land_bodies

#: ``fetch(keys) -> outcomes``: keys has ``movie_id``; outcomes has
#: ``movie_id, ok, body, error, attempts``.
FetchFn = Callable[[DataFrame], DataFrame]


def _attempt(spark: SparkSession, step_path: str) -> str:
    return f"{step_path}/{versions.next_name(spark, step_path, 'a=')}"


def chunk_of(key_col: str, chunks: int):
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(chunks)).cast("int")


def run_resumable_fetch(spark: SparkSession, keys: DataFrame, fetch: FetchFn, store: str,
                        chunks: int = 8, stop_after_steps: int | None = None) -> bool:
    """Advance a resumable fetch run; returns True once every chunk is done.

    ``stop_after_steps`` stops the run after that many durable steps (used to
    exercise restarts); ``None`` runs to the end.
    """
    wanted = (keys.select(F.col("movie_id").cast("bigint").alias("movie_id"))
                  .filter(F.col("movie_id").isNotNull()).distinct()
                  .withColumn("chunk", chunk_of("movie_id", chunks)))
    steps = 0

    def budget_left() -> bool:
        return stop_after_steps is None or steps < stop_after_steps

    for c in range(chunks):
        done = f"{store}/done/chunk={c}"
        if versions.first_committed(spark, done):
            continue
        outcomes = f"{store}/outcomes/chunk={c}"
        if not versions.first_committed(spark, outcomes):
            if not budget_left():
                return False
            fetch(wanted.filter(F.col("chunk") == c).drop("chunk")).write.parquet(_attempt(spark, outcomes))
            steps += 1
        landed = f"{store}/landed/chunk={c}"
        if not versions.first_committed(spark, landed):
            if not budget_left():
                return False
            land_bodies(spark.read.parquet(versions.first_committed(spark, outcomes)), _attempt(spark, landed))
            steps += 1
        if not budget_left():
            return False
        spark.range(0).write.parquet(_attempt(spark, done))
        steps += 1
    return True


def _step_paths(spark: SparkSession, store: str, step: str) -> list[str]:
    root = f"{store}/{step}"
    found = (versions.first_committed(spark, f"{root}/{name}")
             for name in versions.children(spark, root, "chunk="))
    return [p for p in found if p]


def read_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """Outcomes recorded so far, one row per settled key."""
    paths = _step_paths(spark, store, "outcomes")
    if not paths:
        return spark.createDataFrame([], "movie_id bigint, ok boolean, body string, error string, attempts int")
    return spark.read.parquet(*paths)


def read_landed(spark: SparkSession, store: str) -> DataFrame:
    """The landed JSON Lines of the settled chunks, as text."""
    paths = _step_paths(spark, store, "landed")
    return spark.read.text(paths) if paths else spark.createDataFrame([], "value string")
