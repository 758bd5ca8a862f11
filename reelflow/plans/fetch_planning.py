"""Reports on the fetch runs, and the key list of the next one.

The catalogue's favourite movie is on every key list and in nearly every run,
so all reports first combine rows per movie and join what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.sources import tables
from reelflow.sources.fetch import LANGUAGE, NOT_FOUND, RETRY_DELAY_S, TIMEOUT_S, first_replies, replay_fetch


def fetch_run_report(runs: DataFrame, log: DataFrame) -> DataFrame:
    """One row for every run: attempts, retries, ids asked for, ids that stayed
    without a good reply, and when its last attempt ended.

    An attempt logged again counts once.  Attempts outside any known run form a
    row of their own without ``run_id``.
    """
    attempts = log.groupBy("run_id", "movie_id", "attempt", "ended_at").agg(
        F.max(F.coalesce(F.col("http_status") < 400, F.lit(False))).alias("good"))

    def combined(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id", "movie_id").agg(F.sum("attempts").alias("attempts"), F.sum("retries").alias("retries"),
                                                    F.max("good").alias("good"), F.max("ended_at").alias("ended_at"))

    single = combined(attempts.withColumns({"attempts": F.lit(1), "retries": (F.col("attempt") > 1).cast("int")}))
    # Rows without a run stay out of the join, where they would all meet.
    known = runs.select("run_id", F.col("run_id").alias("known_run"))
    matched = single.filter(F.col("run_id").isNotNull()).join(known, "run_id", "left").withColumn("run_id", F.col("known_run"))
    by_movie = combined(matched.drop("known_run").unionByName(single.filter(F.col("run_id").isNull())))
    counts = by_movie.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"), F.sum("retries").alias("retries"), F.count(F.lit(1)).alias("ids"),
        F.count_if(~F.col("good")).alias("failed_ids"), F.max("ended_at").alias("ended_at"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return runs.join(counts, "run_id", "full").select(
        "run_id", "list_name", "started_at", *map(number, ("attempts", "retries", "ids", "failed_ids")), "ended_at")


def key_list_yield(records: DataFrame, log: DataFrame, runs: DataFrame) -> DataFrame:
    """What each key list brought in: landed fetches, movies, and movies that it
    was the first to find.

    A fetch belongs to the lists of all runs that logged it, told by movie and
    time; a fetch that no run logged belongs to the list NULL.  List names are
    compared in small letters, without outer spaces.
    """
    fetches = records.filter(F.col("id").isNotNull()).select("id", "fetched_at").distinct()
    lists = runs.select("run_id", F.lower(F.trim("list_name")).alias("list_name"))
    logged = (log.filter(F.col("run_id").isNotNull()).join(lists, "run_id")
                 .select(F.col("movie_id").alias("id"), F.col("ended_at").alias("fetched_at"), "list_name").distinct())
    per_movie = fetches.join(logged, ["id", "fetched_at"], "left").groupBy("list_name", "id").agg(
        F.count(F.lit(1)).alias("fetches"), F.min("fetched_at").alias("first"))
    found = F.min("first").over(Window.partitionBy("id"))
    return per_movie.withColumn("found", found).groupBy("list_name").agg(
        F.sum("fetches").alias("fetches"), F.count(F.lit(1)).alias("movies"),
        F.count_if(F.col("first") == F.col("found")).alias("new_movies"))


def fetch_request_timeline(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Every request that a fetch run sends for a key, in milliseconds from the
    key's first one.  An attempt without any reply takes the whole time limit."""
    sent = replay_fetch(requests.select("movie_id"), replies).select(
        "movie_id", F.explode(F.sequence(F.lit(1), "attempts")).alias("attempt"))
    took = first_replies(replies).select("movie_id", "attempt", "elapsed_ms")
    limit = F.lit(int(TIMEOUT_S * 1000))
    timed = sent.join(took, ["movie_id", "attempt"], "left").withColumn("took", F.coalesce("elapsed_ms", limit).cast("bigint"))
    upto = Window.partitionBy("movie_id").orderBy("attempt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pauses = (F.col("attempt") - 1) * int(RETRY_DELAY_S * 1000)
    return timed.withColumn("ends_ms", F.sum("took").over(upto) + pauses).select(
        "movie_id", "attempt", F.lit(LANGUAGE).alias("language"), (F.col("ends_ms") - F.col("took")).alias("starts_ms"),
        "ends_ms")


def next_key_list(requests: DataFrame, outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """The movies to fetch next: requested ones that never landed, or were
    requested again since their last fetch.  Movies that the catalogue does not
    know are left out."""
    latest = lambda df, key, time, name: (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("movie_id"))
                                            .agg(F.max(time).alias(name)))
    wanted = latest(requests, "movie_id", "requested_at", "requested_at")
    landed = latest(records, "id", "fetched_at", "last_fetched_at")
    unknown = outcomes.filter(F.col("error") == NOT_FOUND).select("movie_id")
    never = F.col("last_fetched_at").isNull()
    return (wanted.join(landed, "movie_id", "left").filter(never | (F.col("last_fetched_at") < F.col("requested_at")))
                  .join(unknown, "movie_id", "left_anti")
                  .select("movie_id", F.when(never, "never_landed").otherwise("requested_again").alias("reason"),
                          "requested_at", "last_fetched_at"))


def distinct_api_replies(replies: DataFrame) -> DataFrame:
    """The archive of replies without those logged twice; rows are compared in
    every column but the log's own number."""
    columns = [c for c in replies.columns if c != "response_id"]
    return replies.select(*columns).distinct()


# --------------------------------------------------------------------------
# (spark, folder) entry points
# --------------------------------------------------------------------------

def fetch_run_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_run_report(tables.fetch_runs(spark, folder), tables.fetch_log(spark, folder))


def key_list_yield_job(spark: SparkSession, folder: str) -> DataFrame:
    return key_list_yield(tables.movie_records(spark, folder), tables.fetch_log(spark, folder),
                          tables.fetch_runs(spark, folder))


def fetch_request_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_request_timeline(tables.movie_requests(spark, folder), tables.api_responses(spark, folder))


def next_key_list_job(spark: SparkSession, folder: str) -> DataFrame:
    requests = tables.movie_requests(spark, folder)
    return next_key_list(requests, replay_fetch(requests.select("movie_id"), tables.api_responses(spark, folder)),
                         tables.movie_records(spark, folder))


def distinct_api_replies_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_api_replies(tables.api_responses(spark, folder))


#: Reference SQL (DuckDB) for the report on fetch runs.
FETCH_RUN_REPORT_SQL = """
WITH attempts AS (SELECT run_id, movie_id, attempt, ended_at, bool_or(coalesce(http_status < 400, false)) AS good
                  FROM fetch_log GROUP BY ALL),
named AS (SELECT a.* EXCLUDE (run_id), r.run_id FROM attempts a LEFT JOIN fetch_runs r ON a.run_id = r.run_id),
counted AS (SELECT run_id, count(*) AS attempts, count(*) FILTER (attempt > 1) AS retries,
                   count(DISTINCT movie_id) AS ids,
                   count(DISTINCT movie_id) - count(DISTINCT movie_id) FILTER (good) AS failed_ids,
                   max(ended_at) AS ended_at
            FROM named GROUP BY run_id)
SELECT r.run_id, r.list_name, r.started_at, coalesce(attempts, 0) AS attempts, coalesce(retries, 0) AS retries,
       coalesce(ids, 0) AS ids, coalesce(failed_ids, 0) AS failed_ids, ended_at
FROM fetch_runs r FULL JOIN counted c ON r.run_id = c.run_id
"""

#: Reference SQL (DuckDB) for what the key lists bring in.
KEY_LIST_YIELD_SQL = """
WITH fetches AS (SELECT DISTINCT id, fetched_at FROM movie_records WHERE id IS NOT NULL),
owned AS (SELECT DISTINCT f.*, l.list_name
          FROM fetches f LEFT JOIN (SELECT movie_id, ended_at, lower(trim(list_name, ' ')) AS list_name
                                    FROM fetch_log JOIN fetch_runs USING (run_id)) l
          ON l.movie_id = f.id AND l.ended_at = f.fetched_at)
SELECT list_name, count(*) AS fetches, count(DISTINCT id) AS movies,
       count(DISTINCT id) FILTER (fetched_at = (SELECT min(fetched_at) FROM fetches f WHERE f.id = owned.id)) AS new_movies
FROM owned GROUP BY list_name
"""

#: Reference SQL (DuckDB) for the archive without repeated replies.
DISTINCT_API_REPLIES_SQL = "SELECT DISTINCT * EXCLUDE (response_id) FROM api_responses"
