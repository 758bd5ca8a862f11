"""Fetch jobs: requested ids to outcomes and landed JSON Lines, plus API
health reports from the recorded replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.aggregates import ACCURACY
from reelflow.plans import movies
from reelflow.schema import MOVIE_RECORD
from reelflow.sources import landing, resumable, tables, versions
from reelflow.sources.fetch import replay_fetch

QUANTILES = (0.5, 0.9, 0.99)


def status_class(http_status: str = "http_status"):
    """``timeout`` without a status, else ``2xx``, ``4xx``, ``5xx`` ... from the
    hundreds digit."""
    s = F.col(http_status)
    return F.when(s.isNull(), F.lit("timeout")).otherwise(
        F.concat((F.floor(s / 100)).cast("int").cast("string"), F.lit("xx")))


def fetch_outcomes(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """One outcome per distinct requested id, replayed from recorded replies."""
    return replay_fetch(requests.select("movie_id"), replies)


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("ok", "error", "attempts").agg(F.count(F.lit(1)).alias("ids"))


def api_status_by_day(replies: DataFrame) -> DataFrame:
    return (replies.groupBy(F.to_date("received_at").alias("day"), status_class().alias("status_class"))
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.count_distinct("movie_id").alias("ids"),
                        F.avg("elapsed_ms").alias("mean_elapsed_ms")))


def fetch_latency_quantiles(replies: DataFrame, qs: tuple[float, ...] = QUANTILES,
                            accuracy: int = ACCURACY) -> DataFrame:
    """Approximate latency quantiles per reply class (rank error below
    n / accuracy), one row per class and quantile."""
    agg = (replies.groupBy(status_class().alias("status_class"))
                  .agg(F.percentile_approx("elapsed_ms", list(qs), accuracy).alias("v"),
                       F.count(F.lit(1)).alias("n")))
    return (agg.select("status_class", "n", F.posexplode("v").alias("i", "latency_ms"))
               .select("status_class",
                       F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                       F.col("latency_ms").cast("int").alias("latency_ms"),
                       F.col("n").cast("bigint").alias("n")))


# --------------------------------------------------------------------------
# (spark, folder) entry points
# --------------------------------------------------------------------------

def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_outcomes(tables.movie_requests(spark, folder), tables.api_responses(spark, folder))


def fetch_movie_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every requested id, record the outcomes durably, land the
    successful bodies as JSON Lines, and return the recorded outcomes."""
    run = config.run_location(spark, "fetch_movie_details")
    _outcomes(spark, folder).write.parquet(f"{run}/outcomes")
    recorded = spark.read.parquet(f"{run}/outcomes")
    landing.land_bodies(recorded, f"{run}/landed")
    return recorded


def land_fetched_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the successful bodies as a new version of the landing folder
    (which replaces the previous content for its readers) and read it back
    as ``(movie_id, line)``."""
    table = config.table_location(spark, folder, "landed_records")
    recorded_at = config.run_location(spark, "land_fetched_records") + "/outcomes"
    _outcomes(spark, folder).write.parquet(recorded_at)
    recorded = spark.read.parquet(recorded_at)
    landing.land_bodies(recorded, versions.new_version(spark, table))
    return landing.read_landed_lines(spark, versions.latest_version(spark, table), recorded)


def resume_fetch_after_stop_job(spark: SparkSession, folder: str, chunks: int = 4,
                                steps_per_run: int = 2) -> DataFrame:
    """A fetch run stopped after every ``steps_per_run`` durable steps and
    restarted until it completes; returns the recorded outcomes."""
    store = config.run_location(spark, "resume_fetch")
    requests = tables.movie_requests(spark, folder)
    replies = tables.api_responses(spark, folder)

    def fetch(keys: DataFrame) -> DataFrame:
        return replay_fetch(keys, replies)

    while not resumable.run_resumable_fetch(spark, requests, fetch, store, chunks, steps_per_run):
        pass
    return resumable.read_outcomes(spark, store)


def fetch_outcome_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return outcome_summary(_outcomes(spark, folder))


def api_status_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return api_status_by_day(tables.api_responses(spark, folder))


def fetch_latency_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_latency_quantiles(tables.api_responses(spark, folder))


QUARANTINED = ("malformed", "error_reply", "bad_type", "no_id")


def validate_lines(spark: SparkSession, folder: str) -> str:
    """Classify every landed line once, read the ``ok`` ones as records and
    store both partitioned by verdict; write the lines that cannot yield a
    usable record, with their text, to the quarantine table.  Returns where the
    classified lines are."""
    path = versions.new_version(spark, config.table_location(spark, folder, "validated_lines"))
    classified = landing.classify_lines(tables.landed_lines(spark, folder))
    validated_lines(classified).write.partitionBy("verdict").parquet(path)
    quarantined_lines(spark, path).write.parquet(
        versions.new_version(spark, config.table_location(spark, folder, "quarantined_lines")))
    return path


def validate_landed_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every landed line."""
    return spark.read.parquet(validate_lines(spark, folder)).select("file_name", "line_no", "verdict")


def last_lines(lines: DataFrame) -> DataFrame:
    """The records of usable lines, ready for cleaning.

    Where a line stands, by file and line number, takes the place of the time at
    which its record was fetched: of a movie's lines the last one counts.
    """
    return lines.select("record.*", F.struct("file_name", "line_no").alias("fetched_at"))


def clean_landed_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean movie table from the landed lines and store it as a new
    version; lines without a usable record go to the quarantine table."""
    validated = validate_lines(spark, folder)
    usable = spark.read.parquet(validated).filter(F.col("verdict") == "ok")
    table = config.table_location(spark, folder, "clean_landed_movies")
    movies.store_clean_table(spark, movies.clean(last_lines(usable)).drop("fetched_at"), table)
    return movies.read_clean_table(spark, table)


def validated_lines(classified: DataFrame) -> DataFrame:
    """Classified lines with the typed ``record`` of each ``ok`` line and the
    text (``line``) of the quarantined ones only."""
    text_if = lambda kept: F.when(kept, F.col("line"))
    return classified.select("file_name", "line_no", "verdict",
                             text_if(F.col("verdict").isin(*QUARANTINED)).alias("line"),
                             landing.record_of(text_if(F.col("verdict") == "ok"), MOVIE_RECORD).alias("record"))


def quarantined_lines(spark: SparkSession, validated_path: str) -> DataFrame:
    """Lines that cannot yield a usable record, with their text (read from
    the stored classification; partitions pruned by verdict)."""
    return (spark.read.parquet(validated_path).filter(F.col("verdict").isin(*QUARANTINED))
                 .select("file_name", "line_no", "verdict", "line"))


def usable_records(spark: SparkSession, validated_path: str) -> DataFrame:
    """Typed records of the lines judged ``ok`` (partition pruned)."""
    return spark.read.parquet(validated_path).filter(F.col("verdict") == "ok").select("record.*")


#: Reference SQL (DuckDB) for the daily API health report.
API_STATUS_BY_DAY_SQL = """
SELECT CAST(received_at AS DATE) AS day,
       CASE WHEN http_status IS NULL THEN 'timeout' ELSE CAST(http_status // 100 AS VARCHAR) || 'xx' END
         AS status_class,
       count(*) AS attempts, count(DISTINCT movie_id) AS ids, avg(elapsed_ms) AS mean_elapsed_ms
FROM api_responses GROUP BY 1, 2
"""


def key_list_coverage(requests: DataFrame, outcomes: DataFrame, records: DataFrame,
                      clean: DataFrame) -> DataFrame:
    """How far each key list's ids got: requested, fetched successfully,
    present among the landed records, and kept in the clean table.

    Lists are compared exactly (``Popular `` with a trailing space is its
    own list).  Each id counts once per list; the id-level tables joined in
    hold one row per id, so an id requested by every list adds one row per
    list, not more.
    """
    wanted = (requests.filter(F.col("movie_id").isNotNull())
                      .select("list_name", "movie_id").distinct())
    fetched = outcomes.filter(F.col("ok")).select("movie_id", F.lit(True).alias("fetched"))
    landed = (records.filter(F.col("id").isNotNull())
                     .select(F.col("id").alias("movie_id")).distinct()
                     .withColumn("landed", F.lit(True)))
    kept = clean.select(F.col("id").cast("bigint").alias("movie_id"), F.lit(True).alias("kept"))
    joined = (wanted.join(fetched, "movie_id", "left").join(landed, "movie_id", "left")
                    .join(kept, "movie_id", "left"))
    return (joined.groupBy("list_name")
                  .agg(F.count(F.lit(1)).alias("requested_ids"),
                       F.count_if(F.coalesce("fetched", F.lit(False))).alias("fetched_ids"),
                       F.count_if(F.coalesce("landed", F.lit(False))).alias("landed_ids"),
                       F.count_if(F.coalesce("kept", F.lit(False))).alias("clean_ids")))


def key_list_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    records = tables.movie_records(spark, folder)
    return key_list_coverage(tables.movie_requests(spark, folder), _outcomes(spark, folder), records,
                             movies.clean(records))
