"""Streaming monitors over landed records and API replies.

Each monitor streams a narrow projection of its table (the hour or day, the
id and the measured value) into a Parquet folder through Spark's file sink,
which is exactly-once: its commit log admits each micro-batch once, a batch
replayed after a failure is not added twice, and readers of the folder see
only committed batches.  The monitor's result is a batch aggregation over
that folder, so rows count however late they land and a restart neither
loses nor recounts rows.  Nothing is ever rewritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.sources import versions
from reelflow.streaming.sources import stream_table

ProjectFn = Callable[[DataFrame], DataFrame]


def run_projection_stream(source: DataFrame, project: ProjectFn, out: str, checkpoint: str) -> None:
    """Append ``project(source)`` of every available micro-batch to the
    Parquet folder ``out``, then stop.  Restarting with the same
    ``checkpoint`` resumes after the last committed batch."""
    query = (project(source).writeStream.format("parquet")
                            .option("path", out)
                            .option("checkpointLocation", checkpoint)
                            .outputMode("append")
                            .trigger(availableNow=True)
                            .start())
    query.awaitTermination()


def read_projection(spark: SparkSession, out: str, project: ProjectFn, source_schema) -> DataFrame:
    """The committed rows of a projection folder."""
    schema = project(spark.createDataFrame([], source_schema)).schema
    if not versions.is_folder(spark, out):  # no batch has been committed yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out)


def _hour(c: str):
    return F.window(F.col(c), "1 hour").getField("start")


# ---- landed records per hour ------------------------------------------------

def fetch_hours(records: DataFrame) -> DataFrame:
    return records.select(_hour("fetched_at").alias("window_start"), F.col("id"))


def hourly_fetch_counts(hours: DataFrame) -> DataFrame:
    return (hours.groupBy("window_start")
                 .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("movies")))


# ---- API attempts and failures per hour --------------------------------------

def reply_hours(replies: DataFrame) -> DataFrame:
    failed = F.col("http_status").isNull() | (F.col("http_status") >= 400)
    return replies.select(_hour("received_at").alias("window_start"), F.col("movie_id"), failed.alias("failed"))


def api_failures(hours: DataFrame) -> DataFrame:
    return (hours.groupBy("window_start")
                 .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("failed").alias("failures"),
                      F.count_distinct("movie_id").alias("ids")))


# ---- the most popular movies of each fetch day --------------------------------

TRENDING_TOP = 10


def popularity_days(records: DataFrame) -> DataFrame:
    return (records.filter(F.col("id").isNotNull() & F.col("popularity").isNotNull()
                           & ~F.isnan(F.col("popularity")))
                   .select(F.to_date("fetched_at").alias("day"), "id", "popularity"))


def trending_movies(days: DataFrame, top: int = TRENDING_TOP) -> DataFrame:
    """Per day, the ``top`` ids by peak popularity, ties by id."""
    peaks = days.groupBy("day", "id").agg(F.max("popularity").alias("peak_popularity"))
    w = Window.partitionBy("day").orderBy(F.col("peak_popularity").desc(), F.col("id").asc())
    return (peaks.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
                 .select("day", "id", F.col("rank").cast("int").alias("rank"), "peak_popularity"))


# --------------------------------------------------------------------------
# (spark, folder) entry points: stream the table, restart once, aggregate
# --------------------------------------------------------------------------

def _monitor(spark: SparkSession, folder: str, table: str, job: str, project: ProjectFn) -> DataFrame:
    run = config.run_location(spark, job)
    out, checkpoint = f"{run}/rows", f"{run}/checkpoint"
    for _ in range(2):
        source = stream_table(spark, folder, table)
        run_projection_stream(source, project, out, checkpoint)
    return read_projection(spark, out, project, source.schema)


def stream_hourly_fetch_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_fetch_counts(_monitor(spark, folder, "movie_records", "stream_hourly_fetch_counts", fetch_hours))


def stream_api_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return api_failures(_monitor(spark, folder, "api_responses", "stream_api_failures", reply_hours))


def stream_trending_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return trending_movies(_monitor(spark, folder, "movie_records", "stream_trending_movies", popularity_days))
