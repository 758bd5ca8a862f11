"""Reading the catalogue's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet supplies the schema."""
    return spark.read.parquet(table_path(folder, name))


def movie_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed movie records: one nested row per fetched record."""
    return read_table(spark, folder, "movie_records")


def movie_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Key lists submitted for fetching."""
    return read_table(spark, folder, "movie_requests")


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded replies of the catalogue API, one row per attempt."""
    return read_table(spark, folder, "api_responses")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the landed JSON Lines files."""
    return read_table(spark, folder, "landed_lines")


def fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of the fetch job, each working through one key list."""
    return read_table(spark, folder, "fetch_runs")


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """The runs' own log, one row per attempt."""
    return read_table(spark, folder, "fetch_log")
