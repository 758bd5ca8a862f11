"""Streaming reads of the catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.sources import versions
from reelflow.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of its Parquet files.

    A table may be one file or a folder of part files; new part files are
    picked up as they land.  The schema comes from the table as it stands
    (streams need it fixed up front).
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    if versions.is_folder(spark, path):
        return stream_folder(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file landing in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
