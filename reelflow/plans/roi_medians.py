"""Exact median return on investment of clean movies, by several dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.text import pieces
from reelflow.operators.selection import lower_medians
from reelflow.plans import movies
from reelflow.plans.reports import roi_col


def roi_by_dimension(clean: DataFrame) -> DataFrame:
    """``dimension, value, roi``: a movie's return, once for its collection
    membership, language and year, and for each of its genres."""
    one = lambda name, value: F.array(F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value")))
    membership = F.when(F.col("belongs_to_collection").isNotNull(), "Franchise").otherwise("Standalone")
    genres = F.transform(F.coalesce(pieces("genres"), F.array()), lambda g: F.struct(
        F.lit("genre").alias("dimension"), g.alias("value")))
    counted_in = F.concat(one("collection", membership), one("language", F.col("original_language")),
                          one("year", F.lpad(F.year("release_date").cast("string"), 4, "0")), genres)
    rated = clean.withColumn("roi", roi_col()).filter(F.col("roi").isNotNull())
    return rated.select(F.explode(counted_in).alias("d"), "roi").select("d.*", "roi")


def roi_medians(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """``dimension, value, movies, median_roi``; of an even number of values, the
    lower of the two in the middle."""
    path = config.run_location(spark, "roi_by_dimension")
    roi_by_dimension(clean).write.parquet(path)
    medians = lower_medians(spark, spark.read.parquet(path), ["dimension", "value"], "roi")
    return medians.select("dimension", "value", F.col("n").alias("movies"), F.col("median").alias("median_roi"))


def roi_medians_job(spark: SparkSession, folder: str) -> DataFrame:
    return roi_medians(spark, movies.clean_movies_from(spark, folder))
