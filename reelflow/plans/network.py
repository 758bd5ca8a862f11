"""The collaboration network: people linked by shared movie credits.

Nodes are the person ids credited in cast or crew of any landed record; two
people are linked when one record credits both.  The network is represented
by its credit sets (one per distinct set of people on a record, so repeated
fetches of a movie collapse to one) rather than by its person pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators import graph
from reelflow.sources import tables

#: Default start of the separation report.
DEFAULT_SOURCE = 5000001


def credit_sets(records: DataFrame) -> DataFrame:
    """Distinct sets of non-NULL person ids credited together on a record,
    as a sorted array ``people``."""
    ids = F.concat(F.coalesce(F.col("credits.cast.id"), F.array()),
                   F.coalesce(F.col("credits.crew.id"), F.array()))
    people = F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))
    return (records.select(people.alias("people"))
                   .filter(F.size("people") > 0)
                   .distinct())


def memberships(sets: DataFrame) -> DataFrame:
    """``(group, member)`` rows; the group id is a 96-bit hash of the set."""
    gid = F.struct(F.xxhash64("people").alias("h1"), F.hash("people").alias("h2"))
    return sets.select(gid.alias("group"), F.explode("people").alias("member"))


def people(sets: DataFrame) -> DataFrame:
    return sets.select(F.explode("people").alias("node")).distinct()


def collaboration_components(spark: SparkSession, records: DataFrame) -> DataFrame:
    sets = credit_sets(records)
    # Each set links its members through its smallest id: same connectivity,
    # one edge per member instead of one per pair.
    edges = (sets.select(F.array_min("people").alias("src"), F.explode("people").alias("dst"))
                 .filter(F.col("src") != F.col("dst")).distinct())
    cc = graph.connected_components(spark, people(sets), edges)
    return cc.select(F.col("node").alias("person_id"), F.col("component").alias("component_id"))


def separation_from_person(spark: SparkSession, records: DataFrame, source: int = DEFAULT_SOURCE) -> DataFrame:
    levels = graph.bfs_levels(spark, memberships(credit_sets(records)), source)
    return levels.select(F.col("member").alias("person_id"), "degree")


def credit_lists(records: DataFrame) -> DataFrame:
    """Distinct ``group, member`` rows: the people credited on each movie by any
    of its records.  A record without an id is a movie of its own."""
    ids = F.concat(F.coalesce(F.col("credits.cast.id"), F.array()), F.coalesce(F.col("credits.crew.id"), F.array()))
    movie = F.struct("id", F.when(F.col("id").isNull(), F.col("fetched_at")).alias("fetched_at"))
    return (records.select(movie.alias("group"), F.explode(F.array_distinct(ids)).alias("member"))
                   .filter(F.col("member").isNotNull()).distinct())


def person_influence(spark: SparkSession, records: DataFrame) -> DataFrame:
    """``person_id, rank``: how much of everyone's influence reaches a person
    through shared credit lists.  Ranks add up to 1."""
    path = config.run_location(spark, "credit_lists")
    # Struct keys take long to compare; a number per movie does as well.
    credit_lists(records).withColumn("group", F.xxhash64("group.id", "group.fetched_at")).write.parquet(path)
    return graph.member_scores(spark, spark.read.parquet(path)).select(F.col("member").alias("person_id"),
                                                                       F.col("score").alias("rank"))


def person_influence_job(spark: SparkSession, folder: str) -> DataFrame:
    return person_influence(spark, tables.movie_records(spark, folder))


def collaboration_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return collaboration_components(spark, tables.movie_records(spark, folder))


def separation_from_person_job(spark: SparkSession, folder: str) -> DataFrame:
    return separation_from_person(spark, tables.movie_records(spark, folder))
