"""Data-quality reports over the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.values import iso_date
from reelflow.operators.aggregates import value_counts
from reelflow.plans import movies
from reelflow.sources import tables

#: Flattened columns whose most frequent values are profiled.
PROFILED = ("belongs_to_collection", "genres", "production_countries", "production_companies",
            "spoken_languages", "origin_country", "cast", "cast_size", "director", "crew_size")


def profile_value_counts(flat: DataFrame, columns=PROFILED, top: int = 20) -> DataFrame:
    """The ``top`` most frequent values of each profiled column."""
    return value_counts(flat, columns, top)


def duplicate_record_report(records: DataFrame) -> DataFrame:
    """Per id (NULL one group) landed more than once: rows, distinct rows,
    exact copies and the fetch-time range.

    Rows with the same id and fetch time are copies of each other, so distinct
    rows are counted on ``(id, fetched_at)``; rows without an id carry their
    whole content in the key, since nothing ties them together.  Both steps
    aggregate per task before shuffling, so a much-fetched id costs little.
    """
    others = [c for c in records.columns if c not in ("id", "fetched_at")]
    content = F.when(F.col("id").isNull(), F.struct(*others))
    per_version = (records.groupBy("id", "fetched_at", content.alias("__content"))
                          .agg(F.count(F.lit(1)).alias("copies")))
    return (per_version.groupBy("id")
                       .agg(F.sum("copies").cast("bigint").alias("rows"),
                            F.count(F.lit(1)).alias("distinct_rows"),
                            F.min("fetched_at").alias("first_fetched_at"),
                            F.max("fetched_at").alias("last_fetched_at"))
                       .filter(F.col("rows") > 1)
                       .select("id", "rows", "distinct_rows",
                               (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
                               "first_fetched_at", "last_fetched_at"))


def column_null_profile(records: DataFrame) -> DataFrame:
    """NULL count of every top-level column, in one pass (empty arrays, empty
    strings and NaN are values)."""
    counts = records.agg(F.count(F.lit(1)).alias("__rows"),
                         *[F.count_if(F.col(c).isNull()).alias(c) for c in records.columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"), F.col("__rows").alias("rows"))
        for c in records.columns])).alias("p")).select("p.column_name", "p.nulls", "p.rows")


def snapshot_changes(records: DataFrame) -> DataFrame:
    """How votes and popularity moved between each movie's first and last
    fetch, for ids fetched at two or more times."""
    versions = (records.filter(F.col("id").isNotNull())
                       .select("id", "fetched_at", "vote_count", "popularity")
                       .dropDuplicates(["id", "fetched_at"]))
    return (versions.groupBy("id")
                    .agg(F.count(F.lit(1)).alias("snapshots"),
                         F.min("fetched_at").alias("first_fetched_at"),
                         F.max("fetched_at").alias("last_fetched_at"),
                         F.min_by("vote_count", "fetched_at").alias("first_vote_count"),
                         F.max_by("vote_count", "fetched_at").alias("last_vote_count"),
                         F.min_by("popularity", "fetched_at").alias("first_popularity"),
                         F.max_by("popularity", "fetched_at").alias("last_popularity"))
                    .filter(F.col("snapshots") >= 2))


def distinct_people_per_year(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct credited people per release year (HyperLogLog++,
    relative standard deviation ``rsd``), from records with an id."""
    people = F.concat(F.coalesce(F.col("credits.cast.id"), F.array()),
                      F.coalesce(F.col("credits.crew.id"), F.array()))
    per = (records.filter(F.col("id").isNotNull())
                  .select(F.year(iso_date("release_date")).alias("release_year"),
                          F.explode_outer(people).alias("person_id")))
    return (per.groupBy("release_year")
               .agg(F.approx_count_distinct("person_id", rsd).alias("people")))


# --------------------------------------------------------------------------
# (spark, folder) entry points
# --------------------------------------------------------------------------

def profile_value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_value_counts(movies.flatten_records(tables.movie_records(spark, folder)))


def duplicate_record_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_record_report(tables.movie_records(spark, folder))


def column_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_null_profile(tables.movie_records(spark, folder))


def snapshot_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_changes(tables.movie_records(spark, folder))


def distinct_people_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_people_per_year(tables.movie_records(spark, folder))


#: Reference SQL (DuckDB): distinct rows compare every column.
DUPLICATE_RECORD_REPORT_SQL = """
WITH per AS (SELECT *, count(*) AS copies FROM movie_records GROUP BY ALL)
SELECT id, sum(copies)::BIGINT AS "rows", count(*) AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS exact_copies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM per GROUP BY id HAVING sum(copies) > 1
"""

#: Reference SQL (DuckDB) for the first and last snapshot of each movie.
SNAPSHOT_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT id, fetched_at, vote_count, popularity FROM movie_records WHERE id IS NOT NULL)
SELECT id, count(*) AS snapshots, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_min_null(vote_count, fetched_at) AS first_vote_count, arg_max_null(vote_count, fetched_at) AS last_vote_count,
       arg_min_null(popularity, fetched_at) AS first_popularity, arg_max_null(popularity, fetched_at) AS last_popularity
FROM v GROUP BY id HAVING count(*) >= 2
"""

#: Reference SQL (DuckDB) for the NULL profile.
COLUMN_NULL_PROFILE_SQL = "SELECT column_name, nulls, (SELECT count(*) FROM movie_records) AS \"rows\" FROM (UNPIVOT (SELECT " + ", ".join(
    f"count(*) - count(\"{c}\") AS \"{c}\"" for c in (
        "adult", "backdrop_path", "belongs_to_collection", "budget", "genres", "homepage", "id",
        "imdb_id", "origin_country", "original_language", "original_title", "overview", "popularity",
        "poster_path", "production_companies", "production_countries", "release_date", "revenue",
        "runtime", "spoken_languages", "status", "tagline", "title", "video", "vote_average",
        "vote_count", "credits", "fetched_at")
) + " FROM movie_records) ON COLUMNS(*) INTO NAME column_name VALUE nulls)"
