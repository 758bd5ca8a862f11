"""What changed about each movie over time, from its repeated fetches.

A movie may be fetched any number of times, so its records are never gathered.
They are worked through by movie and day; only one row for each day passes
from day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.sources import tables

#: The fields whose values make a version.
CORE_FACTS = ("title", "status", "release_date", "runtime", "budget", "revenue")


def _single_records(records: DataFrame, *fields: str) -> DataFrame:
    """Records with an id, copies left out, and the day they were fetched on."""
    return (records.filter(F.col("id").isNotNull()).select("id", "fetched_at", *fields)
                   .dropDuplicates(["id", "fetched_at"]).withColumn("day", F.to_date("fetched_at")))


def movie_version_history(records: DataFrame, fields: tuple[str, ...] = CORE_FACTS) -> DataFrame:
    """One row per movie and version, with the span of time in which it held.

    A missing value takes the field's last known one, so a broken fetch changes
    nothing.  Neighbouring records that agree in all ``fields`` are one version.
    """
    single = _single_records(records, *fields)

    # What is known when a day begins: the last known values of earlier days.
    days = single.groupBy("id", "day").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("fetched_at"))).alias(f) for f in fields])
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("id", "day", F.struct(*[F.last(f, ignorenulls=True).over(earlier).alias(f) for f in fields])
                        .alias("known"), (F.count(F.lit(1)).over(earlier) == 0).alias("first_day"))

    # Within the day, carry values forward and keep the records that change one.
    in_day = Window.partitionBy("id", "day").orderBy("fetched_at")
    carried = single.join(known, ["id", "day"]).withColumn("facts", F.struct(*[
        F.coalesce(F.last(f, ignorenulls=True).over(in_day), F.col(f"known.{f}")).alias(f) for f in fields]))
    is_first = F.col("first_day") & (F.row_number().over(in_day) == 1)
    before = F.coalesce(F.lag("facts").over(in_day), F.col("known"))
    changes = (carried.withColumn("new", is_first | ~F.col("facts").eqNullSafe(before)).filter("new")
                      .select("id", "day", "fetched_at", "facts"))

    # Number the versions and end each where the next begins, again by day.
    upto, later = (Window.partitionBy("id").orderBy("day").rowsBetween(*rows)
                   for rows in ((Window.unboundedPreceding, -1), (1, 1)))
    offsets = changes.groupBy("id", "day").agg(F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"))
    offsets = offsets.select("id", "day", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("numbered"),
                             F.first("first").over(later).alias("next_day"))
    return changes.join(offsets, ["id", "day"]).select(
        "id", (F.col("numbered") + F.row_number().over(in_day)).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.coalesce(F.lead("fetched_at").over(in_day), F.col("next_day")).alias("valid_to"), "facts.*")


def daily_popularity(records: DataFrame) -> DataFrame:
    """One popularity for every movie and day from its first to its last fetch;
    a day without a fetch repeats the day before."""
    known = records.filter(F.col("popularity").isNotNull() & ~F.isnan("popularity") & F.col("id").isNotNull())
    days = known.groupBy("id", F.to_date("fetched_at").alias("day")).agg(
        F.max_by("popularity", "fetched_at").alias("popularity"))
    following = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    last = F.coalesce(F.date_sub(following, 1), F.col("day"))
    return days.withColumn("last", last).select(
        "id", F.explode(F.sequence("day", "last")).alias("each"), "popularity", "day").select(
        "id", F.col("each").alias("day"), "popularity", (F.col("each") == F.col("day")).alias("fetched"))


def movie_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_version_history(tables.movie_records(spark, folder))


def daily_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_popularity(tables.movie_records(spark, folder))


_FACTS = ", ".join(CORE_FACTS)
_CARRIED = ", ".join(f"last_value({f} IGNORE NULLS) OVER (PARTITION BY id ORDER BY fetched_at) AS {f}" for f in CORE_FACTS)

#: Reference SQL (DuckDB) for the version history, with one window per movie.
MOVIE_VERSION_HISTORY_SQL = f"""
WITH single AS (SELECT DISTINCT id, fetched_at, {_FACTS} FROM movie_records WHERE id IS NOT NULL),
carried AS (SELECT id, fetched_at, {_CARRIED} FROM single),
compared AS (SELECT *, row({_FACTS}) AS facts, lag(row({_FACTS})) OVER w AS previous, row_number() OVER w AS n
             FROM carried WINDOW w AS (PARTITION BY id ORDER BY fetched_at)),
changes AS (SELECT * FROM compared WHERE n = 1 OR facts IS DISTINCT FROM previous)
SELECT id, CAST(row_number() OVER v AS INTEGER) AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER v AS valid_to, {_FACTS}
FROM changes WINDOW v AS (PARTITION BY id ORDER BY fetched_at)
"""

#: Reference SQL (DuckDB) for the gapless daily popularity.
DAILY_POPULARITY_SQL = """
WITH days AS (SELECT id, CAST(fetched_at AS DATE) AS day, arg_max(popularity, fetched_at) AS popularity
              FROM movie_records WHERE id IS NOT NULL AND popularity IS NOT NULL AND NOT isnan(popularity) GROUP BY 1, 2),
spans AS (SELECT id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY 1)
SELECT s.id, s.day, last_value(d.popularity IGNORE NULLS) OVER (PARTITION BY s.id ORDER BY s.day) AS popularity,
       d.id IS NOT NULL AS fetched
FROM spans s LEFT JOIN days d ON s.id = d.id AND s.day = d.day
"""
