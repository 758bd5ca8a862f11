"""The whole analysis as one run: fetch, land, read, clean, report.

1. Fetch every requested id (replayed from the recorded API replies) and
   record the outcomes;
2. land the successful bodies as JSON Lines;
3. read the landed folder with the fixed record schema and add it to the
   records landed earlier (``fetched_at`` of a new record is the time its
   reply was received);
4. build the clean table once and store it as Parquet;
5. compute every ranking, search, grouped report and chart dataset from the
   stored clean table and store each as Parquet.

Returns one row per produced dataset with its row count and location.  The
counts come from observations on the writes themselves, not extra passes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.plans import movies, reports
from reelflow.schema import LANDED_RECORD
from reelflow.sources import landing, tables
from reelflow.sources.fetch import replay_fetch

#: Datasets the report produces from the clean table, by name.
DATASETS = {
    **{name: partial(reports.rank_movies, ranking=ranking) for name, ranking in reports.RANKINGS.items()},
    "search_scifi_action_actor": reports.search_scifi_action_actor,
    "search_actor_director": reports.search_actor_director,
    "franchise_vs_standalone": reports.franchise_vs_standalone,
    "franchise_success": reports.franchise_success,
    "director_success": reports.director_success,
    "revenue_budget_points": reports.revenue_budget_points,
    "roi_by_genre": reports.roi_by_genre,
    "popularity_rating_points": reports.popularity_rating_points,
    "yearly_box_office": reports.yearly_box_office,
    "franchise_revenue_chart": reports.franchise_revenue_chart,
    "stage_row_counts": reports.stage_row_counts,
}


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(obs.get["rows"])


def run_movie_report(spark: SparkSession, requests: DataFrame, replies: DataFrame,
                     landed_before: DataFrame, out: str) -> DataFrame:
    """Run the whole analysis into folder ``out``; returns
    ``(dataset, rows, path)`` rows."""
    produced = []
    outcomes = replay_fetch(requests.select("movie_id"), replies, keep_received_at=True)
    produced.append(("fetch_outcomes", _write_counted(outcomes, f"{out}/fetch_outcomes", "fetch"),
                     f"{out}/fetch_outcomes"))
    recorded = spark.read.parquet(f"{out}/fetch_outcomes")
    landing.land_bodies(recorded, f"{out}/landed")

    fetched = (landing.parse_records(spark.read.text(f"{out}/landed").withColumnRenamed("value", "line"),
                                     with_fetched_at=False)
                      .join(recorded.filter("ok").select(F.col("movie_id").alias("id"),
                                                         F.col("received_at").alias("fetched_at")),
                            "id", "left"))
    records = landed_before.select(*LANDED_RECORD.fieldNames()).unionByName(
        fetched.select(*LANDED_RECORD.fieldNames()))

    clean_path = f"{out}/clean_movies"
    counts = movies.write_clean_table(movies.clean(records), clean_path)
    produced.append(("clean_movies", counts["finalised"], clean_path))
    clean = spark.read.parquet(clean_path)
    for name, fn in DATASETS.items():
        path = f"{out}/{name}"
        produced.append((name, _write_counted(fn(clean), path, name), path))
    return spark.createDataFrame(produced, "dataset string, rows bigint, path string")


def run_movie_report_job(spark: SparkSession, folder: str) -> DataFrame:
    out = config.run_location(spark, "run_movie_report")
    return run_movie_report(spark, tables.movie_requests(spark, folder), tables.api_responses(spark, folder),
                            tables.movie_records(spark, folder), out)
