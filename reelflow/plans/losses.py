"""What the cleaning rules and new fetches do to the clean movie table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.values import filled_count
from reelflow.plans import movies
from reelflow.plans.upsert import DEFAULT_SPLIT
from reelflow.schema import CLEAN_COLUMNS, COMPLETENESS_COLUMNS
from reelflow.sources import tables


def cleaning_losses(records: DataFrame) -> DataFrame:
    """Every landed movie missing from the clean table: the first rule that its
    last record fails, and when it was last fetched with a record that passes.

    Each record is judged before the shuffle, which then carries the verdict
    and the time only.
    """
    failed = (F.when(F.col("title").isNull(), "no_title")
               .when(filled_count(COMPLETENESS_COLUMNS) < movies.MIN_FILLED, "too_few_fields")
               .when(~F.col("status").eqNullSafe(movies.RELEASED), "not_released"))
    judged = movies.repair_values(movies.flatten_records(records)).filter(F.col("id").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"), "fetched_at", failed.alias("reason"))
    good_at = F.when(F.col("reason").isNull(), F.col("fetched_at"))
    return (judged.groupBy("id").agg(F.max_by("reason", "fetched_at").alias("reason"),
                                     F.max("fetched_at").alias("last_fetched_at"), F.max(good_at).alias("last_good_at"))
                  .filter(F.col("reason").isNotNull()))


def clean_table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``id, change, changed_columns`` for every movie that differs between two
    clean tables, apart from its fetch time."""
    compared = [c for c in CLEAN_COLUMNS if c not in ("id", "fetched_at")]
    side = lambda df, name: df.select("id", F.struct(*compared).alias(name))
    joined = side(before, "old").join(side(after, "new"), "id", "full")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in compared]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
               .when(F.size(changed) > 0, "changed"))
    names = F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), F.array_join(changed, "|"))
    return joined.select("id", change.alias("change"), names.alias("changed_columns")).filter(F.col("change").isNotNull())


def cleaning_losses_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_losses(tables.movie_records(spark, folder))


def clean_table_changes_job(spark: SparkSession, folder: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Changes that the records fetched since ``split`` made to the clean table."""
    records = tables.movie_records(spark, folder)
    earlier = records.filter(F.col("fetched_at") < F.lit(split).cast("timestamp_ntz"))
    return clean_table_changes(movies.clean(earlier), movies.clean(records))
