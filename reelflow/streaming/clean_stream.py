"""Keep the clean movie table current from landed records arriving as a
stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow import config
from reelflow.plans import upsert
from reelflow.streaming.sources import stream_table


def run_clean_stream(spark: SparkSession, records: DataFrame, store: str, checkpoint: str) -> None:
    """Apply every available micro-batch of ``records`` to the store, then
    stop.  Restarting with the same ``checkpoint`` resumes after the last
    committed batch; a replayed batch merges to the same result."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_into_store(batch.sparkSession, store, batch)

    query = (records.writeStream.foreachBatch(apply)
                    .option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True)
                    .start())
    query.awaitTermination()


def stream_clean_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed records into a clean-table store, restart the
    stream once on the same checkpoint (nothing is applied twice) and return
    the maintained clean table."""
    run = config.run_location(spark, "stream_clean_movies")
    store, checkpoint = f"{run}/store", f"{run}/checkpoint"
    for _ in range(2):
        run_clean_stream(spark, stream_table(spark, folder, "movie_records"), store, checkpoint)
    return upsert.clean_view(spark, store)
