"""Keeping a stored clean movie table current by merging new records by id.

The store holds, for every id seen, its newest repaired row and whether that
row passes the quality rules (``is_clean``).  The clean table is the passing
rows.  Keeping the failing newest rows as well (tombstones) is what lets a
merge honour "the newest fetch decides": a late, older record for an id whose
newest fetch failed must not bring the id back.

The store is Parquet, split into id buckets and updated copy-on-write:
``<store>/m=<number>/bucket=<b>/``.  A merge reads only the current version of
the buckets its ids fall into, keeps the newest row per id among stored and
incoming rows, and writes those buckets into a new ``m=`` folder; a bucket's
current version is the newest committed merge folder holding it.  Nothing is
rewritten or deleted, so readers never lose files under them and a failed
merge leaves the previous state readable.  Merging the same records twice
changes nothing, which is what makes replayed stream micro-batches harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow import config
from reelflow.operators.cleaning import latest_per_key
from reelflow.plans import movies
from reelflow.schema import CLEAN_COLUMNS, LANDED_RECORD
from reelflow.sources import tables, versions

#: Marker folder prefix recording a store's bucket count (fixed at creation;
#: Spark readers skip names starting with an underscore).
_BUCKETS_MARK = "_buckets="
#: Default split time of the merge job: the store holds earlier fetches.
DEFAULT_SPLIT = "2026-05-01 00:00:00"


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets)).cast("int")


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for a new store: the session's shuffle partition count,
    which a cluster sizes to its data."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def store_buckets(spark: SparkSession, path: str) -> int | None:
    """The bucket count a store was created with, if it exists."""
    marks = versions.children(spark, path, _BUCKETS_MARK)
    return int(marks[0].split("=", 1)[1]) if marks else None


def create_store(spark: SparkSession, path: str, buckets: int | None = None) -> int:
    """Create an empty store (idempotent); returns its bucket count."""
    existing = store_buckets(spark, path)
    if existing is not None:
        return existing
    b = buckets or default_buckets(spark)
    spark.range(0).write.parquet(f"{path.rstrip('/')}/{_BUCKETS_MARK}{b}")
    return b


def newest_states(records: DataFrame, buckets: int = 1) -> DataFrame:
    """Newest repaired row per non-NULL id of ``records`` with its verdict."""
    repaired = movies.repair_values(movies.flatten_records(records)).filter(F.col("id").isNotNull())
    return (latest_per_key(repaired, ["id"], "fetched_at")
            .withColumn("is_clean", movies.passes_quality())
            .withColumn("bucket", _bucket(buckets)))


def write_store(states: DataFrame, path: str) -> None:
    """Write state rows as a new merge folder of the store at ``path``
    (creating the store when it is new).  Rows are grouped by bucket first, so
    that a bucket gets few files; large buckets are split."""
    folder = f"{path.rstrip('/')}/{versions.next_name(states.sparkSession, path, 'm=')}"
    states.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)


def _current_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    current: dict[int, str] = {}
    for m in versions.children(spark, path, "m="):
        folder = f"{path.rstrip('/')}/{m}"
        if not versions.committed(spark, folder):
            continue
        for b in versions.children(spark, folder, "bucket="):
            current[int(b.split("=", 1)[1])] = f"{folder}/{b}"
    return current


def read_states(spark: SparkSession, path: str, schema: T.StructType,
                only: list[int] | None = None) -> DataFrame:
    """Current state rows of the store (optionally of some buckets only)."""
    current = _current_buckets(spark, path)
    paths = [p for b, p in sorted(current.items()) if only is None or b in only]
    data_schema = T.StructType([f for f in schema.fields if f.name != "bucket"])
    if not paths:
        return spark.createDataFrame([], data_schema)
    return spark.read.schema(data_schema).parquet(*paths)


def merge_into_store(spark: SparkSession, path: str, records: DataFrame) -> None:
    """Merge landed ``records`` into the store at ``path`` (created if new)
    by id: for each id the row with the greatest ``fetched_at`` wins; only
    touched buckets get a new version."""
    config.ensure_checkpoint_dir(spark)
    buckets = create_store(spark, path)
    incoming = newest_states(records, buckets).checkpoint()
    touched = sorted(r["bucket"] for r in incoming.select("bucket").distinct().collect())
    if not touched:
        return
    current = read_states(spark, path, incoming.schema, touched).withColumn("bucket", _bucket(buckets))
    merged = latest_per_key(current.unionByName(incoming), ["id"], "fetched_at")
    write_store(merged, path)


def clean_view(spark: SparkSession, path: str) -> DataFrame:
    """The clean movie table held by a store."""
    schema = newest_states(spark.createDataFrame([], LANDED_RECORD)).schema
    return read_states(spark, path, schema).filter(F.col("is_clean")).select(*CLEAN_COLUMNS)


# --------------------------------------------------------------------------
# (spark, folder) entry point
# --------------------------------------------------------------------------

def upsert_clean_movies_job(spark: SparkSession, folder: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Store the clean table of the records fetched before ``split``, merge
    the later records into it and return the merged clean table."""
    records = tables.movie_records(spark, folder)
    cut = F.lit(split).cast("timestamp_ntz")
    store = config.run_location(spark, "upsert_clean_movies") + "/store"
    buckets = create_store(spark, store)
    write_store(newest_states(records.filter(F.col("fetched_at") < cut), buckets), store)
    merge_into_store(spark, store, records.filter(F.col("fetched_at") >= cut))
    return clean_view(spark, store)

