"""Mixing sources to target weights by capped water-filling.

Every source gets a weight, and the sources share a total number of words in
proportion to their weights.  No source may be repeated more than
``max_epochs`` times: a source whose share is larger is clamped there and the
excess is shared out again by weight, until no source is above its cap.

A source's target is then met by repeating its documents.  Every document is
taken ``floor(target / source size)`` times; the fractional repetition takes
the documents with the smallest seeded hashes once more, up to the hash at
which the source's running word count comes nearest to its target.  The
decision for a row depends only on the row and its source's two numbers, so
reruns agree under any partitioning.

Everything runs on DataFrame functions.  The running count is found in two
steps, by hash range and then within one range, so a source holding most of
the rows is never gathered in one task.

Defined results: a NULL text has size 0; NULL is a source of its own; sources
without words get target 0; equal rows get equal decisions; an empty table
gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.sources import tables

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash ranges per source in which words are counted before the exact cut.
RANGE_BITS = 12
#: Plans of up to this many sources are broadcast; larger ones are joined.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Add ``weight``: the values of ``cycle`` repeating over the sources in
    code point order, NULL last.  ``sources`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(values, (place % len(cycle)).cast("int")))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    The targets add up to all sizes.  Each round finds the words per unit of
    weight left for the sources not yet clamped; it only rises, so the clamped
    set only grows and the rounds end.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum("source_size").alias("total"),
                          F.sum(F.when(full, cap).otherwise(0.0)).alias("held"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
                          F.count_if(full).alias("clamped")).first()
        if row["clamped"] == clamped or not row["open"]:
            break
        clamped = row["clamped"]
        level = max(level, (row["total"] - row["held"]) / row["open"])
    fill = F.lit(level) * F.col("weight")
    return sources.withColumn("target", F.when(fill >= cap, cap).otherwise(fill))


def measure(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
            source_col: str = "source") -> DataFrame:
    """``docs`` with ``__source``, ``__size`` (words) and ``__hash`` (seeded)."""
    return docs.withColumns({
        "__source": F.col(source_col),
        "__size": word_count(F.col(text_col)),
        "__hash": F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)),
    })


def repetition_plan(spark: SparkSession, measured: DataFrame, cycle: Sequence[float] = (1, 2, 3),
                    max_epochs: int = 3) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, cut``.

    ``measured`` comes from ``measure`` and is read three times, so it should
    be stored.  A document is taken ``whole`` times, and once more when its
    hash is at most ``cut`` (NULL: never).
    """
    config.ensure_checkpoint_dir(spark)
    sized = measured.select(*[F.col("__" + c).alias(c) for c in ("source", "size", "hash")])
    ranges = (sized.groupBy("source", F.shiftright("hash", 64 - RANGE_BITS).alias("range"))
                   .agg(F.sum("size").alias("words")).checkpoint())
    sources = cyclic_weights(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), cycle).checkpoint()
    filled = water_fill(sources, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (filled.withColumn("whole", F.least(F.floor(epochs), F.lit(max_epochs)).cast("int"))
                  .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
                  .drop("weight").checkpoint())

    # The hash range in which the running word count passes the rest, and the
    # words that range still has to give.
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranges.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    needs = plan.select(F.col("source").alias("s"), "rest")
    crossing = (counted.join(needs, F.col("source").eqNullSafe(F.col("s")))
                       .filter((F.col("rest") > F.col("before"))
                               & (F.col("rest") <= F.col("before") + F.col("words")))
                       .select("s", F.col("range").alias("r"), (F.col("rest") - F.col("before")).alias("need")))

    # Within that range: the hash where the running count comes nearest.  The
    # last hash of the range before it is allowed too, for a need near zero.
    inside = (sized.join(_small(crossing), F.col("source").eqNullSafe(F.col("s"))
                         & (F.shiftright("hash", 64 - RANGE_BITS) == F.col("r")))
                   .groupBy("s", "r", "need", "hash").agg(F.sum("size").alias("size")))
    running = F.sum("size").over(Window.partitionBy("s").orderBy("hash")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.shiftleft(F.col("r").cast("bigint"), 64 - RANGE_BITS)
    none = F.when(first > F.lit(-2**63), first - 1)
    options = (inside.select("s", "hash", F.abs(running - F.col("need")).alias("off"))
                     .unionByName(crossing.select("s", none.alias("hash"), F.col("need").alias("off"))))
    cuts = options.groupBy("s").agg(F.min_by("hash", F.struct("off", "hash")).alias("cut"))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
                .select("source", "source_size", "target", "whole", "cut").checkpoint())


def _small(stored: DataFrame) -> DataFrame:
    """Broadcast a per-source table if it is small enough."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_SOURCES else stored


def with_repeats(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``__source_size``, ``__target`` and ``__repeats`` (how often the row
    is taken) to measured documents."""
    plan = _small(plan.select(*[F.col(c).alias("__" + c) for c in ("source_size", "target", "whole", "cut")],
                              F.col("source").alias("__plan_source")))
    again = F.coalesce((F.col("__hash") <= F.col("__cut")).cast("int"), F.lit(0))
    return (measured.join(plan, F.col("__source").eqNullSafe(F.col("__plan_source")))
                    .withColumn("__repeats", F.col("__whole") + again)
                    .drop("__plan_source", "__whole", "__cut"))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents of the mix, each row as often as the mix takes it, with
    the columns of ``docs``."""
    config.ensure_checkpoint_dir(spark)
    measured = measure(docs)
    plan = repetition_plan(spark, measured.select("__source", "__size", "__hash").checkpoint())
    chosen = with_repeats(measured, plan).filter(F.col("__repeats") > 0)
    return (chosen.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__repeats"))))
                  .select(*docs.columns))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document, in words."""
    config.ensure_checkpoint_dir(spark)
    docs = measure(tables.read_table(spark, folder, "documents"))
    measured = docs.select("doc_id", "__source", "__size", "__hash").checkpoint()
    return with_repeats(measured, repetition_plan(spark, measured)).select(
        "doc_id", F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), (F.col("__size") * F.col("__repeats")).alias("taken"),
        F.col("__repeats").alias("repeats"))
