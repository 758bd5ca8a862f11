"""Token counts for every context limit from one exact length histogram.

Documents are counted by their encoded length.  Suffix sums over the lengths
then answer, for any context limit, how many documents fit, how many tokens
the corpus has and how many remain when every document is cut at the limit.
The answers cost nothing more than the histogram, however many limits are
asked about.

Lengths are counted per task before the shuffle.  The suffix sums run in two
steps, within blocks of lengths and over block totals, so no task holds more
than one block or one row per block.

Defined results: a NULL text has length 0; repeated rows count each time; an
empty table gives an empty histogram.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.shipping import ship_by_value
from reelflow.llm import vocabulary
from reelflow.sources import tables

#: Lengths per block of the suffix sums.
BLOCK = 1024


def encoded_lengths(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` of every row: the length of its text in the byte-level
    encoding of ``rank_file``, special tokens read as ordinary text."""
    content = vocabulary.read_bytes(rank_file)

    @F.pandas_udf("bigint")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = vocabulary.TextEncoder(content)
        for texts in batches:
            yield pd.Series([len(encoder.encode(t)) for t in texts], dtype="int64")

    return docs.select(n_tokens(F.coalesce(F.col(text_col), F.lit(""))).alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens, documents``: how many rows have each length."""
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, taken as context limit.

    ``documents`` have exactly this length, ``documents_longer`` are cut by the
    limit, ``share_fitting`` is the share that is not; ``tokens_longer`` are the
    tokens of the cut documents, ``tokens_total`` those of the corpus and
    ``tokens_kept`` what is left after cutting every document at the limit.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    sized = histogram.withColumns({"block": F.floor(F.col("n_tokens") / BLOCK), "tokens": tokens})
    above = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (sized.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
                   .select("block",
                           F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"),
                           F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
                           F.sum("d").over(everything).alias("documents_total"),
                           F.sum("t").over(everything).alias("tokens_total")))
    longer = Window.partitionBy("block").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summed = sized.join(blocks, "block").withColumns({
        "documents_longer": F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_above"),
        "tokens_longer": F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_above"),
    })
    return summed.select(
        F.col("n_tokens").alias("context_limit"), "documents", "documents_longer",
        (1 - F.col("documents_longer") / F.col("documents_total")).alias("share_fitting"),
        "tokens_longer", "tokens_total",
        (F.col("tokens_total") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer"))
        .alias("tokens_kept"))


def kept_at(totals: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``context_limit, documents_longer, tokens_kept`` for limits of the
    caller's choice, which need not occur as lengths."""
    asked = totals.select("*", F.explode(F.array(*[F.lit(int(n)) for n in limits])).alias("asked"))
    cut = F.col("context_limit") > F.col("asked")
    return (asked.groupBy("asked")
                 .agg(F.sum(F.when(cut, F.col("documents")).otherwise(0)).alias("documents_longer"),
                      F.sum(F.least("context_limit", "asked") * F.col("documents")).alias("tokens_kept"))
                 .withColumnRenamed("asked", "context_limit"))


def length_quantiles(totals: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``share, n_tokens``: the smallest length that at least this share of
    the documents do not exceed."""
    asked = totals.select("context_limit", "share_fitting",
                          F.explode(F.array(*[F.lit(float(q)) for q in shares])).alias("share"))
    return (asked.filter(F.col("share_fitting") >= F.col("share"))
                 .groupBy("share").agg(F.min("context_limit").alias("n_tokens")))


def length_totals_job(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Totals of the documents at every context limit."""
    path = rank_file or vocabulary.vocabulary_path("byte_bpe_50k.tiktoken")
    docs = tables.read_table(spark, folder, "documents")
    config.ensure_checkpoint_dir(spark)
    # The totals use the histogram twice; kept, the texts are encoded once.
    return context_totals(length_histogram(encoded_lengths(docs, path)).checkpoint())


ship_by_value(__name__)
ship_by_value(vocabulary.__name__)
