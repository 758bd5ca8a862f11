"""How far the vocabulary of a language's sources diverges, from count-level bitmaps.

For every language, the terms found in enough of its documents are kept.  Each
source of the language gives every kept term a smoothed rate, which depends on
the term only through its count.  Sources are compared by the sum of the rates'
absolute differences over all kept terms.

A source's terms are stored by count: for every count that occurs, a bitmap of
the terms that have it.  For two sources, AND and popcount of two bitmaps tell
how many terms have these two counts; this joint cell is multiplied by the
difference that the counts make.  Terms missing from a source have no bitmap;
their number follows from what the joint cells leave over.  Terms lie in order
of frequency, so a stretch of 64 terms (one word of a bitmap) has few counts.

Counts are combined per task before they are shuffled.  Bitmaps are compared in
chunks of terms, and each chunk returns one number for every pair of sources.

Defined results: NULL text, language and source are read as ''; repeated rows
count each time; a source without kept terms is a source with the count 0
throughout; without kept terms all differences are 0; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.shipping import ship_by_value
from reelflow.sources import tables

#: Distinct terms that a task counts, about, before it hands them on.
COUNTED_TERMS = 400_000
#: Terms in one chunk of the bitmaps, about.
CHUNK_TERMS = 4096
#: Pairs of bitmap words compared at a time.
COMPARED = 1 << 21

#: Makes ASCII letters small and everything else in ASCII a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


# --------------------------------------------------------------------------
# Counts
# --------------------------------------------------------------------------

def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``: occurrences and documents of every
    term, combined per task only.  ``docs`` has ``lang, source, text``."""
    def table(counted: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        names, terms, counts, held = [], [], [], []
        for group, (occurrences, documents) in counted.items():
            names += [group] * len(occurrences)
            terms += occurrences.keys()
            counts += occurrences.values()
            held += map(documents.__getitem__, occurrences)
        lang, source = ([n[i] for n in names] for i in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
             pa.array(counts, pa.int64()), pa.array(held, pa.int64())], names=["lang", "source", "term", "count", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                occurrences, documents = counted.setdefault((lang, source), (Counter(), Counter()))
                words = text.encode().translate(_LETTERS).split()
                before = len(occurrences)
                occurrences.update(words)
                documents.update(set(words))
                size += len(occurrences) - before
                if size > COUNTED_TERMS:
                    yield table(counted)
                    counted, size = {}, 0
        yield table(counted)

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, count bigint, docs bigint")


def kept_counts(counted: DataFrame, min_docs: int) -> DataFrame:
    """``lang, source, term, count, total``: the terms that at least
    ``min_docs`` documents of the language hold; ``total`` is the language's
    count."""
    # Dealt by term, both steps find a term's rows together.
    summed = (counted.repartition("lang", "term").groupBy("lang", "term", "source")
                     .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    return (summed.withColumns({"in_docs": F.sum("docs").over(term), "total": F.sum("count").over(term)})
                  .filter(F.col("in_docs") >= min_docs).select("lang", "source", "term", "count", "total"))


def rate(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in ``total`` occurrences of ``terms``
    terms, in billionths, rounded down, plus 1.  Exact at any size."""
    wide = lambda c: c.cast("decimal(28,0)")
    scaled = (wide(count) + 5) * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, wide(total) + 5 * wide(terms)) + 1


# --------------------------------------------------------------------------
# Bitmaps
# --------------------------------------------------------------------------

def place_terms(terms: DataFrame, langs: DataFrame) -> DataFrame:
    """Deal the terms of every language to chunks; ``place`` is a term's bit
    within its chunk, frequent terms first."""
    chunk = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / CHUNK_TERMS))
    place = F.row_number().over(Window.partitionBy("lang", "chunk").orderBy(F.col("total").desc(), "term")) - 1
    return (terms.join(langs.select("lang", "terms"), "lang").withColumn("chunk", chunk)
                 .select("lang", "term", "chunk", place.cast("bigint").alias("place")))


def count_bitmaps(placed: DataFrame) -> DataFrame:
    """``lang, chunk, source, word, p, bits``: for each source, count and
    stretch of 64 terms, a bitmap of the terms with that count.

    ``placed`` has ``lang, source, chunk, place, p``; the rate ``p`` stands for
    the count.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))
    return (placed.groupBy("lang", "chunk", "source", F.shiftright("place", 6).alias("word"), "p")
                  .agg(F.bit_or(bit).alias("bits")))


def compare_chunk(chunk: pa.Table) -> pa.Table:
    """What a chunk adds to the difference of every two sources, beyond that of
    the terms both lack.

    Rows without ``word`` name a source and its rate for the count 0.
    """
    is_source = np.asarray(chunk.column("word").is_null())
    sources = chunk.filter(pa.array(is_source)).sort_by("source")
    names, zero = sources.column("source").to_pylist(), sources.column("p").to_numpy()
    number = {name: i for i, name in enumerate(names)}
    levels = chunk.filter(pa.array(~is_source))
    own = np.array([number[s] for s in levels.column("source").to_pylist()], dtype=np.int64)
    word, p, bits = (levels.column(c).to_numpy() for c in ("word", "p", "bits"))
    order = np.lexsort((own, word))
    own, word, p, bits = own[order], word[order], p[order], bits[order].view(np.uint64)

    apart = np.abs(zero[:, None] - zero)
    result = np.zeros_like(apart)
    borders = np.flatnonzero(np.diff(word, prepend=-1, append=-1))
    for start, end in zip(borders[:-1], borders[1:]):
        g, x, b = own[start:end], p[start:end], bits[start:end]
        first = np.flatnonzero(np.diff(g, prepend=-1))
        # As if the other source had none of the terms.
        alone = np.abs(x[:, None] - zero) - apart[g]
        missing = np.add.reduceat(np.bitwise_count(b).astype(np.int64)[:, None] * alone, first)
        result[g[first]] += missing
        result[:, g[first]] += missing.T
        # Joint cells put right what was counted for either side.
        step = max(1, COMPARED // len(g))
        for at in range(0, len(g), step):
            rows = slice(at, at + step)
            joint = np.bitwise_count(b[rows, None] & b).astype(np.int64)
            joint *= np.abs(x[rows, None] - x) - alone[rows][:, g] - alone[:, g[rows]].T - apart[g[rows]][:, g]
            heads = np.flatnonzero(np.diff(g[rows], prepend=-1))
            sums = np.add.reduceat(np.add.reduceat(joint, first, axis=1), heads)
            result[np.ix_(g[rows][heads], g[first])] += sums
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([chunk.column("lang")[0].as_py()] * len(one), pa.string()),
                     "source": pa.array([names[i] for i in one], pa.string()),
                     "item": pa.array([names[i] for i in other], pa.string()), "part_value": result[one, other]})


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = 30, top_terms: int = 50,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of a language.

    Part ``pair`` ranks the language's other sources by their difference from
    this one.  Part ``term`` names the ``top_terms`` kept terms that the source
    uses more than its language does, by the difference.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    named = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    work = config.run_location(spark, "source_divergence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    counts = stored(kept_counts(count_terms(named), min_docs), "counts")
    terms = counts.select("lang", "term", "total").distinct()
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("source_total"))
    none = F.lit(0).cast("bigint")
    sources = stored(
        named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
             .withColumns({c: F.coalesce(c, none) for c in ("source_total", "terms", "lang_total")})
             .withColumn("p_zero", F.when(F.col("terms") > 0, rate(none, F.col("source_total"), F.col("terms")))), "sources")

    rated = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", rate(F.col("count"), F.col("source_total"), F.col("terms")).alias("p"),
        rate(F.col("total"), F.col("lang_total"), F.col("terms")).alias("q"))
    above = rated.filter(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    bitmaps = stored(count_bitmaps(rated.join(place_terms(terms, langs), ["lang", "term"])), "bitmaps")
    in_chunks = bitmaps.select("lang", "chunk").distinct().join(sources, "lang").select(
        "lang", "chunk", "source", F.lit(None).cast("bigint").alias("word"), F.col("p_zero").alias("p"), none.alias("bits"))
    parts = bitmaps.unionByName(in_chunks).groupBy("lang", "chunk").applyInArrow(
        compare_chunk, "lang string, source string, item string, part_value bigint")
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("part_value").alias("beyond"))
    # Every two sources of a language, as the result names them all.
    own, other = (sources.select("lang", F.col("source").alias(name), F.col("p_zero").alias(f"{name}_zero"), "terms")
                  for name in ("source", "item"))
    pairs = own.join(other.drop("terms"), "lang").filter(F.col("source") != F.col("item"))
    both_lack = F.col("terms") * F.abs(F.col("source_zero") - F.col("item_zero"))
    pairs = pairs.join(summed, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(both_lack + F.col("beyond"), none).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    ranked = lambda df: df.select("*", place)
    return ranked(pairs).unionByName(ranked(above).filter(F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of every source in the documents."""
    return source_divergence(spark, tables.read_table(spark, folder, "documents"))


ship_by_value(__name__)
