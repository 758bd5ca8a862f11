"""Removes lines that repeat across documents, with levelled sorted runs of line hashes.

Menus, notices and other boilerplate repeat line by line.  A line's key is its
text without outer white space and with small ASCII letters, as a 128-bit hash.
Keys of ``min_length`` characters found in ``min_docs`` documents lose their
lines in all documents but one, the one with the greatest id.

Which document keeps a line is settled batch by batch, from the greatest ids
down.  ``LineRuns`` remembers the keys met so far in sorted runs: each batch is
merge-anti-joined with the runs, the keys that remain are new, and the batch
adds them as a run of its own.  Whenever ``fanout`` runs of one size have
gathered, they are compacted into one, so few runs are open at any time.  The
runs can be kept and opened again for later batches.

Lines are counted and matched by hash; only the documents that lose lines and
the final texts carry text.  A line that fills a third of the corpus is
combined per task before it is counted, and spread by salts or document ids
wherever its lines are matched.

Everything runs on DataFrame functions.

Defined results: NULL and empty texts are one empty line; lines within the
keeping document all stay; rows that share an id are one document, each with
its own text; rows without an id are neither counted nor changed; an empty
table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.sources import tables, versions

#: Batches in which a whole table passes through the runs.
BATCHES = 8
#: Parts into which the lines of one key are dealt when they are matched.
SALTS = 32

_KEY = ["high", "low"]


class LineRuns:
    """Keys met so far, with the document that each was first met in.

    A run is a folder ``runs=<first>-<last>``, named by the batches it covers.
    A compacted run covers those it was made from, which are then passed over.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 4):
        self.spark, self.path, self.fanout = spark, path.rstrip("/"), fanout

    def spans(self) -> list[tuple[int, int]]:
        """The batches that each open run covers, in order."""
        names = [n for n in versions.children(self.spark, self.path, "runs=")
                 if versions.committed(self.spark, f"{self.path}/{n}")]
        found = [tuple(map(int, n.removeprefix("runs=").split("-"))) for n in names]
        inside = lambda a, b: a != b and b[0] <= a[0] and a[1] <= b[1]
        return sorted(a for a in found if not any(inside(a, b) for b in found))

    def _folder(self, span: tuple[int, int]) -> str:
        return f"{self.path}/runs={span[0]:08d}-{span[1]:08d}"

    def entries(self, spans: list[tuple[int, int]] | None = None) -> DataFrame | None:
        """``high, low, doc_id`` of every key in the runs; None without runs."""
        spans = self.spans() if spans is None else spans
        return self.spark.read.parquet(*map(self._folder, spans)) if spans else None

    def add(self, lines: DataFrame) -> None:
        """Add the new keys of a batch of lines (``high, low, doc_id``); of a
        batch's documents, the one with the greatest id counts as the first."""
        spans = self.spans()
        own = lines.groupBy(*_KEY).agg(F.max("doc_id").alias("doc_id"))
        known = self.entries(spans)
        new = own if known is None else own.join(known.select(*_KEY).hint("merge"), _KEY, "left_anti")
        batch = spans[-1][1] + 1 if spans else 0
        self._write(new, (batch, batch))
        self._compact(spans + [(batch, batch)])

    def _compact(self, spans: list[tuple[int, int]]) -> None:
        width = lambda span: span[1] - span[0] + 1
        while len(last := spans[-self.fanout:]) == self.fanout and len(set(map(width, last))) == 1:
            merged = (last[0][0], last[-1][1])
            self._write(self.entries(last).repartition(*_KEY), merged)
            spans = spans[:-self.fanout] + [merged]

    def _write(self, keys: DataFrame, span: tuple[int, int]) -> None:
        keys.sortWithinPartitions(*_KEY).write.parquet(self._folder(span))


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda v, _: v, use)


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def long_lines(docs: DataFrame, min_length: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, version, place, high, low``: every line whose key has at least
    ``min_length`` characters.  ``version`` tells texts under one id apart."""
    lines = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"),
        F.posexplode(split_lines(F.col(text_col))).alias("place", "line"))
    bare = lines.withColumn("line", F.btrim("line", F.lit(" \t\n\x0b\x0c\r"))).filter(F.length("line") >= min_length)
    is_ascii = F.length("line") == F.octet_length("line")
    key = F.when(is_ascii, F.lower("line")).otherwise(F.translate("line", ascii_uppercase, ascii_lowercase))
    return bare.withColumn("line", key).select(
        "doc_id", "version", "place", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low"))


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The lines whose keys are found in at least ``min_docs`` documents."""
    often = (lines.select(*_KEY, "doc_id").distinct().groupBy(*_KEY).count()
                  .filter(F.col("count") >= min_docs).select(*_KEY))
    salted = often.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    return lines.withColumn("salt", salt).join(salted, [*_KEY, "salt"], "left_semi").drop("salt")


def lines_to_drop(spark: SparkSession, docs: DataFrame, min_length: int = 40, min_docs: int = 5,
                  id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """``doc_id, version, places``: the places (from 0, ascending) of the lines
    that every document loses."""
    work = config.run_location(spark, "line_runs")
    long_lines(docs, min_length, id_col, text_col).write.parquet(f"{work}/lines")
    repeated_lines(spark.read.parquet(f"{work}/lines"), min_docs).write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")

    runs = LineRuns(spark, f"{work}/runs")
    shares = [i / batches for i in range(1, batches)]
    borders = sorted(set(repeated.agg(F.percentile_approx("doc_id", shares)).first()[0] or []), reverse=True)
    above = F.lit(True)
    for border in borders:
        runs.add(repeated.filter(above & (F.col("doc_id") > border)))
        above = F.col("doc_id") <= border
    runs.add(repeated.filter(above))

    # Matching by document as well spreads a frequent line over all tasks.
    lost = repeated.join(runs.entries().hint("merge"), [*_KEY, "doc_id"], "left_anti")
    return lost.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("places"))


def keep_lines(lines: Column, places: Column) -> Column:
    """An array of lines without those at ``places`` (from 0, ascending)."""
    def between(all_lines: Column) -> Column:
        begin = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + 1))
        end = F.concat(places, F.array(F.size(all_lines)))
        return F.flatten(F.zip_with(begin, end, lambda b, e: F.slice(all_lines, b + 1, e - b)))

    return _once(lines, between)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, min_length: int = 40, min_docs: int = 5,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row of ``docs``: the text
    without its repeated lines, and how many lines it had and lost."""
    lost = lines_to_drop(spark, docs, min_length, min_docs, id_col, text_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("version"))
    lines = split_lines(F.col("text"))
    kept = F.when(F.col("places").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(keep_lines(lines, F.col("places")), "\n"))
    return texts.join(lost, ["doc_id", "version"], "left").select(
        "doc_id", kept.alias("text"), F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_dropped"))


def line_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document has and loses, and a digest of the text that is left."""
    kept = without_repeated_lines(spark, tables.read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
