"""URL rules answered by a cascade of Bloom filters.

A rule names a host and the start of a path, such as ``example.com/en/``, and
allows or blocks what it fits: the host itself and all its subdomains, where
the URL's path starts with the rule's.  The longest fitting rule wins.

Whether a key (host suffix plus path start) is a listed rule is decided by a
filter cascade: level 1 encodes the listed keys, level 2 the other keys of the
corpus that level 1 wrongly accepts, level 3 the listed keys that level 2
wrongly accepts, and so on until nothing is wrongly accepted.  As the levels
are built over every key that occurs in the corpus, membership is exact for
all of them, and judging a URL needs no join.

Everything runs on DataFrame functions.  The filters hold a few bits for each
listed key and are passed to the tasks as array literals; ``MAX_FILTER_WORDS``
bounds them.

Defined results: a NULL URL or one without ``://`` has an empty host and path;
a URL that no rule fits is allowed; empty tables give empty results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.sources import tables

ALLOW, BLOCK = "allow", "block"
#: Largest filter level, in 64-bit words (64 MB).
MAX_FILTER_WORDS = 8_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


#: Rules applied to crawled pages.
PAGE_RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)


def url_host(url: Column) -> Column:
    """Host (with port, if any) in ASCII lower case; '' without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path from the first ``/`` after the host; '' without one."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.position(F.lit("://"), url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def candidate_keys(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The keys under which a rule could fit: host suffixes with as many
    labels, and path starts with as many characters, as some rule has.
    Longest first."""
    shapes = {(r.host.count(".") + 1, len(r.path)) for r in rules}
    keys = [F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))
            for labels, length in sorted(shapes)]
    by_length = lambda a, b: F.length(b) - F.length(a)
    return F.array_sort(F.array_distinct(F.array(*keys)), by_length)


# --------------------------------------------------------------------------
# The cascade
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``bits`` positions, ``hashes`` of them per key."""
    number: int
    bits: int
    hashes: int
    words: tuple[int, ...]

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.number * 64 + i), key), F.lit(self.bits)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        # Text split and cast is folded into one array literal when planning.
        table = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for p in self.positions(key):
            word = F.get(table, F.shiftright(p, 6).cast("int"))
            found = found & _bit(word, p)
        return found


def _bit(word: Column, position: Column) -> Column:
    return F.call_function("shiftrightunsigned", word, (position % 64).cast("int")).bitwiseAND(F.lit(1)) == 1


def build_level(keys: DataFrame, number: int, count: int, false_rate: float) -> Level:
    """Encode the ``count`` keys in column ``key`` at about ``false_rate``."""
    hashes = max(1, round(-math.log2(false_rate)))
    words = max(1, math.ceil(count * hashes / math.log(2) / 64))
    if words > MAX_FILTER_WORDS:
        raise ValueError(f"level {number} needs {words} words; at most {MAX_FILTER_WORDS} are allowed")
    empty = Level(number, words * 64, hashes, ())
    at = keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("p"))
    filled = (at.groupBy(F.shiftright("p", 6).cast("int").alias("word"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("p") % 64).cast("int")))
                      .alias("bits")))
    table = [0] * words
    for row in filled.toLocalIterator():
        table[row["word"]] = row["bits"]
    return Level(number, words * 64, hashes, tuple(table))


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def lists(self, key: Column) -> Column:
        """Is ``key`` (one of the keys the cascade was built over) listed?

        The first level that rejects a key settles it: an odd level encodes
        listed keys, an even one the others.
        """
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.holds(key), answer).otherwise(level.number % 2 == 0)
        return answer


def build_cascade(spark: SparkSession, listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for the keys of ``listed``, exact for every key of
    ``universe`` and ``listed`` (column ``key`` in both)."""
    config.ensure_checkpoint_dir(spark)
    inside = listed.select("key").filter(F.col("key").isNotNull()).distinct().checkpoint()
    n_listed = inside.count()
    if not n_listed:
        return Cascade(())
    n_all = universe.agg(F.approx_count_distinct("key")).first()[0]
    # Level 1 lets through about as many other keys as there are listed ones;
    # half of those are enough for each later level.
    levels = [build_level(inside, 1, n_listed, min(0.5, n_listed / max(1, n_all)))]
    outside = (universe.select("key").filter(levels[0].holds(F.col("key"))).distinct()
                       .join(inside, "key", "left_anti").checkpoint())
    accepted, other = outside, inside
    while (n := accepted.count()):
        levels.append(build_level(accepted, len(levels) + 1, n, 0.5))
        accepted, other = other.filter(levels[-1].holds(F.col("key"))).checkpoint(), accepted
    return Cascade(tuple(levels))


# --------------------------------------------------------------------------
# Judging URLs
# --------------------------------------------------------------------------

def judge_urls(spark: SparkSession, pages: DataFrame, rules: Iterable[Rule] = PAGE_RULES, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``<id_col>, host, path, rule, verdict`` for every row of ``pages``."""
    rules = tuple(rules)
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    parts = parts.select(id_col, *[F.coalesce(c, F.lit("")).alias(c) for c in ("host", "path")])
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict"))
    keys = candidate_keys(F.col("host"), F.col("path"), rules)
    table = spark.createDataFrame([(r.key, r.verdict) for r in rules], "key string, verdict string")
    listed = build_cascade(spark, table, parts.select(F.explode(keys).alias("key")))
    blocked = build_cascade(spark, table.filter(F.col("verdict") == BLOCK), table)
    fitting = F.filter(keys, lambda key: listed.lists(key))
    judged = parts.withColumn("rule", F.get(fitting, F.lit(0)))
    stops = F.col("rule").isNotNull() & blocked.lists(F.col("rule"))
    return judged.withColumn("verdict", F.when(stops, BLOCK).otherwise(ALLOW))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the page rules on every page's URL."""
    return judge_urls(spark, tables.read_table(spark, folder, "pages"))
