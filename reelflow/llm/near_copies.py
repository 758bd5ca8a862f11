"""Near copies by SimHash, with vantage-point trees over the fingerprints.

A document's fingerprint takes, bit by bit, the majority of the hashes of its
word shingles.  Documents are linked when their fingerprints differ in at most
``max_bits`` bits, and linked documents form groups.

Equal fingerprints are collapsed first.  The distinct ones are dealt to shards
by a vantage-point tree: each node sends a fingerprint to its near or far side
by Hamming distance to a chosen point.  By the triangle inequality a link can
only cross a border when the near fingerprint lies within ``max_bits`` of it,
so those few also visit the far side as guests.  Every link is thus found in
some shard, be it one where both fingerprints are guests.  Inside a shard the same tree prunes the search, and only links
that join groups are kept, so a dense group never turns into all its pairs.

Defined results: a document of fewer words than a shingle has its whole word
sequence as only shingle; NULL, empty and blank texts have fingerprint 0, which
links like any other; a group's id is the smallest document id in it (NULL if
it has none); repeated rows stay; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.shipping import ship_by_value
from reelflow.operators import graph
from reelflow.sources import tables

#: Distinct fingerprints a shard is meant to hold.
SHARD_SIZE = 8192
#: Fingerprints from which the shard tree is built, at most.
TREE_SAMPLE = 100_000
#: Points compared with each other directly at a tree's leaves.
LEAF = 256
#: Shingles hashed at a time.
SLICE = 1 << 16


# --------------------------------------------------------------------------
# Fingerprints
# --------------------------------------------------------------------------

def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of a text: a bit is set if it is in more than half of the
    shingles' hashes."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, SLICE):
        part = words[start:min(start + SLICE, count) + shingle - 1]
        rows = zip(*[part[i:] for i in range(shingle)]) if len(part) >= shingle else [part]
        hashes = np.fromiter((xxh64_intdigest(b" ".join(r), 42) for r in rows), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a bigint) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


# --------------------------------------------------------------------------
# Vantage-point trees
# --------------------------------------------------------------------------

def distance(points: np.ndarray, other) -> np.ndarray:
    """In how many of the 64 bits the fingerprints differ."""
    # Of a signed number, bitwise_count takes the absolute value.
    return np.bitwise_count((points ^ other).view(np.uint64)).astype(np.int16)


def split_radius(distances: np.ndarray) -> int:
    """The radius that halves the points best; -1 if none separates them."""
    counts = np.bincount(distances).cumsum()
    radius = int(np.abs(counts - len(distances) / 2).argmin())
    return radius if counts[radius] < len(distances) else -1


def build_tree(sample: np.ndarray, leaves: int, seed: int = 5) -> list[tuple[int, int]]:
    """A tree in heap order as ``(vantage point, radius)``, with ``leaves``
    leaves (a power of two).  Radius -1 sends everything to the far side."""
    rng, nodes, level = np.random.default_rng(seed), [], [sample]
    while len(level) < leaves:
        below = []
        for points in level:
            if len(points) < 2:
                nodes.append((0, -1))
                below += [points[:0], points]
                continue
            vantage = points[rng.integers(len(points))]
            apart = distance(points, vantage)
            radius = split_radius(apart)
            nodes.append((int(vantage), radius))
            below += [points[apart <= radius], points[apart > radius]]
        level = below
    return nodes


def route(tree: list[tuple[int, int]], points: np.ndarray, max_bits: int):
    """``(leaf, row)`` for every shard that each point has to visit."""
    at = np.zeros(len(points), dtype=np.int64)
    row = np.arange(len(points))
    if tree:
        vantage = np.array([v for v, _ in tree], dtype=np.int64)
        radius = np.array([r for _, r in tree], dtype=np.int16)
    for _ in range((len(tree) + 1).bit_length() - 1):
        apart = distance(points[row], vantage[at])
        near = apart <= radius[at]
        crossing = near & (apart > radius[at] - max_bits)
        at, row = (np.concatenate([2 * at + np.where(near, 1, 2), 2 * at[crossing] + 2]),
                   np.concatenate([row, row[crossing]]))
    return at - len(tree), row


class Groups:
    """Groups of linked points, joined as links are found."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
            np.minimum.at(self.parent, b, a)

    def roots(self, at: np.ndarray) -> np.ndarray:
        while True:
            up = self.parent[at]
            if (up == at).all():
                return at
            at = up


def link_points(points: np.ndarray, max_bits: int, seed: int = 7) -> Groups:
    """Join all points within ``max_bits`` of each other."""
    rng, groups, todo = np.random.default_rng(seed), Groups(len(points)), [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        here = points[rows]
        if len(rows) > LEAF:
            vantage = here[rng.integers(len(rows))]
            apart = distance(here, vantage)
            radius = split_radius(apart)
            near = apart <= radius
            far = apart > radius - max_bits
            if radius >= 0 and max(near.sum(), far.sum()) < 0.9 * len(rows):
                todo += [rows[near], rows[far]]
                continue
        for start in range(0, len(rows), LEAF):
            block = here[start:start + LEAF]
            a, b = np.nonzero(distance(block[:, None], here[None, start:]) <= max_bits)
            ahead = b > a
            groups.join(rows[start + a[ahead]], rows[start + b[ahead]])
    return groups


def fingerprint_links(distinct: DataFrame, max_bits: int = 2, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``src, dst``: links that join the same groups as all links between the
    distinct fingerprints of column ``fingerprint`` do."""
    count = distinct.count()
    leaves = 1 << max(0, (count - 1) // shard_size).bit_length()
    share = min(1.0, TREE_SAMPLE / max(1, count))
    picked = distinct.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = np.sort(picked.select("fingerprint").toPandas()["fingerprint"].to_numpy(dtype=np.int64))
    tree = build_tree(sample, leaves)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy()
            leaf, row = route(tree, points, max_bits)
            yield pa.RecordBatch.from_pydict({"shard": leaf, "fingerprint": points[row]})

    def link(shard: pa.Table) -> pa.Table:
        points = np.sort(shard.column("fingerprint").to_numpy())
        groups = link_points(points, max_bits)
        root = groups.roots(np.arange(len(points)))
        joined = root != np.arange(len(points))
        return pa.table({"src": points[root[joined]], "dst": points[joined]})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard bigint, fingerprint bigint")
    return dealt.groupBy("shard").applyInArrow(link, "src bigint, dst bigint")


# --------------------------------------------------------------------------
# Groups of documents
# --------------------------------------------------------------------------

def fingerprint_groups(spark: SparkSession, prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``fingerprint, first_id, group`` of every distinct fingerprint, with the
    smallest document id that has it."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(distinct, max_bits).checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    members = graph.connected_components(spark, linked, links)
    return distinct.join(members, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))


def near_copy_groups(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``."""
    config.ensure_checkpoint_dir(spark)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    groups = fingerprint_groups(spark, prints, max_bits)
    smallest = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id.  Ids may
    repeat or be missing; a group without any id keeps one document too."""
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    config.ensure_checkpoint_dir(spark)
    groups = fingerprint_groups(spark, fingerprints(docs, shingle, id_col, text_col).checkpoint(), max_bits)
    first = F.min(F.struct(F.col("first_id").isNull().alias("missing"), "first_id", "fingerprint")).alias("first")
    kept = groups.groupBy("group").agg(first).select(
        F.col("first.first_id").alias("__kept_id"), F.col("first.fingerprint").alias("__kept_print"))
    # An id does not tell which of its texts is meant; the fingerprint does.
    # Not deterministic, so that Spark does not repeat it in a filter.
    marked = docs.withColumn("__print", fingerprint.asNondeterministic()(text_col))
    is_kept = (F.col("__print") == F.col("__kept_print")) & F.col(id_col).eqNullSafe(F.col("__kept_id"))
    return marked.join(kept, is_kept, "left_semi").dropDuplicates(["__print"]).drop("__print")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_copy_groups(spark, tables.read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


ship_by_value(__name__)
