"""Ranked lexical search with K²-treaps over the grid of terms and documents.

Given a set of items (short texts), every document is ranked for each of them
by the terms they share; rare terms weigh more, long documents less.

Documents are read in shards.  A shard is a sparse grid with a row for every
term of the items and a column for every document, whose cells hold impacts
(the term's part of the score, before its weight).  A K²-treap stores the grid
as a quadtree without its empty cells: each node has a bit for each quadrant
that isn't empty and the largest impact below it.  Rows lie in order of
frequency, so that rare terms share large empty quadrants.

An item descends along the rows of all its terms at once.  For a range of
documents, the sum of the nodes' largest impacts bounds every score in it, so
ranges are opened best first until none can still reach the item's results.
The results found so far carry over to the task's next shard.

Items are taken in blocks of bounded size, each of which reads the documents
once.  A task returns at most ``k`` documents for every item of a block.

Defined results: NULL and empty texts have no terms and are never found; equal
scores go to the smaller document id; repeated document rows are found
repeatedly; rows without a document id take no part; item rows that share an
id are one item with the terms of all; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.shipping import ship_by_value
from reelflow.sources import tables

#: Documents in one treap.
SHARD_DOCS = 8192
#: Document ranges opened at a time.
OPENED = 128
#: Item text (in bytes) searched in one pass over the documents, about.
BLOCK_BYTES = 16_000_000

#: Makes ASCII letters small and everything ASCII that is no letter or digit a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_ONES = np.array([bin(mask).count("1") for mask in range(16)], dtype=np.int64)


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond
    ASCII; only ASCII letters are made small."""
    return (text or "").encode().translate(_LETTERS).split()


# --------------------------------------------------------------------------
# The grid
# --------------------------------------------------------------------------

@dataclass
class Treap:
    """A quadtree of impacts, its nodes in one array level by level.

    ``quadrants`` has a bit for each quadrant of a node that isn't empty.  As
    children follow each other in the order of their parents, a node's first
    child is found by counting the bits before it (``child``).  The last node
    stands for every empty cell.
    """
    quadrants: np.ndarray
    child: np.ndarray
    impact: np.ndarray
    depth: int

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, depth: int) -> Treap:
        cell = np.zeros(len(rows), dtype=np.int64)
        for bit in range(depth):
            cell |= ((rows >> bit & 1) << 2 * bit + 1) | ((columns >> bit & 1) << 2 * bit)
        order = np.argsort(cell)
        cell, impacts = cell[order], impacts[order]
        levels = [(np.zeros(len(cell), dtype=np.int64), impacts)]
        for _ in range(depth):
            parent = cell >> 2
            starts = np.flatnonzero(np.diff(parent, prepend=-1))
            impacts = np.maximum.reduceat(impacts, starts)
            levels.append((np.bitwise_or.reduceat(1 << (cell & 3), starts), impacts))
            cell = parent[starts]
        quadrants = np.concatenate([level[0] for level in reversed(levels)] + [[0]])
        ones = _ONES[quadrants]
        return cls(quadrants, 1 + np.cumsum(ones) - ones,
                   np.concatenate([level[1] for level in reversed(levels)] + [[0]]), depth)

    def halves(self, rows: np.ndarray, nodes: np.ndarray, level: np.ndarray) -> np.ndarray:
        """For every row (down) and document range (across), the nodes that
        hold the row in the range's first and second half."""
        quadrant = 2 * (rows[:, None] >> (self.depth - 1 - level) & 1)
        quadrant = np.concatenate([quadrant, quadrant + 1], axis=1)
        own, first = (np.concatenate([x, x], axis=1) for x in (self.quadrants[nodes], self.child[nodes]))
        at = first + _ONES[own & ((1 << quadrant) - 1)]
        return np.where(own >> quadrant & 1, at, len(self.impact) - 1)


class Best:
    """The ``k`` best documents found so far: highest score, then smallest id."""

    def __init__(self, k: int):
        self.k, self.score, self.id = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        score, ids = np.concatenate([self.score, score]), np.concatenate([self.id, ids])
        first = np.lexsort((ids, -score))[:self.k]
        self.score, self.id = score[first], ids[first]

    def may_enter(self, bound: np.ndarray, smallest_id: np.ndarray) -> np.ndarray:
        if len(self.score) < self.k:
            return bound > 0
        last, last_id = self.score[-1], self.id[-1]
        return (bound > last) | ((bound == last) & (smallest_id < last_id))


def search(treap: Treap, ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add a shard's best documents for the terms ``rows`` to ``best``.

    ``ids`` are the shard's document ids in ascending order.
    """
    start, level = np.zeros(1, np.int64), np.zeros(1, np.int64)
    nodes = np.zeros((len(rows), 1), np.int64)
    bound = np.array([treap.impact[0] * weights.sum()])
    while True:
        open_ = np.flatnonzero(best.may_enter(bound, ids[np.minimum(start, len(ids) - 1)]))
        start, level, nodes, bound = start[open_], level[open_], nodes[:, open_], bound[open_]
        if not len(bound):
            return
        first = np.zeros(len(bound), dtype=bool)
        first[np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else slice(None)] = True
        below = treap.halves(rows, nodes[:, first], level[first])
        deeper = np.tile(level[first] + 1, 2)
        width = 1 << (treap.depth - level[first] - 1)
        begin = np.concatenate([start[first], start[first] + width])
        score = weights @ treap.impact[below]
        single = (deeper == treap.depth) & (score > 0)
        best.add(score[single], ids[begin[single]])
        ranges = deeper < treap.depth
        start, level = np.concatenate([start[~first], begin[ranges]]), np.concatenate([level[~first], deeper[ranges]])
        nodes = np.concatenate([nodes[:, ~first], below[:, ranges]], axis=1)
        bound = np.concatenate([bound[~first], score[ranges]])


# --------------------------------------------------------------------------
# Documents and items
# --------------------------------------------------------------------------

def count_terms(docs: DataFrame, places: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n, terms, counts``: a document's number of terms, and those of
    ``places`` that it holds with their occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places.get
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(place, words))
                found.pop(None, None)
                terms += found.keys()
                counts += found.values()
                lengths.append(len(words))
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
                     for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists],
                                             names=["doc_id", "n", "terms", "counts"])

    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint"), text_col)
    return rows.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def rank_shards(counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, total_docs: int, total_terms: int,
                k: int) -> DataFrame:
    """``item, doc_id, score``: each task's ``k`` best documents for every item.

    ``items`` holds each item's terms, by their places in ``weights``.
    """
    # Frequent terms weigh least; the treap's rows follow their order.
    row = np.argsort(np.argsort(weights, kind="stable"), kind="stable")

    def add_shard(shard: pa.Table, best: list[Best]) -> None:
        shard = shard.sort_by("doc_id")
        terms, counts = (shard.column(c).combine_chunks() for c in ("terms", "counts"))
        held = np.diff(terms.offsets.to_numpy())
        # Python's integers, as the product may exceed 64 bits.
        damping = np.array([10 + 90 * n * total_docs // total_terms for n in shard.column("n").to_pylist()])
        tf = counts.flatten().to_numpy().astype(np.int64)
        if not len(tf):
            return
        impacts = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(damping, held))
        depth = max(1, int(max(len(weights), shard.num_rows) - 1).bit_length())
        treap = Treap.build(row[terms.flatten().to_numpy()], np.repeat(np.arange(shard.num_rows), held), impacts, depth)
        ids = shard.column("doc_id").to_numpy()
        for own, found in zip(items, best):
            if len(own):
                search(treap, ids, row[own], weights[own], found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items]
        waiting, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_DOCS):
                part = batch.slice(start, SHARD_DOCS)
                if rows + part.num_rows > SHARD_DOCS:
                    add_shard(pa.Table.from_batches(waiting), best)
                    waiting, rows = [], 0
                waiting.append(part)
                rows += part.num_rows
        if waiting:
            add_shard(pa.Table.from_batches(waiting), best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.id) for b in best]), pa.int64()),
             *(pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in ([b.id for b in best], [b.score for b in best]))],
            names=["item", "doc_id", "score"])

    return counted.filter("n > 0").mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest
    for every item, of all documents with a score above 0."""
    wanted = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = [_rank_block(spark, docs, wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k, id_col, text_col)
             for b in range(blocks)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked


def _rank_block(spark: SparkSession, docs: DataFrame, block: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    own: dict[object, set[bytes]] = {}
    for r in block.collect():
        own.setdefault(r["item_id"], set()).update(terms_of(r["text"]))
    places = {term: i for i, term in enumerate(sorted(set().union(*own.values())))}

    path = config.run_location(spark, "ranked_search")
    count_terms(docs, places, id_col, text_col).write.parquet(path)
    counted = spark.read.parquet(path)
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    frequency = np.zeros(len(places), dtype=np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * df + 1))) for df in frequency.tolist()],
                       dtype=np.int64)

    terms = [np.array([places[t] for t in sorted(words)], dtype=np.int64) for words in own.values()]
    best = rank_shards(counted, terms, weights, total["docs"], total["terms"] or 1, k)
    names = spark.createDataFrame(list(enumerate(own)), f"item bigint, item_id {block.schema['item_id'].dataType.simpleString()}")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
    return (best.withColumn("rank", place).filter(F.col("rank") <= k).join(names, "item")
                .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for every benchmark item."""
    return rank_documents(spark, tables.read_table(spark, folder, "documents"), tables.read_table(spark, folder, "benchmark"))


ship_by_value(__name__)
