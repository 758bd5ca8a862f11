"""Byte-level BPE in Spark's higher-order functions.

A word (one match of the split pattern) is an array of its bytes.  A fold
over the array joins, step by step, the neighbours whose union has the lowest
rank, until no union has one.  The ranks are one literal, a hash table over
pairs of tokens.  Decoding looks every id up in a literal array of pieces and
joins them.

Only distinct words are folded.  Words that occur repeatedly in a bounded
sample of the documents are folded once and their ids handed to all tasks;
every other word is folded once for each document that holds it.  Which words
are folded ahead saves work and does not change any id.

Where bytes are put together, pieces are held as text with one character per
byte (ISO 8859-1), the form in which Spark joins them quickly.

Defined results: a NULL text is encoded like an empty one, to no ids; repeated
rows get equal ids; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.shipping import ship_by_value
from reelflow.llm import vocabulary
from reelflow.sources import tables

#: Documents from which repeated words are taken, at most (about).
SAMPLE_DOCS = 10_000
#: A fold takes time in proportion to the square of a word's length; longer
#: words (in bytes) are merged by the tokenizer library.
LONGEST_FOLD = 200
#: A power of two above the parts that a folded word can have.
PLACES = 256
#: Documents that a task hands on at a time.
HANDED_ON = 256


# --------------------------------------------------------------------------
# The fold
# --------------------------------------------------------------------------

def last_union(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts from which merging makes a token.

    Inside a longer word the token comes about by the same unions in the same
    order, so no other two parts of it ever become neighbours.  None if merging
    the token's bytes doesn't lead to it.
    """
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        unions = [ranks.get(a + b, math.inf) for a, b in pairwise(parts)]
        least = min(unions)
        if least == math.inf:
            return None
        at = unions.index(least)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return tuple(parts) if len(parts) == 2 else None


@dataclass(frozen=True)
class RankMap:
    """Ranks of the unions of two tokens, as two literals of the plan.

    The unions with the same left token keep the distances of their right
    tokens' ids in ``entries``, and ``offsets`` tells for each left token where
    id 0 would stand.  Offsets are such that no two unions share a place.  An
    entry is the left token's id plus 1 and, in its lowest ``id_bits``, the rank.

    ``end``, the id of an end mark, is above those of all tokens.  Tokens may
    number up to 2 ** 18.
    """
    entries: Column
    offsets: Column
    end: int

    @property
    def id_bits(self) -> int:
        return (self.end + 1).bit_length()

    @property
    def rank_at(self) -> int:
        """Where the rank begins in the number of a part (see ``fold_word``)."""
        return self.id_bits + PLACES.bit_length() - 1

    @classmethod
    def literal(cls, ranks: dict[bytes, int]) -> RankMap:
        end = max(ranks.values(), default=0) + 1
        rights: dict[int, dict[int, int]] = {}
        for token, rank in ranks.items():
            if last := last_union(token, ranks):
                rights.setdefault(ranks[last[0]], {})[ranks[last[1]]] = rank
        # With room for twice the unions or more, a free place is soon found.
        room = 2 << len(ranks).bit_length()
        entries, offsets = np.zeros(room + end + 1, dtype=np.int64), np.zeros(end + 1, dtype=np.int64)
        rng, id_bits = np.random.default_rng(3), cls(None, None, end).id_bits
        for left, unions in sorted(rights.items(), key=lambda item: -len(item[1])):
            places = np.fromiter(unions, np.int64)
            while entries[places + offsets[left]].any():
                offsets[left] = rng.integers(room)
            entries[places + offsets[left]] = (left + 1 << id_bits) + np.fromiter(unions.values(), np.int64)
        literal = lambda values: F.from_json(F.lit(json.dumps(values.tolist(), separators=(",", ":"))), "array<bigint>")
        return cls(literal(entries), literal(offsets), end)

    def union(self, left: Column, right: Column) -> Column:
        """The rank of two neighbours' union, which is also its id.  Without
        union, a number of more than ``id_bits``."""
        # Only an entry of the same left token leaves nothing above the rank.
        return F.get(self.entries, F.get(self.offsets, left) + right).bitwiseXOR(F.shiftleft(left + 1, self.id_bits))


class FirstParts:
    """The numbers with which the fold of a word begins (see ``fold_word``), one
    for each of its bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        sizes = RankMap(None, None, max(ranks.values(), default=0) + 1)
        single = [bytes([b]) for b in range(256)]
        none = 1 << sizes.id_bits
        # At 257 * first + second byte, with 256 for no second byte.
        self.pairs = np.array([(ranks.get(first + second, none) if second else none) << sizes.rank_at | ranks[first]
                               for first in single for second in [*single, b""]])
        self.id_bits = sizes.id_bits

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """Those of all words in a row."""
        first = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = lengths.cumsum()
        second = np.append(first, 256)[1:]
        second[ends - 1] = 256
        places = np.arange(1, len(first) + 1) - np.repeat(ends - lengths, lengths)
        return self.pairs[first * 257 + second] + (places << self.id_bits)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda v, _: v, use)


def fold_word(word: Column, ranks: RankMap) -> Column:
    """Ids of one word, given as an array of its parts, which are single bytes
    at first (see ``FirstParts``).

    The fold carries one number for every part of the word.  It holds, from the
    highest bits down, the rank of the part's union with the next one, the
    place where the part began (from 1), and the part's id.  The least number
    thus marks the first of the unions with the lowest rank.  An end mark, with
    place 0, stands on either side of the word.
    """
    id_bits, rank_at = ranks.id_bits, ranks.rank_at
    bits = lambda part, low, high: part.bitwiseAND(F.lit((1 << high) - (1 << low)))
    part_id = lambda part: bits(part, 0, id_bits)

    def position(parts: Column, place: Column) -> Column:
        # Both end marks count as lying before it.
        return F.size(F.filter(parts, lambda part: bits(part, id_bits, rank_at) < place))

    def join_at(parts: Column, least: Column, at: Column, joined: Column) -> Column:
        before, after = F.get(parts, at - 2), part_id(F.get(parts, at + 1))
        changed = F.array(
            F.shiftleft(ranks.union(part_id(before), joined), rank_at) + bits(before, 0, rank_at),
            F.shiftleft(ranks.union(joined, after), rank_at) + bits(least, id_bits, rank_at) + joined)
        # Spark puts arrays together faster with flatten than with concat.
        return F.flatten(F.array(F.slice(parts, 1, at - 2), changed, F.slice(parts, at + 2, F.lit(PLACES))))

    def step(parts: Column, _: Column) -> Column:
        return _with(F.array_min(parts), lambda least: F.when(least >= 1 << id_bits + rank_at, parts).otherwise(
            _with(position(parts, bits(least, id_bits, rank_at)),
                  lambda at: join_at(parts, least, at, F.shiftright(least, rank_at)))))

    mark = F.array(F.lit((1 << id_bits + rank_at) + ranks.end).cast("bigint"))
    return F.aggregate(F.slice(word, 2, F.lit(PLACES)), F.flatten(F.array(mark, word, mark)), step,
                       lambda parts: F.transform(F.slice(parts, 2, F.size(parts) - 2), lambda p: part_id(p).cast("int")))


def fold_words(words: Column, rank_map: RankMap) -> Column:
    """Ids of every word of an array."""
    return _with(rank_map.entries, lambda entries: _with(rank_map.offsets, lambda offsets: F.transform(
        words, lambda w: fold_word(w, RankMap(entries, offsets, rank_map.end)))))


def join_pieces(ids: Column, pieces: list[bytes]) -> Column:
    """The bytes ``pieces[id]`` of all ids, one after the other."""
    literal = F.from_json(F.lit(json.dumps([p.decode("latin-1") for p in pieces])), "array<string>")
    joined = _with(literal, lambda table: F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
    return F.encode(joined, "ISO-8859-1")


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return join_pieces(ids, pieces)


def pack_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """An array of ids as little-endian 32-bit integers."""
    return join_pieces(ids, [i.to_bytes(4, "little") for i in range(max(ranks.values()) + 1)])


# --------------------------------------------------------------------------
# Documents
# --------------------------------------------------------------------------

def repeated_words(docs: DataFrame, text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``word``: the words that occur more than once in about ``sample_docs``
    documents."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    picked = docs.filter(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    words = picked.select(F.explode(F.regexp_extract_all(text_col, F.lit("(?U)" + vocabulary.SPLIT_PATTERN), F.lit(0)))
                           .alias("word"))
    often = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return often.select("word").filter(F.octet_length("word") <= LONGEST_FOLD)


def arrays(parts: list[bytes], values: np.ndarray, width: int = 1) -> pa.ListArray:
    """Every part's values as an array; ``values`` are those of all parts in a
    row, and ``width`` is the number of bytes for each."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]) // width, pa.int32()), pa.array(values))


def nested_arrays(rows: list[list[bytes]], values: Callable[[list[bytes]], np.ndarray], width: int = 1) -> pa.ListArray:
    """Every row's parts as arrays."""
    parts = [p for row in rows for p in row]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), arrays(parts, values(parts), width))


def write_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def known_ids(folded: bytes, content: bytes) -> dict[str, bytes]:
    """The ids of words folded ahead, and of the words that are tokens
    themselves and need no merging, as little-endian 32-bit integers."""
    known = {}
    for batch in pa.ipc.open_stream(folded):
        words, ids = batch.columns
        flat = ids.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes()
        ends = (ids.offsets.to_numpy() * 4).tolist()
        known.update((word, flat[i:j]) for word, (i, j) in zip(words.to_pylist(), pairwise(ends)))
    known.update((word, rank.to_bytes(4, "little")) for token, rank in vocabulary.parse_ranks(content).items()
                 if "\ufffd" not in (word := token.decode(errors="replace")))
    return known


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, HANDED_ON):
            yield batch.slice(start, HANDED_ON)


def encode_documents(spark: SparkSession, docs: DataFrame, rank_file: str, text_col: str = "text",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``ids`` (array of int) of every row.

    Special tokens are read as ordinary text.
    """
    content = vocabulary.read_bytes(rank_file)
    ranks = vocabulary.parse_ranks(content)
    rank_map = RankMap.literal(ranks)
    first_parts = FirstParts(ranks)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.encode() for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), arrays(words, first_parts(words))], names=["word", "parts"])

    ahead = repeated_words(docs, text_col).mapInArrow(begin, "word string, parts array<bigint>")
    folded = ahead.select("word", F.get(fold_words(F.array("parts"), rank_map), F.lit(0)).alias("ids")).toArrow()
    # As Arrow bytes, the words take little room on the driver.  A Python worker
    # keeps the list from task to task, and puts there what it made of them.
    known_words = spark.sparkContext.broadcast([write_table(folded)])
    del ranks, folded

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A text's other words (``words``, each once), where they stand
        (``places`` in ``words``) and the ids of the known words before, between
        and after them (``runs``)."""
        import regex
        find, held, encoder = regex.compile(vocabulary.SPLIT_PATTERN).findall, known_words.value, None
        if not isinstance(held[0], dict):
            held[0] = known_ids(held[0], content)
        known = held[0]
        for batch in _slices(batches):
            runs, places, words = [], [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                found = find(text or "")
                ids = [*map(known.get, found)]
                own_runs, own_places, own_words, done = [], [], {}, 0
                for at in [i for i, known_id in enumerate(ids) if known_id is None]:
                    word = found[at]
                    if len(word) * 4 <= LONGEST_FOLD or len(word.encode()) <= LONGEST_FOLD:
                        own_runs.append(b"".join(ids[done:at]))
                        own_places.append(own_words.setdefault(word, len(own_words)))
                        done = at + 1
                    else:
                        encoder = encoder or vocabulary.TextEncoder(content)
                        ids[at] = np.array(encoder.encode_piece(word), dtype="<i4").tobytes()
                runs.append([*own_runs, b"".join(ids[done:])])
                places.append(own_places)
                words.append([w.encode() for w in own_words])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], nested_arrays(runs, lambda parts: np.frombuffer(b"".join(parts), "<i4"), 4),
                 pa.array(places, pa.list_(pa.int32())), nested_arrays(words, first_parts)],
                names=[*keep, "runs", "places", "words"])

    def complete(folded: Column) -> Column:
        """All ids of a text in their order."""
        before = F.slice("runs", 1, F.size("places"))
        parts = F.flatten(F.zip_with(before, "places", lambda run, place: F.array(run, F.get(folded, place))))
        return F.flatten(F.flatten(F.array(parts, F.slice("runs", -1, 1))))

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    texts = docs.select(*keep, F.col(text_col).alias("__text")).mapInArrow(
        split, f"{kept}runs array<array<int>>, places array<int>, words array<array<bigint>>")
    return texts.select(*keep, _with(fold_words(F.col("words"), rank_map), complete).alias("ids"))


def round_trip_job(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    path = rank_file or vocabulary.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(spark, tables.read_table(spark, folder, "documents"), path)
    ranks = vocabulary.parse_ranks(vocabulary.read_bytes(path))

    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(pack_ids(F.col("ids"), ranks), 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


ship_by_value(__name__)
ship_by_value(vocabulary.__name__)
