"""Token ids in a binary store with Elias-Fano document boundaries.

Documents are encoded in ascending id order and their ids concatenated into
blocks.  A block is one row of a Parquet folder:

* ``shard``, ``block``: its place; shards follow each other in document order
* ``before``: how many ids of its shard come before it
* ``doc_ids``: the documents, in order
* ``ids``: all token ids, little-endian, ``width`` bytes each
* ``low_bits``, ``low``, ``high``, ``marks``: where each document ends, as an
  Elias-Fano sequence over the id array

Elias-Fano keeps the low bits of every boundary as they are and the high bits
as gaps in unary, about ``2 + log2(ids / documents)`` bits a document.  The
marks give the position of every 64th boundary in the unary part, so one
boundary is found by reading a few bytes, without a table of offsets.

Defined results: a NULL or empty text holds only the end id; documents with
equal ids are ordered by text, those without id come first; an empty table
gives an empty store.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.shipping import ship_by_value
from reelflow.llm import vocabulary
from reelflow.sources import tables

#: Token ids after which a block is closed.
BLOCK_IDS = 2_000_000
#: Boundaries between two marks.
MARK_EVERY = 64
#: Encoded words kept per task before the memory is cleared.
MAX_KNOWN_WORDS = 400_000

BLOCK_SCHEMA = """shard int, block int, before bigint, n_docs bigint, n_ids bigint, doc_ids array<bigint>, width int,
                  ids binary, low_bits int, low binary, high binary, marks binary"""


# --------------------------------------------------------------------------
# Elias-Fano sequences
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class EliasFano:
    """A rising sequence of integers in near-minimal space."""
    low_bits: int
    low: bytes
    high: bytes
    marks: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        if not len(values):
            return cls(0, b"", b"", b"")
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        places = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::MARK_EVERY].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Value number ``i``."""
        place = int(np.frombuffer(self.marks, "<u4", 1, i // MARK_EVERY * 4)[0])
        missing = i % MARK_EVERY
        start = place
        while missing:  # the next boundaries lie a few bytes further on
            first = (start + 1) // 8
            window = np.unpackbits(np.frombuffer(self.high, np.uint8)[first:first + 64], bitorder="little")
            found = np.flatnonzero(window[start + 1 - first * 8:]) + start + 1
            start = int(found[min(missing, len(found)) - 1]) if len(found) else (first + 64) * 8 - 1
            missing -= min(missing, len(found))
        return (start - i << self.low_bits) + self._low(i)

    def _low(self, i: int) -> int:
        if not self.low_bits:
            return 0
        at = i * self.low_bits
        part = int.from_bytes(self.low[at // 8:(at + self.low_bits + 7) // 8], "little")
        return part >> at % 8 & (1 << self.low_bits) - 1

    def decode(self, count: int) -> np.ndarray:
        """All ``count`` values."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:count]
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=count * self.low_bits, bitorder="little")
        low = low.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (places - np.arange(count) << self.low_bits) + low


# --------------------------------------------------------------------------
# Encoding
# --------------------------------------------------------------------------

def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: visible
    Latin-1 characters for themselves, those from U+0100 on for the rest."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts word by word; holds the ids of words it has seen.

    For byte-level tokenizers that drop white space, never look across it, put
    letters and marks into pieces of their own, mark the end of a piece, and
    number their tokens in the order of the merges.

    Most new words are lower-case Latin letters, with marks after them or not.
    Those of many texts are merged in one call, a space standing for the end
    mark.  All other words take the tokenizer's full way.
    """
    #: The apostrophe is missing, as it may start a piece with letters.
    _SIMPLE = re.compile(rb"((?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++)([!-&(-/:-@\[-`{-~]+)?")
    #: Where the tokenizer looks at a text before it lowers the case: special
    #: tokens, and combining marks (U+0300 to U+036F), which it may join to a
    #: letter of one case only.
    _CASE_MATTERS = re.compile(rb"<\||\xcc|\xcd[\x80-\xaf]")

    def __init__(self, tokenizer_json: bytes, id_type: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer, self.id_type, self.known = Tokenizer.from_str(tokenizer_json.decode()), id_type, {}
        end_mark, characters = self.tokenizer.model.end_of_word_suffix, byte_characters()
        self.ends_piece, ranks = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool), {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if set(stem := token.removesuffix(end_mark)) <= characters.keys():
                self.ends_piece[rank] = stem != token
                ranks[bytes(map(characters.get, stem)) + b" " * (stem != token)] = rank
        self.merge = tiktoken.Encoding("pieces", pat_str="[^ ]+ ", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary

    def learn(self, words: set[bytes]) -> None:
        """Encode new words."""
        simple, pieces, last = [], [], []
        for word in words:
            if match := self._SIMPLE.fullmatch(word):
                simple.append(word)
                pieces += filter(None, match.groups())
                last.append(len(pieces) - 1)
            else:
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
                self.known[word] = np.array(ids, dtype=self.id_type).tobytes()
        if simple:
            ids = np.array(self.merge(b" ".join([*pieces, b""]).decode()), dtype=self.id_type)
            ends = (np.flatnonzero(self.ends_piece[ids])[last] + 1) * ids.itemsize
            packed = ids.tobytes()
            self.known.update((w, packed[i:j]) for w, (i, j) in zip(simple, pairwise([0, *ends.tolist()])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        whole = [t.encode("utf-8", "replace") for t in texts]
        # Lower case finds more words among those known.
        words = [(t if self._CASE_MATTERS.search(t) else t.lower()).split() for t in whole]
        self.learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, width: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` into the new folder ``path``.

    ``width`` is 2 for vocabularies of up to 65,536 ids, else 4.
    """
    content = vocabulary.read_bytes(tokenizer_file)
    id_type = {2: "<u2", 4: "<u4"}[width]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, shard, number = WordEncoder(content, id_type), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=id_type).tobytes()
        doc_ids, parts, held, before = [], [], 0, 0

        def block() -> pa.RecordBatch:
            bounds = EliasFano.encode(np.cumsum([len(p) for p in parts]) // width)
            row = (shard, number, before, len(parts), held // width, doc_ids, width, b"".join(parts),
                   bounds.low_bits, bounds.low, bounds.high, bounds.marks)
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(),
                     pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

        names = [field.split()[0] for field in BLOCK_SCHEMA.split(",")]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                for doc_id, ids in zip(rows.column(0).to_pylist(),
                                       encoder.encode([t or "" for t in rows.column(1).to_pylist()])):
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    held += len(parts[-1])
                    if held >= BLOCK_IDS * width:
                        yield block()
                        before += held // width
                        doc_ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield block()

    in_order = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
                    .repartitionByRange("id").sortWithinPartitions("id", "text"))
    in_order.mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


# --------------------------------------------------------------------------
# Reading
# --------------------------------------------------------------------------

def shard_starts(store: DataFrame) -> DataFrame:
    """``shard, first``: how many ids come before each shard.  A shard is what
    one task wrote, so there are no more rows than tasks."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (store.groupBy("shard").agg(F.sum("n_ids").alias("n"))
                 .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))


def read_documents(store: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, from
    its ids: ``start`` ids come before it, the checksum is over its ids as
    32-bit integers."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32
        for batch in batches:
            for row in batch.to_pylist():
                bounds = EliasFano(row["low_bits"], row["low"], row["high"], row["marks"])
                ends = bounds.decode(row["n_docs"])
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['width']}")
                sums = [crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["before"]), pa.array(ends - starts),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (store.join(F.broadcast(shard_starts(store)), "shard")
                 .mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def read_ids(store: DataFrame, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of the given documents, found by selecting their two
    boundaries."""
    wanted = frozenset(doc_ids)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = EliasFano(row["low_bits"], row["low"], row["high"], row["marks"])
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['width']}")
                at = [i for i, d in enumerate(row["doc_ids"]) if d in wanted]
                found = [ids[bounds.select(i - 1) if i else 0:bounds.select(i)].astype(np.int32) for i in at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][i] for i in at], pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                    names=["doc_id", "ids"])

    listed = F.arrays_overlap("doc_ids", F.array(*[F.lit(d).cast("bigint") for d in wanted]))
    return store.filter(listed).mapInArrow(pick, "doc_id bigint, ids array<int>")


def token_store_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents to a token store and read them back."""
    path = f"{config.run_location(spark, 'token_store')}/ids"
    write_token_store(tables.read_table(spark, folder, "documents"), path,
                      tokenizer_file or vocabulary.vocabulary_path("word_bpe_49k.json"))
    return read_documents(spark.read.schema(BLOCK_SCHEMA).parquet(path))


ship_by_value(__name__)
