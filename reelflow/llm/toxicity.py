"""Toxicity scores from logistic regression over hashed word n-grams.

A document's features are its words, word pairs and skip-grams (two words with
one between them), each hashed to one of ``2**bits`` coordinates and counted
once per document.  The weights are learnt by FTRL-proximal: every coordinate
has its own learning rate and an L1 penalty keeps most weights at zero, so
what is sent to the tasks is a short list of coordinates and weights.

Training reads a bounded sample of the labelled documents (``MAX_TRAINING``);
scoring reads every document whole.

Defined results: NULL and empty texts are scored by the bias alone; repeated
rows get equal scores; labels that are NULL or belong to no document are not
used; without any usable label every score is the neutral 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.shipping import ship_by_value
from reelflow.sources import tables

#: Labelled documents used for training, at most (about; picked by hash).
MAX_TRAINING = 12_000
#: Known words kept per task before the memory is cleared.
MAX_KNOWN_WORDS = 300_000
#: Words whose features are computed at a time.
SLICE = 1 << 18

#: Every ASCII byte that is no letter or digit becomes a space, A-Z lower case.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordNumbers(dict):
    """Words to 64-bit numbers, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        import xxhash
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number


def feature_slices(text: str | None, numbers: WordNumbers, bits: int) -> Iterator[np.ndarray]:
    """Hashed coordinates of a text's words, pairs and skip-grams, repeats
    included, a slice of words at a time."""
    words = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
    shift = np.uint64(64 - bits)
    for start in range(0, len(words), SLICE):
        part = words[start:start + SLICE + 2]
        w = np.fromiter(map(numbers.__getitem__, part), dtype=np.uint64, count=len(part))
        own = w[:SLICE]
        pairs = w[:-1] * np.uint64(3) + w[1:] * np.uint64(7)
        skips = w[:-2] * np.uint64(11) + w[2:] * np.uint64(13)
        yield (np.concatenate([own, pairs[:SLICE], skips[:SLICE]]) * _MIX >> shift).astype(np.int64)


def features(text: str | None, numbers: WordNumbers, bits: int) -> np.ndarray:
    slices = [np.unique(s) for s in feature_slices(text, numbers, bits)]
    return np.unique(np.concatenate(slices)) if slices else np.empty(0, np.int64)


@dataclass
class Ftrl:
    """FTRL-proximal for logistic loss with one learning rate per coordinate.

    The last coordinate is the bias, which has no penalty.
    """
    bits: int = 20
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 1.0
    z: np.ndarray = field(init=False)
    n: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros((1 << self.bits) + 1), np.zeros((1 << self.bits) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, free = self.z[at], at == 1 << self.bits
        l1 = np.where(free, 0.0, self.l1)
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + np.where(free, 0.0, self.l2)
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def learn(self, active: np.ndarray, label: int) -> None:
        at = np.append(active, 1 << self.bits)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        sigma = (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.alpha
        self.z[at] += gradient - sigma * w
        self.n[at] = n + gradient * gradient


@dataclass(frozen=True)
class ToxicityModel:
    """The coordinates with a weight, sorted, and the bias."""
    bits: int
    at: np.ndarray
    weight: np.ndarray
    bias: float


def train(labelled: DataFrame, epochs: int = 2, bits: int = 20, text_col: str = "text",
          label_col: str = "label") -> ToxicityModel:
    """Fit a model to a bounded set of texts with labels 0 and 1.

    One task learns from the documents in hash order, several times; only
    their coordinates are kept in between, and only the weights come back.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, rows = WordNumbers(), []
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                rows.append((features(text.as_py(), numbers, bits).astype(np.int32), label.as_py()))
        model = Ftrl(bits)
        for _ in range(epochs):
            for active, label in rows:
                model.learn(active, label)
        everything = np.arange((1 << bits) + 1)
        weights = model.weights(everything)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"at": kept, "weight": weights[kept]})

    one = (labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
                   .repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label"))
    learnt = one.mapInArrow(fit, "at bigint, weight double").toPandas().sort_values("at")
    at, weight = learnt["at"].to_numpy(), learnt["weight"].to_numpy()
    coordinate = at < 1 << bits
    return ToxicityModel(bits, at[coordinate], weight[coordinate], float(weight[~coordinate].sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic."""
    at, weight, bias, bits = model.at, model.weight, model.bias, model.bits

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros(1 << bits)
        weights[at] = weight
        known, numbers = weights != 0, WordNumbers()
        for texts in batches:
            out = np.empty(len(texts))
            for i, text in enumerate(texts):
                hits = [s[known[s]] for s in feature_slices(text, numbers, bits)]
                total = weights[np.unique(np.concatenate(hits))].sum() if hits else 0.0
                out[i] = 1 / (1 + np.exp(-np.clip(total + bias, -35, 35)))
            yield pd.Series(out)

    return docs.withColumn(score_col, score(F.col(text_col)))


# --------------------------------------------------------------------------
# Documents with a table of labels
# --------------------------------------------------------------------------

def held_out(doc_id: Column) -> Column:
    """Is the document kept out of training?  A fifth of them, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING) -> ToxicityModel:
    """Train on at most about ``max_rows`` labelled documents outside the
    held-out fifth, picked by a hash of their id."""
    usable = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
                    .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    share = min(1.0, max_rows / max(1, usable.count()))
    picked = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The picked labels are bounded by max_rows, so they can be broadcast.
    return train(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model trained on ``labels`` scores below 0.5."""
    return score_toxicity(docs, fit_on_labels(docs, labels), score_col="__toxic").filter("__toxic < 0.5").drop("__toxic")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the label table."""
    docs = tables.read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, tables.read_table(spark, folder, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


ship_by_value(__name__)
