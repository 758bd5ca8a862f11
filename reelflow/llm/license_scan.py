"""License notices found through a positional index of rare template words.

The index lists where the rarest words of each license template stand in it
(by document frequency over the whole corpus).  A file's words are looked up
there; each occurrence gives a place at which a template would have to start in
the file.  There the template is compared word by word, and it counts as found
if enough of its words agree and its key phrase stands there word for word.
Of each template so many words are listed that no place where enough of them
agree can miss all the listed ones, so every such place is compared.

Besides the templates, a set of base phrases is searched exactly: every place
where the phrase's words stand one after the other.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
in ASCII lower case.  Whole texts are read, one at a time.

Defined results: a NULL or empty text has no words, no labels and score 0;
every row gets its own result, repeated or not; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.shipping import ship_by_value
from reelflow.sources import tables

#: Phrases searched exactly, and the labels they give.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Template:
    label: str
    key_phrase: str
    text: str


#: Usual notices of public licenses, in the words that files carry.
TEMPLATES = (
    Template("mit", "mit license", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction"),
    Template("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Template("gpl-3", "gnu general public license version 3",
             "this work is licensed under the gnu general public license version 3"),
    Template("gpl", "gnu general public license",
             "redistribute it and or modify it under the terms of the gnu general public license as published by "
             "the free software foundation"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
    Template("mpl-2", "mozilla public license",
             "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

#: Share of a template's words that have to agree.
MIN_AGREEMENT = 0.6

#: Every ASCII byte that is no letter or digit becomes a space, A-Z lower case.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def phrase_starts(words: list[bytes], phrases: Mapping[bytes, str]) -> list[tuple[int, str]]:
    """``(word index, label)`` of every place where a phrase stands."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        wanted = b" " + phrase + b" "
        at, counted, index = line.find(wanted), 0, 0
        while at >= 0:
            index += line.count(b" ", counted, at)
            counted = at
            found.append((index, label))
            at = line.find(wanted, at + 1)
    return found


class TemplateIndex:
    """Positions of the rarest words of every template."""

    def __init__(self, templates: tuple[Template, ...], document_frequency: Mapping[bytes, int]):
        self.templates = [(t.label, b" " + t.key_phrase.encode() + b" ", t.text.encode().split()) for t in templates]
        words = sorted({w for _, _, text in self.templates for w in text})
        self.number = {w: i for i, w in enumerate(words)}
        # Words missing from the corpus count as rarest.
        frequency = np.array([document_frequency.get(w, 0) for w in words])
        self.coded = [np.array([self.number[w] for w in text]) for _, _, text in self.templates]
        self.postings: list[list[tuple[int, int]]] = [[] for _ in words]
        for template, coded in enumerate(self.coded):
            may_differ = sum(n / len(coded) >= MIN_AGREEMENT for n in range(len(coded)))
            for position in np.argsort(frequency[coded], kind="stable")[:may_differ + 1]:
                self.postings[coded[position]].append((template, int(position)))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Best share of agreeing words for every label whose template is found."""
        line = b" " + b" ".join(words) + b" "
        possible = {t for t, (_, phrase, _) in enumerate(self.templates) if phrase in line}
        if not possible:
            return {}
        file = np.fromiter((self.number.get(w, -1) for w in words), dtype=np.int32, count=len(words))
        places = np.flatnonzero(file >= 0)
        starts: dict[int, list[np.ndarray]] = {}
        for word in np.unique(file[places]):
            postings = [(t, p) for t, p in self.postings[word] if t in possible]
            at = places[file[places] == word] if postings else places[:0]
            for template, position in postings:
                starts.setdefault(template, []).append(at - position)
        found: dict[str, float] = {}
        for template, lists in starts.items():
            label, phrase, text = self.templates[template]
            coded = self.coded[template]
            start = np.unique(np.concatenate(lists))
            agree = np.zeros(len(start))
            for position, word in enumerate(coded):
                at = start + position
                inside = (at >= 0) & (at < len(file))
                agree[inside] += file[at[inside]] == word
            share = agree / len(coded)
            for i in np.argsort(-share, kind="stable"):
                if share[i] < MIN_AGREEMENT or share[i] <= found.get(label, 0):
                    break
                here = words[max(0, start[i]):start[i] + len(text)]
                if phrase in b" " + b" ".join(here) + b" ":
                    found[label] = float(share[i])
        return found


def template_word_frequency(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES,
                            text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each template word occurs, over all documents."""
    vocabulary = frozenset(w for t in templates for w in t.text.encode().split())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column(0):
                for word in vocabulary.intersection(words_of(text.as_py())):
                    seen[word] += 1
        yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in seen], "documents": list(seen.values())})

    counts = docs.select(text_col).mapInArrow(count, "word string, documents bigint")
    # One row per template word, however large the corpus.
    return {r["word"].encode(): r["documents"] for r in counts.groupBy("word").agg(
        F.sum("documents").alias("documents")).collect()}


_RESULT = """n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string,
             labels string, score double"""


def scan_licenses(docs: DataFrame, base_phrases: Mapping[str, str] = BASE_PHRASES,
                  templates: tuple[Template, ...] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """License labels of every document.

    ``n_base`` places carry a base phrase, from ``first_word`` to
    ``last_word``; ``labels`` adds the templates found to ``base_labels``.
    ``score`` is 1 for a base phrase, else the best template's share of
    agreeing words.
    """
    index = TemplateIndex(templates, template_word_frequency(docs, templates, text_col))
    phrases = {phrase.encode(): label for phrase, label in base_phrases.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                base = phrase_starts(words, phrases)
                own = index.matches(words) if words else {}
                named = {label for _, label in base}
                rows.append((len(words), len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                             ",".join(sorted(named)), ",".join(sorted(named | own.keys())),
                             1.0 if base else max(own.values(), default=0.0)))
            columns = list(zip(*rows)) if rows else [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=[id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, {_RESULT}")


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(tables.read_table(spark, folder, "documents"))


ship_by_value(__name__)
