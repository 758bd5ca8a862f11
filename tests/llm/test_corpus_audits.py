"""Repeated lines, ranked search and vocabulary divergence against brute force,
on small rows made up for the tests."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelflow.llm import line_runs, ranked_search, source_divergence

MENU = "Home | About | Contact | Terms of use | Imprint"
NOTICE = "ÜBER UNS: Diese Seite wird täglich neu erstellt"


def small(text):
    """Only ASCII letters are made small."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: repeated lines, rare and common words, odd characters."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Straße", "漢字", "don't", "x" * 300]
    share = 1 / np.arange(1, len(words) + 1)
    made = []
    for i in range(120):
        lines = [" ".join(rng.choice(words, rng.integers(1, 12), p=share / share.sum())) for _ in range(rng.integers(1, 6))]
        if i % 3 == 0:
            lines.insert(0, ["  " + MENU, MENU.upper() + "\r", MENU + "\t\x0b"][i % 9 // 3])
        if i % 20 == 0:
            lines += [NOTICE, NOTICE]
        made.append("\n".join(lines))
    return made + [None, "", "\n\n", " \t ", MENU, made[5], made[5], "?!", "word " * 60_000 + "\n" + "y" * 200_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, with columns named like intermediate results."""
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", "", None, "e"][i % 5], 1, 2) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, count int, version int"
    return spark.createDataFrame(rows, schema).repartition(5)


# ---- repeated lines ---------------------------------------------------------

def without_repeats(texts, min_length, min_docs):
    key = lambda line: small(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        repeated = [len(key(n)) >= min_length and len(holders[key(n)]) >= min_docs and max(holders[key(n)]) != i
                    for n in lines]
        yield i, "\n".join(n for n, r in zip(lines, repeated) if not r), len(lines), sum(repeated)


@pytest.mark.parametrize("min_length, min_docs", [(40, 5), (3, 2)])
def test_repeated_lines(spark, docs, texts, min_length, min_docs):
    got = line_runs.without_repeated_lines(spark, docs, min_length, min_docs)
    want = list(without_repeats(texts, min_length, min_docs))
    assert sorted(map(tuple, got.collect())) == want
    assert sum(w[3] for w in want) > 30


def test_lines_of_shared_and_missing_ids(spark):
    """Texts under one id are one document but keep their own lines."""
    rows = [(1, f"{MENU}\nfirst"), (1, f"second\n{MENU}"), (None, MENU), (2, MENU), (3, f"{MENU}\nlast"), (1, f"{MENU}\nfirst")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_runs.without_repeated_lines(spark, docs, 40, 3).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [
        (0, MENU), (1, "first"), (1, "first"), (1, "second"), (2, ""), (3, f"{MENU}\nlast")]
    assert line_runs.without_repeated_lines(spark, docs.limit(0)).collect() == []


def test_runs_are_compacted_and_opened_again(spark, tmp_path):
    runs = line_runs.LineRuns(spark, str(tmp_path / "runs"), fanout=2)
    for batch in range(7):
        rows = [(key, -key, 100 - batch) for key in range(batch, batch + 3)]
        runs.add(spark.createDataFrame(rows, "high long, low long, doc_id long"))
    again = line_runs.LineRuns(spark, str(tmp_path / "runs"), fanout=2)
    assert again.spans() == [(0, 3), (4, 5), (6, 6)]
    first = {key: 100 - max(0, key - 2) for key in range(9)}
    assert {r.high: r.doc_id for r in again.entries().collect()} == first
    assert again.entries().count() == len(first)


# ---- ranked search ----------------------------------------------------------

def ranking(texts, items, k):
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small(text or ""))
    counts = {i: Counter(find(t)) for i, t in enumerate(texts) if find(t)}
    total = sum(c.total() for c in counts.values())
    held = Counter(term for c in counts.values() for term in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1)))
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * len(counts) // total
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(find(text)) if t in c)
            scores += [(-score, i)] if score else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("shard, block_bytes", [(8192, 16_000_000), (16, 20)])
def test_ranked_search(spark, docs, texts, monkeypatch, shard, block_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(ranked_search, "OPENED", shard // 4)
    items = [(1, "W1 w7 w7 w30"), (2, None), (3, "absent words"), (4, "STRASSE Straße w2"), (5, "w59"), (6, texts[5])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.rank_documents(spark, docs, table, 4, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect())) == list(ranking(texts, items, 4))


def test_ranked_search_of_nothing(spark, docs):
    items = spark.createDataFrame([(1, "w1"), (1, "w2")], "item_id long, text string")
    assert ranked_search.rank_documents(spark, docs.limit(0), items).collect() == []
    assert ranked_search.rank_documents(spark, docs, items.limit(0)).collect() == []
    assert sorted(r["rank"] for r in ranked_search.rank_documents(spark, docs, items, 3).collect()) == [1, 2, 3]


# ---- source divergence ------------------------------------------------------

def divergence(rows, min_docs, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small(text or ""))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    for (lang, source), own in counts.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        others = {s: c for (other, s), c in counts.items() if other == lang}
        rates = lambda c: [1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept]
        p = rates(own)
        pairs = [(sum(abs(a - b) for a, b in zip(p, rates(c))), s) for s, c in others.items() if s != source]
        q = rates(sum(others.values(), Counter()))
        terms = [(a - b, t) for a, b, t in zip(p, q, kept) if own[t] and a > b]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
            yield from ((lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1))


@pytest.mark.parametrize("min_docs, compared", [(4, 1 << 21), (1, 50), (1000, 1 << 21)])
def test_source_divergence(spark, docs, monkeypatch, min_docs, compared):
    monkeypatch.setattr(source_divergence, "COMPARED", compared)
    monkeypatch.setattr(source_divergence, "COUNTED_TERMS", compared)
    monkeypatch.setattr(source_divergence, "CHUNK_TERMS", compared)
    rows = [(r.text, r.lang, r.source) for r in docs.collect()] + [("...", "en", "silent"), ("1 2", "xx", "a")]
    table = spark.createDataFrame(rows, "text string, lang string, source string")
    got = source_divergence.source_divergence(spark, table, min_docs, 6)
    assert sorted(map(tuple, got.collect())) == sorted(divergence(rows, min_docs, 6))
    assert source_divergence.source_divergence(spark, table.limit(0)).collect() == []
