"""Text operators against brute force, the tokenizer libraries and exact round
trips, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelflow.llm import (byte_bpe, length_histogram, license_scan, near_copies, source_mix, token_store, toxicity,
                          url_filter, vocabulary)

#: Made-up documents with odd cases: NULL, empty, blank, long, repeated,
#: non-Latin, white space of all kinds, special-token text.
TEXTS = [None, "", " \n\t ", "one", "one two", "Hello, world! It's 1234 o'clock.  Two  spaces\n\n and more \r\n",
         "naïve café İstanbul ΑΣ ß ﬁ 漢字かな 🙂👍🏽", "<|endoftext|> and <|startoftext|>", "x" * 3000,
         "a \n b\x1cc\x85d e", "same text here again", "same text here again", "!?;: ... (x) don't DON'T",
         " ".join(f"w{i * i}" for i in range(4000)), "long" + " " * 1_200_000 + "\n" * 3 + " space"]


@pytest.fixture
def docs(spark):
    """The texts as documents, with extra columns named like the results."""
    rows = [(i, t, ["a", "b", None][i % 3], 7, "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, labels string")


def empty(docs):
    return docs.filter("doc_id < 0")


# ---- token counts -----------------------------------------------------------

def test_totals_at_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 5, 1100, 4000]
    histogram = length_histogram.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    totals = length_histogram.context_totals(histogram)
    for r in totals.collect():
        limit = r.context_limit
        assert r.documents_longer == sum(n > limit for n in lengths)
        assert r.tokens_kept == sum(min(n, limit) for n in lengths)
        assert r.tokens_total == sum(lengths)
    kept = {r.context_limit: (r.documents_longer, r.tokens_kept)
            for r in length_histogram.kept_at(totals, [4, 2000]).collect()}
    assert kept == {n: (sum(x > n for x in lengths), sum(min(x, n) for x in lengths)) for n in (4, 2000)}
    half = length_histogram.length_quantiles(totals, [0.5, 1.0]).collect()
    assert {r.share: r.n_tokens for r in half} == {0.5: 5, 1.0: 4000}


def test_lengths_of_null_and_empty_texts(docs):
    path = vocabulary.vocabulary_path("byte_bpe_50k.tiktoken")
    lengths = [r.n_tokens for r in length_histogram.encoded_lengths(docs, path).collect()]
    assert lengths.count(0) == 2 and len(lengths) == len(TEXTS)
    totals = length_histogram.context_totals(length_histogram.length_histogram(
        length_histogram.encoded_lengths(empty(docs), path)))
    assert totals.collect() == []


# ---- byte-level BPE ---------------------------------------------------------

def test_byte_bpe_equals_the_library_and_decodes(spark, docs):
    import tiktoken
    path = vocabulary.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    ranks = vocabulary.parse_ranks(vocabulary.read_bytes(path))
    library = tiktoken.Encoding("test", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(spark, docs, path)
    rows = encoded.select("doc_id", "ids", byte_bpe.decode_ids(F.col("ids"), ranks).alias("bytes")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        # The library can't encode the text with over a million spaces.
        assert len(text) > 1_000_000 or r.ids == library.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()
    assert byte_bpe.encode_documents(spark, empty(docs), path).collect() == []


def test_rank_table_holds_only_unions_that_merging_makes():
    """A token has one such union, however many ways there are to cut it."""
    ranks = {token: i for i, token in enumerate([b"a", b"b", b"c", b"bc", b"ab", b"abc", b"cab", b"aaab"])}
    assert [byte_bpe.last_union(t, ranks) for t in (b"a", b"ab", b"abc", b"cab")] == [
        None, (b"a", b"b"), (b"a", b"bc"), (b"c", b"ab")]
    assert byte_bpe.last_union(b"aaab", ranks) is None


def test_rank_table_finds_each_union_at_one_place(spark):
    """One flat table, which tells pairs without union by a number above all ranks."""
    ranks = {token: i for i, token in enumerate([b"a", b"b", b"c", b"bc", b"ab", b"abc", b"cab"])}
    table = byte_bpe.RankMap.literal(ranks)
    pairs = spark.range(table.end + 1).alias("l").crossJoin(spark.range(table.end + 1).alias("r"))
    rows = pairs.select("l.id", "r.id", table.union(F.col("l.id"), F.col("r.id"))).collect()
    assert {(left, right): rank for left, right, rank in rows if rank < 1 << table.id_bits} == {
        (0, 1): 4, (1, 2): 3, (0, 3): 5, (2, 4): 6}


def test_byte_bpe_of_words_seen_once(spark):
    """Made-up words that no sample knows, with runs of equal letters and all
    kinds of bytes."""
    import tiktoken
    path = vocabulary.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=vocabulary.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=vocabulary.parse_ranks(vocabulary.read_bytes(path)))
    draw = random.Random(5)
    parts = ["the", "er", "a", "aa", "s", "ss", "tion", "ll", "é", "ÿ", "ß", "ñ", "漢", "я", "0", "00", "=", "==", "-", "\x00", "🙂"]
    texts = [" ".join("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in byte_bpe.encode_documents(spark, docs, path).collect()}
    assert found == {i: library.encode_ordinary(text) for i, text in enumerate(texts)}


def test_long_white_space_is_encoded_like_the_library_does():
    import tiktoken
    content = vocabulary.read_bytes(vocabulary.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=vocabulary.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=vocabulary.parse_ranks(content))
    encoder = vocabulary.TextEncoder(content)
    for text in ("a" + " " * 150_000 + "b c", "\n \t" * 50_000, "x" * 200_000 + " y"):
        assert encoder.encode(text) == library.encode_ordinary(text)
    assert len(encoder.encode(" " * 1_500_000)) > 0


# ---- token store ------------------------------------------------------------

def test_token_store_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    path = vocabulary.vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    token_store.write_token_store(docs, str(tmp_path / "store"), path)
    store = spark.read.parquet(str(tmp_path / "store"))
    found = {r.doc_id: r for r in token_store.read_documents(store).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        r = found[i]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    picked = {r.doc_id: r.ids for r in token_store.read_ids(store, [0, 5, 13]).collect()}
    assert picked == {i: library.encode(TEXTS[i] or "", add_special_tokens=False).ids + [1] for i in (0, 5, 13)}


def test_token_store_of_equal_and_missing_ids_and_of_nothing(spark, tmp_path):
    from tokenizers import Tokenizer
    path = vocabulary.vocabulary_path("word_bpe_49k.json")
    length = lambda text: len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids) + 1
    in_order = [(None, "no id"), (2, None), (2, "equal ids"), (2, "in order of text"), (9, "last")]
    rows = spark.createDataFrame(in_order[::-1], "doc_id long, text string")
    for name, docs, wanted in (("some", rows, in_order), ("none", rows.limit(0), [])):
        token_store.write_token_store(docs, str(tmp_path / name), path)
        store = spark.read.schema(token_store.BLOCK_SCHEMA).parquet(str(tmp_path / name))
        found = sorted((r.start, r.doc_id, r.n_tokens) for r in token_store.read_documents(store).collect())
        starts = [sum(length(text) for _, text in wanted[:i]) for i in range(len(wanted))]
        assert found == [(s, i, length(text)) for s, (i, text) in zip(starts, wanted)]


def test_blocks_of_one_shard_follow_each_other(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 50)
    token_store.write_token_store(docs.coalesce(1), str(tmp_path / "store"),
                                  vocabulary.vocabulary_path("word_bpe_49k.json"))
    store = spark.read.parquet(str(tmp_path / "store"))
    assert store.count() > store.select("shard").distinct().count()
    rows = sorted((r.doc_id, r.start, r.n_tokens) for r in token_store.read_documents(store).collect())
    assert [start for _, start, _ in rows] == [sum(n for _, _, n in rows[:i]) for i in range(len(rows))]


def test_new_words_are_merged_as_the_library_does():
    """Made-up words of letters that often merge, with marks after some."""
    from tokenizers import Tokenizer
    path, draw = vocabulary.vocabulary_path("word_bpe_49k.json"), random.Random(2)
    word = lambda letters, most: "".join(draw.choices(letters, k=draw.randint(1, most)))
    words = [word(letters, 20) + draw.choice(["", word("!.,-=*_#/()", 6)])
             for letters in ("ano", "etaoinshrdlu", "aeéèüßöstr") for _ in range(5000)]
    encoder = token_store.WordEncoder(vocabulary.read_bytes(path), "<u2")
    library = Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(words)] == [e.ids for e in library]


def test_words_whose_case_matters_before_it_is_lowered():
    """Made-up texts with special tokens and combining marks."""
    from tokenizers import Tokenizer
    path = vocabulary.vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["Some <|ENDOFTEXT|> Text", "a<|EndOfText|>b <|endoftext|>", "Plain TEXT, Été",
             "J\u030c J\u0323\u030c T\u0308 E\u0301a Word"]
    encoder = token_store.WordEncoder(vocabulary.read_bytes(path), "<u2")
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("gaps", [[1], [0, 0, 0], [5] * 1000, [1] * 200 + [10**7] + [1] * 200, [3, 0, 900, 0, 0, 2**33]])
def test_elias_fano_selects_every_boundary(gaps):
    values = np.cumsum(gaps)
    sequence = token_store.EliasFano.encode(values)
    assert sequence.decode(len(values)).tolist() == values.tolist()
    assert [sequence.select(i) for i in range(len(values))] == values.tolist()


# ---- near copies ------------------------------------------------------------

def plain_simhash(text):
    import xxhash
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(ids, prints, max_bits=2):
    group = dict(enumerate(range(len(ids))))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                old, new = group[i], group[j]
                group = {k: new if g == old else g for k, g in group.items()}
    return {ids[i]: min(ids[j] for j in group if group[j] == group[i]) for i in group}


def test_near_copy_groups_match_brute_force(spark, docs):
    prints = [plain_simhash(t) for t in TEXTS]
    expected = groups_by_brute_force(list(range(len(TEXTS))), prints)
    rows = near_copies.near_copy_groups(spark, docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(prints))
    kept = near_copies.without_near_copies(spark, docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert near_copies.near_copy_groups(spark, empty(docs)).collect() == []


def test_every_link_is_found_across_shards(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 150)
    points = {int(c) for c in centres}
    for c in centres[:60]:  # chains and dense groups of slightly changed fingerprints
        p = int(c)
        for _ in range(12):
            p ^= 1 << int(rng.integers(62))
            points.add(p)
    points = sorted(points)
    expected = groups_by_brute_force(points, points)
    links = near_copies.fingerprint_links(spark.createDataFrame([(p,) for p in points], "fingerprint long"),
                                          shard_size=50).collect()
    group = {p: p for p in points}
    for r in links:
        assert (r.src ^ r.dst) >= 0
        a, b = group[r.src], group[r.dst]
        group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    assert group == expected


def planted_links(count, seed):
    """``count`` fingerprints over all 64 bits, and for each another that
    differs in one or two of them."""
    rng = np.random.default_rng(seed)
    first = rng.integers(-2**63, 2**63, count)
    flips = (np.uint64(1) << rng.integers(64, size=(2, count)).astype(np.uint64)).view(np.int64)
    return first, first ^ (flips[0] | flips[1])


def joined_by_links(spark, first, second, **options):
    """Whether each pair ends up in one group."""
    points = np.unique(np.concatenate([first, second]))
    links = near_copies.fingerprint_links(spark.createDataFrame(pd.DataFrame({"fingerprint": points})),
                                          **options).toPandas()
    groups = near_copies.Groups(len(points))
    groups.join(np.searchsorted(points, links["src"]), np.searchsorted(points, links["dst"]))
    return groups.roots(np.searchsorted(points, first)) == groups.roots(np.searchsorted(points, second))


def test_links_that_flip_the_highest_bit(spark):
    first, second = planted_links(3000, seed=4)
    assert ((first ^ second) < 0).sum() > 50
    assert joined_by_links(spark, first, second, shard_size=1000).all()


def test_links_that_only_guests_share(spark):
    """Among many fingerprints, some pairs meet only where both are guests."""
    assert joined_by_links(spark, *planted_links(100_000, seed=4)).all()


def test_groups_keep_one_document_whatever_their_ids(spark):
    """Made-up documents with missing and repeated ids."""
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[0]), (7, texts[2]), (7, texts[3]), (8, texts[3]),
            (None, texts[4]), (9, texts[4]), (9, texts[4])]
    kept = near_copies.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == list(zip(texts, [None, None, 7, 7, 9]))


# ---- source mix -------------------------------------------------------------

def test_mix_meets_capped_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 40)), "big" if i < 3000 else f"s{i % 7}") for i in range(4000)]
    rows += [(4001, None, None), (4002, "a b c", None), (4003, "", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    measured = source_mix.measure(docs).checkpoint()
    taken = source_mix.with_repeats(measured, source_mix.repetition_plan(spark, measured)).toPandas()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    names = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[t] for t in names if t not in full)
                  for s in names}
        above = {s for s in names if s not in full and target[s] >= 3 * sizes[s]}
        if not above:
            break
        full |= above
    taken["source"] = taken["source"].where(taken["source"].notna(), None)
    for source in names:
        own = taken[taken["source"].isna() if source is None else taken["source"] == source]
        assert own["__target"].iloc[0] == pytest.approx(target[source])
        assert abs((own["__size"] * own["__repeats"]).sum() - target[source]) <= 40
    assert taken["__repeats"].between(0, 3).all()
    again = source_mix.mixed_documents(spark, docs.repartition(5))
    assert again.columns == docs.columns and again.count() == taken["__repeats"].sum()
    assert source_mix.mixed_documents(spark, docs.filter("doc_id < 0")).collect() == []


# ---- URL filter -------------------------------------------------------------

#: Made-up addresses.
URLS = [None, "", "no scheme/en/", "http://", "https://EXAMPLE.com/en/1", "http://www.example.com/en/?a=/x",
        "http://a.www.example.com/en/b#c", "http://badexample.com/en/", "http://x.net/fr/1", "http://x.net:80/fr/1",
        "http://x.net/fr", "ftp://net/es/", "http://example.com?x=/en/", "http://a..com/", "http://com/", "http://É.com/"]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in url_filter.PAGE_RULES
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best and best.key, best.verdict if best else "allow"


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(spark, pages).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(URLS[r.page_id % len(URLS)])
    assert url_filter.judge_urls(spark, pages.filter("page_id < 0")).collect() == []


def test_cascade_is_exact_for_its_universe(spark):
    listed = spark.range(300).selectExpr("concat('k', id * 7) AS key")
    universe = spark.range(5000).selectExpr("concat('k', id) AS key")
    cascade = url_filter.build_cascade(spark, listed, universe)
    assert len(cascade.levels) > 1
    found = universe.filter(cascade.lists(F.col("key"))).collect()
    assert {r.key for r in found} == {f"k{7 * i}" for i in range(300)}


# ---- licenses ---------------------------------------------------------------

def test_license_places_and_labels(spark):
    texts = [None, "", "Released under the MIT License. Under the MIT licence; under-the-MIT-License!",
             "x " * 50 + "Licensed under the Apache License, Version 2.0. CC BY-NC", "the license of a city",
             "This work is licensed under the GNU General Public License, version 3.", "CC BY-NC"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                           "".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [(at, label) for phrase, label in license_scan.BASE_PHRASES.items()
                  for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert rows[5].labels == "gpl-3" and rows[4].labels == ""
    assert license_scan.scan_licenses(docs.filter("doc_id < 0")).collect() == []


def templates_by_brute_force(words):
    """Best share of agreeing words by label, over every place in the file."""
    found = {}
    for t in license_scan.TEMPLATES:
        text = t.text.split()
        for start in range(-len(text), len(words)):
            here = words[max(0, start):start + len(text)]
            share = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(text)) / len(text)
            if share >= license_scan.MIN_AGREEMENT and f" {t.key_phrase} " in f" {' '.join(here)} ":
                found[t.label] = max(share, found.get(t.label, 0))
    return found


def test_every_notice_of_a_file_is_found(spark):
    """Files made up of several notices, whole or with some words changed."""
    rng = np.random.default_rng(6)
    notices = [t.text for t in license_scan.TEMPLATES]
    texts = [" ".join(notices), f"{notices[1]} {notices[3]}"]
    for _ in range(60):
        words = " and the ".join(rng.permutation(notices)[:rng.integers(1, 6)]).split()
        texts.append(" ".join(w if rng.random() < 0.85 else "other" for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in license_scan.scan_licenses(docs, base_phrases={}).collect():
        expected = templates_by_brute_force(texts[r.doc_id].split())
        assert (r.labels, r.score) == (",".join(sorted(expected)), max(expected.values(), default=0))


# ---- toxicity ---------------------------------------------------------------

def test_toxicity_on_documents_kept_from_training(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity.toxicity_job(spark, folder).filter("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = scores.join(labels, "doc_id").toPandas()
    toxic = seen["toxic"] == 1
    assert (seen["predicted"][toxic] == 1).mean() > 0.75
    assert (seen["predicted"][~toxic] == 1).mean() < 0.02


def test_toxicity_of_odd_texts(docs):
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic")
    model = toxicity.fit_on_labels(docs, labels)
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)
    untrained = toxicity.fit_on_labels(docs, labels.filter("doc_id < 0"))
    assert {r.score for r in toxicity.score_toxicity(docs, untrained).collect()} == {0.5}
    assert toxicity.score_toxicity(empty(docs), model).collect() == []
