"""Spelling variants, importance resampling and vector search against plain versions of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nestwise.llm import resampling, spelling, vector_search
from tests.llm.helpers import ODD_TEXTS, prose, table

LETTERS = "abcdefghijklmnopqrstuvwxyzÀé"


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts, times=5):
    form = {}
    links = {w: [o for o in counts if near(w, o)] for w in counts}
    for w, own in links.items():
        best = min(own, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(links[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(5, 9))) for _ in range(60)] + ["aaaaaa", "aaabaaa", "abababab"]
    words = {"x" * 300, "x" * 299 + "y"}
    for stem in stems:
        for _ in range(12):
            at, kind = rng.randrange(len(stem)), rng.randrange(3)
            words.add(stem[:at] + rng.choice(["", "a", rng.choice(LETTERS)]) + stem[at + (kind > 0):])
    counts = {w: 5 ** rng.randint(0, 6) + rng.randint(0, 3) for w in words if len(w) > 1}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain_variants(counts)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(rows).collect()}
    assert found == expected and any(form and form != root for form, root, *_ in expected.values())
    links = sorted((w, o) for w in counts for o in counts if near(w, o))
    for chunk in (4096, 3):  # with small chunks, almost every half is split
        assert sorted((r.word, r.near) for r in spelling.near_words(rows, chunk=chunk).collect()) == links


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    rng = random.Random(4)
    texts = ODD_TEXTS + [prose(rng, 200).upper() for _ in range(20)] + ["ÉCOLES école É" * 40]
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    expected = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    assert {r.word: r.n for r in spelling.count_words(table(spark, texts)).collect()} == expected
    assert spelling.corpus_variants(table(spark, texts).limit(0)).collect() == []
    monkeypatch.setattr(spelling, "SLICE", 50)
    for text in filter(None, texts):
        parts = list(spelling.slices(text))
        assert "".join(parts) == text and (len(parts) > 1 or len(text) <= 800)
        assert [w for p in parts for w in re.findall("[A-Za-zÀ-ÿ]+", p)] == re.findall("[A-Za-zÀ-ÿ]+", text)


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_draw(rows, target, buckets, percent, min_words):
    """Like the operator, one document after the other."""
    place = lambda f: zlib.crc32(f.encode()) % buckets
    corpus, wanted = (Counter(place(f) for t in texts for f in plain_features(t)) for texts in ([t for _, t in rows], target))
    S, T = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((corpus[b] + 1) * (T + buckets)))) for b in range(buckets)]
    found = []
    for doc_id, text in rows:
        own = plain_features(text)
        weight = sum(gain[place(f)] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long_enough = sorted((r for r in found if (r[1] + 1) // 2 >= min_words), key=lambda r: (-r[3], r[0]))
    for n, row in enumerate(long_enough[:percent * len(long_enough) // 100], 1):
        row[4] = n
    return sorted(map(tuple, found))


def test_draw_equals_plain_version(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 90)) for _ in range(150)] + ["a " * 80 + " " * 200 + "b", "word" * 100 + " É9 é9"]
    target = [prose(rng, 40) for _ in range(20)] + [None]
    found = resampling.resample(table(spark, texts), table(spark, target))
    assert sorted(map(tuple, found.collect())) == plain_draw(list(enumerate(texts)), target, resampling.BUCKETS, 25, 20)
    assert resampling.resample(table(spark, texts).limit(0), table(spark, target)).collect() == []


@pytest.mark.parametrize("block", [1, 7, 40, 1 << 20])
def test_features_do_not_depend_on_blocks(monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    rng = random.Random(8)
    texts = [t or "" for t in ODD_TEXTS] + [prose(rng, 50), "a " * 30 + " " * 90 + "b", " - "]
    found = [Counter() for _ in texts]
    for numbers in resampling.blocks(pa.array(texts)):
        own = resampling.FeatureTable(*numbers, 1 << 40)  # so many buckets that each feature has its own
        for text, slot in zip(own.text.tolist(), own.slot.tolist()):
            found[text][int(own.bucket[slot])] += 1
        assert own.count.sum() == len(own.slot)
    assert found == [Counter(zlib.crc32(f.encode()) for f in plain_features(t)) for t in texts]


def test_features_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda b: len(b) % 3)
    text = "abcdefgh abcdefgx abcdefgh1 abcdefgh2 a b a b longer words than eight longer words than eighx"
    own = resampling.FeatureTable([0], [text.encode()], [False], 1000)
    slots = {}
    for feature, slot in zip(plain_features(text), own.slot.tolist()):
        assert slots.setdefault(feature, slot) == slot
    assert len(set(slots.values())) == len(slots) and own.count.sum() == len(own.slot)


def plain_top(vectors, k, asks):
    found = set()
    for q, x in vectors:
        if asks(q):
            scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors if i != q)
            found |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("tile", [3, 16, 1024])
def test_tiles_do_not_change_the_best_rows(monkeypatch, tile):
    monkeypatch.setattr(vector_search, "TILE", tile)
    rng = np.random.default_rng(9)
    values = np.floor(rng.normal(size=(120, 32)) * 64)
    values[30:80] = values[30] + rng.integers(-2, 3, (50, 32))
    values[90:110] = values[90]
    ids = np.arange(120)
    best = vector_search.search(values[::4], ids[::4], values, ids, 7)
    found = {(q, n, i, s) for q, own, scores in zip(ids[::4].tolist(), best.id.tolist(), best.score.tolist())
             for n, (i, s) in enumerate(zip(own, scores), 1)}
    assert found == plain_top(list(enumerate(values.tolist())), 7, lambda i: i % 4 == 0)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SMALL", 50)
    rng = np.random.default_rng(6)
    values = rng.normal(size=(400, 21)).round(2)
    values[100:230] = values[99]  # a large group of copies
    values[300:340] = values[300] + rng.normal(size=(40, 21)).round(2) / 50
    rows = [(i * 5, v.tolist()) for i, v in enumerate(values)]
    odd = [(None, [1.0]), (7, None), (11, [1.0, None]), (13, [float("nan")]), (17, [float("inf")] * 3)]
    short = [(20_001, [2.0]), (20_002, []), (20_020, [0.5, -1.0])]
    table = spark.createDataFrame(rows + odd + short + rows[:3], "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", vector_search.whole_numbers("embedding", 64).alias("vector"), vector_search.F.lit(1).alias("asks"))
    expected = plain_top([(i, [math.floor(64 * x) for x in v]) for i, v in rows + short], 20, lambda i: i % 20 == 0)
    found = vector_search.top_k(vectors, vector_search.F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    few = vector_search.top_k(vectors.where("vec_id < 20"), vector_search.F.col("vec_id") % 20 == 0)
    assert few.count() == 3
    assert vector_search.top_k(vectors.limit(0), vector_search.F.lit(True)).collect() == []
