"""Near duplicates, repeated passages and fingerprints against brute force on small made-up corpora."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from nestwise.llm import fingerprints, simhash, substrings
from nestwise.operators.components import connected_components
from tests.llm.helpers import ODD_TEXTS, prose, table


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(200, 200), (301, 300), (300, 301)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(20)}, 300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_trie_join_finds_all_pairs():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    codes = [int(c) for c in centres]
    for c in centres:
        codes += [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False)) for _ in range(12)]
    codes = np.array(sorted(set(codes)), np.uint64)
    a, b = simhash.trie_pairs(np.zeros(len(codes), np.int64), codes, 4)
    brute = {(i, j) for i in range(len(codes)) for j in range(i) if (int(codes[i]) ^ int(codes[j])).bit_count() <= 4}
    assert {(max(p), min(p)) for p in zip(a.tolist(), b.tolist())} == brute


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(8):
        words = prose(rng, 200).split(" ")
        texts += [" ".join(words)] * 2
        for _ in range(6):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words).upper())
    docs = table(spark, texts)
    prints = {n: plain_fingerprint(t) for n, t in enumerate(texts)}
    label = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {n: (prints[n], label[n]) for n in prints}
    kept = simhash.keep_one_each(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_large_tries_are_split_without_loss(spark):
    base = 0x0123456789ABCDEF
    codes = [base ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)]
    links = simhash.near_links(spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "code long"), trie_size=100)
    found = connected_components(links).agg(F.count("*"), F.count_distinct("component")).first()
    assert tuple(found) == (len(codes), 1)


def test_repeated_passages_keep_the_first(spark):
    rng = random.Random(9)
    passage = "Shared passage starts here. " + prose(rng, 60).rstrip(".\n") + "."
    own = [prose(rng, 40).rstrip(".\n") + "." for _ in range(6)]
    texts = [own[0], f"{own[1]} {passage} {own[2]}", f"{passage}\n{own[3]}", f"{own[4]}\n{passage.upper()}", own[5] + " Yes.", "No. Yes.", *ODD_TEXTS]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in substrings.drop_repeated_passages(docs).collect()}
    assert len(found) == len(texts)
    assert found[2].text == own[3] and found[3].text == own[4] + "\n"
    for n, text in enumerate(texts):
        if n not in (2, 3):
            assert found[n].text == text
        assert "".join((text or "")[s.start:s.end] for s in found[n].kept_spans) == (found[n].text or "")
    plain = substrings.drop_repeated_passages(docs, spans=False)
    assert plain.columns == docs.columns
    assert {r.n_chars == len(r.text or "") for r in plain.collect() if r.text is not None} == {True}
    twice = substrings.drop_repeated_passages(docs.where("doc_id = 1").unionAll(docs.where("doc_id = 1"))).collect()
    assert [r.text for r in twice] == [texts[1]] * 2
    assert substrings.drop_repeated_passages(docs.limit(0)).collect() == []


def test_repeated_lines_go_whatever_their_length(spark):
    texts = ["Share this page\nOne. Two.\nfirst", "second\n  share  THIS page\n    indented", "Share this page", "third\n\nOne. Two.\n\nfourth\nthird",
             "Two.\nnot One. Two. here", "One. Share this page"]
    found = {r.doc_id: r for r in substrings.drop_repeated_passages(table(spark, texts)).collect()}
    assert [found[n].text for n in range(len(texts))] == [texts[0], "second\n    indented", "", "third\n\nfourth\n", texts[4], texts[5]]
    assert all("".join(text[s.start:s.end] for s in found[n].kept_spans) == found[n].text for n, text in enumerate(texts))


def test_fingerprints_estimate_resemblance(spark):
    rng = random.Random(6)
    words = prose(rng, 3000).split()
    other = prose(rng, 3000).split()
    texts = [" ".join(words), " ".join(words[:1500] + other[:1500]), " ".join(words[:1000]), " ".join(words[:1502]), " ".join(words[1498:]), *ODD_TEXTS]
    docs = table(spark, texts).select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("fp"))
    a = docs.where("doc_id = 0").select(F.col("fp").alias("whole"))
    found = {r.doc_id: r for r in docs.join(a).select("doc_id", "fp", fingerprints.resemblance(F.col("fp"), F.col("whole")).alias("r"),
             fingerprints.containment(F.col("fp"), F.col("whole")).alias("c"), fingerprints.distinct_shingles(F.col("fp")).alias("n")).collect()}

    def shingles(t):
        w = (t or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    for n in range(3):
        x, y = shingles(texts[n]), shingles(texts[0])
        assert abs(found[n].r - len(x & y) / len(x | y)) < 0.13
        assert abs(found[n].n / len(x) - 1) < 0.3
        assert abs(found[n].c - len(x & y) / len(x)) < 0.3
    assert found[5].fp == found[6].fp == [] and found[5].r == 0.0 and len(found[8].fp) == 1
    parts = docs.where("doc_id in (3, 4)").select(F.lit(1).alias("k"), F.col("fp").alias("fingerprint"))
    assert fingerprints.merge_parts(parts, ["k"]).first().fingerprint == found[0].fp
