"""SimHash near-duplicates: fingerprints of 4-word shingles, linked at a few differing bits.

The links come from a self-join of binary tries.  Two fingerprints within
``distance`` bits agree fully on some two of six blocks of bits, or on more; so
for every pair of blocks, fingerprints are dealt into tries by the bits of these
blocks.  Each trie is joined with itself from the root: node pairs descend
together, add up the bits in which they differ, and are dropped as soon as these
exceed ``distance``.  numpy holds all node pairs of one level at once.

Equal fingerprints are joined before the tries and never paired.  Tries of more
than ``trie_size`` fingerprints are split into chunks, and every two chunks meet
in a task of their own.  Tasks return a star for each group that they find, not
its pairs.

Defined results: null and empty texts have fingerprint zero and are linked like
any other; texts with fewer words than a shingle hash as a whole; repeated rows
are in one component; a null doc_id counts as larger than all others; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestwise.llm.common import free_name, row_key
from nestwise.operators.components import connected_components
from nestwise.session import materialize

SHINGLE = 4
DISTANCE = 4
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
WORD = regex.compile(r"[^\x20\x09-\x0D]+")
BITS = np.arange(64, dtype=np.uint64)[::-1]


def text_fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """A bit is 1 where over half of the shingles' hashes have it."""
    words = WORD.findall(text.translate(LOWER))
    if not words:
        return 0
    joined = " ".join(words).encode()
    starts = np.concatenate([[0], np.cumsum([len(w.encode()) + 1 for w in words])]).tolist()
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    size = min(shingle, len(words))
    hashes = np.array([digest(joined[a:b - 1]) for a, b in zip(starts, starts[size:])], np.uint64)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(((2 * ones > len(hashes)).astype(np.uint64) << BITS).sum())


def fingerprints(texts: Column, shingle: int = SHINGLE) -> Column:
    """The SimHash fingerprint of each text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(t.as_py() or "", shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return run(texts)


def trie_pairs(trie: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``codes`` (sorted by trie, then value) of one trie that differ in at most ``distance`` bits."""
    lo = np.flatnonzero(np.concatenate([[True], trie[1:] != trie[:-1]]))
    hi = np.append(lo[1:], len(trie))
    # node pairs (a, b): the ranges of codes below two nodes of one level, and the bits in which their paths differ
    pairs = np.stack([lo, hi, lo, hi, np.zeros_like(lo)])
    bits = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(
        np.unpackbits(codes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.int64)])
    found = []
    for level in range(65):  # below the last bit, every node is a single code
        a0, a1, b0, b1, differ = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            one = pairs[:, single]
            far = np.bitwise_count(codes[one[0]] ^ codes[one[2]]) <= distance
            found.append(one[::2][:2, far & (one[0] != one[2])])
            a0, a1, b0, b1, differ = pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            break
        am, bm = a1 - (bits[a1, level] - bits[a0, level]), b1 - (bits[b1, level] - bits[b0, level])
        across = np.stack([am, a1, b0, bm, differ + 1])[:, a0 != b0]  # in a pair of equal nodes it mirrors the next one
        pairs = np.concatenate([np.stack([a0, am, b0, bm, differ]), np.stack([am, a1, bm, b1, differ]),
                                np.stack([a0, am, bm, b1, differ + 1]), across], axis=1)
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= distance)]
    return tuple(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1))


def group_stars(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item that the pairs (a, b) reach from it."""
    root = np.arange(size)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if (root == before).all():
            return root


def trie_links(table: pa.Table, distance: int) -> pa.Table:
    """Star links (a, b) within each trie of the table's rows (trie, code)."""
    trie, codes = table["trie"].to_numpy(), table["code"].to_numpy().view(np.uint64)
    order = np.lexsort((codes, trie))
    trie, codes = trie[order], codes[order]
    starts = np.flatnonzero(np.concatenate([[True], trie[1:] != trie[:-1]]))
    work = np.cumsum(np.diff(np.append(starts, len(trie))).astype(np.int64) ** 2)
    left, right = [], []
    for own in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(work // 4_000_000)) + 1):  # bounds the node pairs
        lo, hi = starts[own[0]], starts[own[-1] + 1] if own[-1] + 1 < len(starts) else len(trie)
        a, b = trie_pairs(trie[lo:hi], codes[lo:hi], distance)
        root = group_stars(hi - lo, a, b)
        linked = np.flatnonzero(root != np.arange(hi - lo))
        left.append(codes[lo:hi][linked])
        right.append(codes[lo:hi][root[linked]])
    return pa.table({"a": np.concatenate(left).view(np.int64), "b": np.concatenate(right).view(np.int64)})


def near_links(codes: DataFrame, distance: int = DISTANCE, trie_size: int = 1000) -> DataFrame:
    """Links (a, b) that join all distinct ``code`` values reachable over ``distance`` bits or fewer."""
    blocks = distance + 2  # two of them are equal in any two codes within the distance
    edges = [round(64 * n / blocks) for n in range(blocks + 1)]
    block = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    tables = [F.xxhash64(F.lit(n), F.col("code").bitwiseAND(F.lit(signed(block[i] | block[j]))))
              for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    dealt = codes.select("code", F.explode(F.array(*tables)).alias("trie"))
    large = dealt.groupBy("trie").count().where(F.col("count") > trie_size).select(
        "trie", F.ceil(F.col("count") / trie_size).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("code"), F.col("chunks"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                           lambda other: F.xxhash64("trie", F.least(own, other), F.greatest(own, other)))
    dealt = dealt.join(large, "trie", "left").select(
        "code", F.explode(F.when(F.col("chunks").isNull(), F.array("trie")).otherwise(meetings)).alias("trie"))
    tasks = max(1, math.ceil(codes.count() * len(tables) / 50_000))
    return (dealt.groupBy(F.pmod("trie", F.lit(tasks)).alias("task"))
            .applyInArrow(lambda table: trie_links(table, distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, row_key, fingerprint (signed long), component and component_id (its smallest doc_id) of every row."""
    marked = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"),
                                     fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    codes = materialize(marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("doc_id")), "codes")
    groups = materialize(connected_components(near_links(codes, distance)), "groups")
    named = codes.join(groups, codes.code == groups.node, "left").select(
        "code", "doc_id", F.coalesce("component", "code").alias("component"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.join(first, "component").select(F.col("code").alias("fingerprint"), "component", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", "row_key", "fingerprint", "component", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents with a single row left of each component, that of its smallest doc_id."""
    found = near_duplicates(docs, shingle, distance)
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    key, kept = free_name(docs, "row_key"), free_name(docs, "kept_key")
    return (docs.withColumn(key, row_key()).join(first.select(F.col("first.row_key").alias(kept)), F.col(key) == F.col(kept), "left_semi")
            .dropDuplicates([key]).drop(key))
