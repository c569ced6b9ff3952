"""Draws documents that resemble a target corpus, by importance weights of hashed n-grams.

Words and pairs of neighbouring words are features, and each feature falls into one
of ``buckets``.  A bucket's gain is the logarithm of how much commoner it is in the
target than in the corpus.  A document's weight is the mean gain of its features; noise
from a hash of its id makes the draw random, but repeatable.

Features of a block of texts are interned in an open-addressed table held in numpy
arrays: the xxHash64 of a feature's bytes gives its first slot, the bytes themselves are
compared before two features share a slot, and each slot holds the feature's bucket and
count.  The slot of every occurrence gives its bucket, which is written down, so that
texts are read once and gains are looked up when all counts are known.

Defined results: null and empty texts have no features and weight 0; a null doc_id hashes
like the empty text; repeated rows count again and are drawn each for itself; ties go to
the smaller doc_id; an empty target gives gains from the corpus alone; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestwise.llm.common import whole_text
from nestwise.session import materialize

BUCKETS = 10_000
BLOCK = 1 << 20  # bytes of text in one table
#: For every byte of a text: itself inside a word, with A-Z lower-cased, and a blank elsewhere.
NORMAL = bytes(b if 0x30 <= b < 0x3A or 0x61 <= b < 0x7B or b >= 0x80 else b + 32 if 0x41 <= b < 0x5B else 32 for b in range(256))
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def pieces(text: bytes) -> Iterator[tuple[bytes, bool]]:
    """(piece, carried) of about ``BLOCK`` normalised bytes each; a carried piece starts with the last word before it."""
    text = text.translate(NORMAL)
    at, last = 0, b""
    while at >= 0:
        end = text.find(b" ", at + BLOCK)
        piece = last + text[at:end if end >= 0 else None]
        yield piece, bool(last)
        last = (piece.rsplit(None, 1) or [b""])[-1] if end >= 0 else b""
        at = end


def blocks(texts: pa.Array) -> Iterator[tuple[list[int], list[bytes], list[bool]]]:
    """(text numbers, pieces, carried) with about ``BLOCK`` bytes in each block."""
    held, size = ([], [], []), 0
    for n, text in enumerate(texts):
        for piece, carried in pieces((text.as_py() or "").encode()):
            for own, value in zip(held, (n, piece, carried)):
                own.append(value)
            size += len(piece)
            if size >= BLOCK:
                yield held
                held, size = ([], [], []), 0
    if held[0]:
        yield held


class FeatureTable:
    """The features of one block: ``slot`` and ``text`` of every occurrence, ``bucket`` and ``count`` of every slot."""

    def __init__(self, numbers: list[int], parts: list[bytes], carried: list[bool], buckets: int):
        data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
        word = data != 32
        begins = word & ~np.concatenate([[False], word[:-1]])
        self.bytes = data[word | np.concatenate([[False], word[:-1]])]  # each word and one blank after it
        ends = np.flatnonzero(self.bytes == 32)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        borders = np.cumsum([len(p) + 1 for p in parts])
        part = np.searchsorted(borders, np.flatnonzero(begins), "right")
        first = np.diff(part, prepend=-1) != 0
        single = ~(first & np.array(carried)[part])
        pair = ~first[1:]
        self.start = np.concatenate([starts[single], starts[:-1][pair]])
        self.length = np.concatenate([ends[single], ends[1:][pair]]) - self.start
        self.text = np.array(numbers)[np.concatenate([part[single], part[1:][pair]])]
        raw = self.bytes.tobytes()
        features = list(map(raw.__getitem__, map(slice, self.start.tolist(), (self.start + self.length).tolist())))
        owner = self._intern(np.fromiter(map(xxhash.xxh64_intdigest, features), np.uint64, len(features)))
        self.count = np.bincount(self.slot, minlength=len(owner))
        self.bucket = np.zeros(len(owner), np.int64)
        taken = np.flatnonzero(owner >= 0)
        self.bucket[taken] = np.fromiter(map(zlib.crc32, map(features.__getitem__, owner[taken].tolist())), np.int64, len(taken)) % buckets

    def _intern(self, keys: np.ndarray) -> np.ndarray:
        """Finds every occurrence's slot; returns the first occurrence of each slot, or -1 for a free one."""
        size = 1 << (2 * len(keys)).bit_length()
        owner = np.full(size, -1)
        self.slot = (keys & np.uint64(size - 1)).astype(np.int64)
        padded = np.concatenate([self.bytes, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))  # the eight bytes from each place
        left = np.arange(len(keys))
        while len(left):
            at = self.slot[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]  # of several that ask for a free slot, one gets it
            there = owner[at]
            same = (keys[there] == keys[left]) & (self.length[there] == self.length[left])
            check = np.flatnonzero(same & (there != left))
            same[check] = self._equal_bytes(eight, there[check], left[check])
            left = left[~same]
            self.slot[left] = (self.slot[left] + 1) & (size - 1)
        return owner

    def _equal_bytes(self, eight: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same, left, at = np.ones(len(a), bool), np.arange(len(a)), 0
        while len(left):
            rest = self.length[a[left]] - at
            differ = eight[self.start[a[left]] + at] ^ eight[self.start[b[left]] + at]
            same[left] = differ & FIRST_BYTES[np.minimum(rest, 8)] == 0
            left, at = left[same[left] & (rest > 8)], at + 8
        return same


def hashed_features(docs: DataFrame, buckets: int = BUCKETS, text: str = "text") -> DataFrame:
    """A row (doc_id, features) for every document, and one row (counts) for every task, written to shared storage.

    ``features`` holds the bucket of every occurrence, packed; ``counts`` the features in each bucket.
    """
    packed = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        rows = lambda ids, features, counts: pa.RecordBatch.from_arrays(
            [ids, pa.array(features, pa.binary()), pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "features", "counts"])
        for batch in batches:
            found = [[] for _ in range(batch.num_rows)]
            for block in blocks(batch.column(1)):
                table = FeatureTable(*block, buckets)
                np.add.at(total, table.bucket, table.count)
                order = np.argsort(table.text, kind="stable")
                own = table.bucket.astype(packed)[table.slot[order]]
                numbers, starts = np.unique(table.text[order], return_index=True)
                for n, part in zip(numbers.tolist(), np.split(own, starts[1:])):
                    found[n].append(part.tobytes())
            yield rows(batch.column(0), [b"".join(f) for f in found], [None] * len(found))
        yield rows(pa.nulls(1, pa.int64()), [None], [total])

    return materialize(docs.select(F.col("doc_id").cast("long"), whole_text(text)).mapInArrow(
        run, "doc_id long, features binary, counts array<long>"), "features")


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all documents fall into each bucket."""
    found = (hashed.where("counts is not null").select(F.posexplode("counts").alias("bucket", "n"))
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much commoner each bucket is in the target, smoothed by one."""
    size = float(len(corpus))
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_features, n_words and weight (the floored mean gain) of every document."""
    packed = np.min_scalar_type(len(gains) - 1)

    @F.arrow_udf("long")
    def total_gain(features: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(f.as_py(), packed)].sum()) for f in features], pa.int64())

    size = (F.length("features") / packed.itemsize).cast("long")
    found = hashed.where("features is not null").select("doc_id", size.alias("n_features"), total_gain("features").alias("gain"))
    words = F.ceil(F.col("n_features") / 2)  # each word but the last also starts a pair
    weight = F.col("gain") - F.pmod("gain", F.greatest("n_features", F.lit(1)))
    return found.select("doc_id", "n_features", words.alias("n_words"),
                        F.call_function("div", weight, F.greatest("n_features", F.lit(1))).alias("weight"))


def draw(weighted: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """doc_id, n_features, weight, score and rank; documents that are not drawn have no rank.

    Rows are dealt into ranges of the final order, and each range is numbered from the
    count of those before it, so that no task orders all documents.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighted.withColumns({"score": F.col("weight") + F.floor(-1000 * F.log(-F.log(share))).cast("long"),
                                   "short": F.col("n_words") < min_words})
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    dealt = materialize(materialize(scored, "scored").repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered")
    sizes = dealt.groupBy("part").agg(F.count("*").alias("size"), F.count_if(~F.col("short")).alias("long_enough"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))  # one row for each range
    quota = percent * (sizes.agg(F.sum("long_enough")).first()[0] or 0) // 100
    rank = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.join(F.broadcast(starts), "part").select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank")).withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``min_words`` words towards the texts of ``target``."""
    hashed = hashed_features(docs)
    wanted = hashed_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"))
    return draw(with_weights(hashed, bucket_gains(bucket_counts(hashed), bucket_counts(wanted))), percent, min_words, seed)
