"""Byte-level BPE: encode whole texts to token ids and decode them back.

Each word is merged in a contiguous rank array: its parts, and for each boundary
between two parts the rank of merging across it, lie in two short lists.  The
smallest rank is found by a scan, its boundary is deleted and the ranks of the two
neighbouring boundaries are looked up again.  Words longer than ``LONG_WORD`` bytes
use a heap over the same ranks, as repeated scans would take quadratic time;
both give the same parts.

Token ids travel as little-endian unsigned 32-bit integers in a binary column,
so hashing and counting them stay built-in functions.

Defined results: a null or empty text has no ids and decodes to the empty text;
repeated rows get equal ids; other columns are left alone.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LONG_WORD = 200
CACHED_WORDS = 150_000
BITS = 20  # enough for a token id
MASK = (1 << BITS) - 1
NO_MERGE = 1 << 60

# How byte-level vocabularies cut a text into words before merging.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteCodec:
    """Encoder and decoder of one byte-level BPE vocabulary (the text of its JSON file)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte_of = byte_characters()
        vocab = spec["model"]["vocab"]
        self.byte_ids = [vocab[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        # rank and merged id of two neighbouring parts, as one number that sorts by rank
        self.across: dict[int, int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.across[vocab[left] << BITS | vocab[right]] = rank << BITS | vocab[left + right]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {text: array("I", [i]).tobytes() for text, i in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") \
            if special else None
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token)
        for token, i in special.items():
            self.bytes_of[i] = token.encode()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words known before; those met again return to ``known``

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.cut is None:
            return self._plain(text)
        return b"".join(self.special[part] if n % 2 else self._plain(part)
                        for n, part in enumerate(self.cut.split(text)))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")

    def _plain(self, text: str) -> bytes:
        words = WORD.findall(text)
        if new := set(words).difference(self.known):
            if len(self.known) > CACHED_WORDS:
                self.older, self.known, new = self.known, {}, set(words)
            met = self.older.get
            self.known.update([(word, met(word) or self.merge(word.encode())) for word in new])
        return b"".join(map(self.known.__getitem__, words))

    def merge(self, word: bytes) -> bytes:
        parts = [self.byte_ids[b] for b in word]
        return array("I", self._merge_short(parts) if len(parts) <= LONG_WORD else self._merge_long(parts)).tobytes()

    def _merge_short(self, parts: list[int]) -> list[int]:
        """``ranks`` has one entry for each boundary between two parts: the rank of merging across it."""
        rank = self.across.get
        ranks = [rank(a << BITS | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_MERGE:
            at = ranks.index(least)
            parts[at] = whole = least & MASK
            del ranks[at], parts[at + 1]
            if at:
                ranks[at - 1] = rank(parts[at - 1] << BITS | whole, NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank(whole << BITS | parts[at + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges from a heap of (rank, place); an entry counts only while both of its parts still stand."""
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and (b := after[a]) < size:
                if (found := self.across.get(parts[a] << BITS | parts[b])) is not None:
                    heapq.heappush(heap, (found, a, parts[a], parts[b]))

        for a in range(size - 1):
            offer(a)
        while heap:
            found, a, left, right = heapq.heappop(heap)
            b = after[a]
            if b < size and parts[a] == left and parts[b] == right:
                parts[a], parts[b] = found & MASK, -1
                after[a] = after[b]
                if after[a] < size:
                    before[after[a]] = a
                offer(before[a])
                offer(a)
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=4)
def codec(vocabulary: str) -> ByteCodec:
    """One codec for each vocabulary and Python worker, with its cache of merged words."""
    return ByteCodec(vocabulary)


def byte_bpe(spark: SparkSession, vocabulary_path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """(encode, decode) column functions for a byte-level BPE vocabulary file on the driver.

    ``encode`` turns a string column into packed ids, ``decode`` turns packed
    ids back into strings.  The vocabulary is broadcast; its size is that of
    the file and does not grow with the data.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return pa.array([own.encode(t.as_py() or "") for t in texts], pa.binary())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return pa.array([own.decode(i.as_py() or b"") for i in ids], pa.string())

    return encode.asNondeterministic(), decode  # else each use of the ids would compute them anew
