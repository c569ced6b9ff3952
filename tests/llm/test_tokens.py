"""Encoding and packing against the tokenizers library, on odd and ordinary texts."""

import hashlib
import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from nestwise.llm import bpe
from nestwise.llm.bpe import ByteCodec, byte_bpe
from nestwise.llm.packing import best_fit, pack_documents
from tests.llm.helpers import ODD_TEXTS, prose, table

import numpy as np


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def random_texts(n):
    rng = random.Random(3)
    points = [*range(32, 127), *range(0xA0, 0x180), 0x301, 0x3A3, 0x3C2, 0x4E2D, 0x1F642, 9, 10, 13, 28, 0x85, 0x2003, 0x3000, 0xAC00, 0x1100, 0x1161]
    return ["".join(chr(rng.choice(points)) for _ in range(rng.randint(1, 60))) for _ in range(n)] + [prose(rng, 300) for _ in range(10)]


def test_codec_equals_library():
    path = vocabulary("byte_bpe_50k.json")
    own, theirs = ByteCodec(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in [t or "" for t in ODD_TEXTS] + random_texts(1500):
        expected = ids(theirs, text)
        packed = own.encode(text)
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == expected, text
        assert own.decode(packed) == theirs.decode(expected, skip_special_tokens=False) == text


def test_short_and_long_words_merge_alike():
    own = ByteCodec(open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    rng = random.Random(1)
    for _ in range(300):
        word = "".join(rng.choice("abinthe ") for _ in range(rng.randint(1, 80))).encode()
        parts = [own.byte_ids[b] for b in word]
        assert own._merge_short(list(parts)) == own._merge_long(list(parts))


def test_renewed_word_caches_change_nothing(monkeypatch):
    text = open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read()
    texts = random_texts(60) * 2
    whole = ByteCodec(text)
    expected = [whole.encode(t) for t in texts]
    monkeypatch.setattr(bpe, "CACHED_WORDS", 20)
    own = ByteCodec(text)
    assert [own.encode(t) for t in texts] == expected and own.older


def test_columns_keep_rows(spark):
    encode, decode = byte_bpe(spark, vocabulary("byte_bpe_50k.json"))
    docs = table(spark, ODD_TEXTS + ODD_TEXTS[:3])
    found = docs.select("doc_id", "text", encode("text").alias("ids")).select("*", decode("ids").alias("back")).collect()
    assert len(found) == len(ODD_TEXTS) + 3
    assert all((r.text or "") == r.back for r in found)
    assert docs.limit(0).select(encode("text")).collect() == []


def test_best_fit_takes_the_fullest_bin():
    sizes = np.array([60, 50, 40, 38, 12])
    slots = best_fit(sizes, 100)
    assert slots[0] == slots[2] and slots[1] == slots[3] == slots[4]


@pytest.mark.parametrize("group", [7, 200_000])
def test_packing_places_every_token_once(spark, group):
    rng = random.Random(5)
    texts = ODD_TEXTS + random_texts(40) + [prose(rng, 3000)] * 2 + [" ".join("ab" for _ in range(8191))]
    path, capacity = vocabulary("word_bpe_49k.json"), 4096
    theirs = Tokenizer.from_file(path)
    found = pack_documents(table(spark, texts), path, group_pieces=group).collect()
    pieces = {}
    for n, text in enumerate(texts):
        own = ids(theirs, text) + [1]
        for piece, at in enumerate(range(0, len(own), capacity)):
            cut = own[at:at + capacity]
            pieces[n, piece] = at, len(cut), zlib.crc32(struct.pack(f"<{len(cut)}I", *cut))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == pieces and len(found) == len(pieces)
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    total = sum(p[1] for p in pieces.values())
    if group > 7:
        assert len(sequences) <= -(-total // capacity) + 1
    assert pack_documents(table(spark, texts).limit(0), path).collect() == []


def test_digests_of_ids(spark):
    encode, _ = byte_bpe(spark, vocabulary("byte_bpe_50k.json"))
    row = table(spark, ["Hello world"]).select(encode("text").alias("ids")).first()
    expected = ids(Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), "Hello world")
    assert hashlib.sha256(bytes(row.ids)).digest() == hashlib.sha256(struct.pack(f"<{len(expected)}I", *expected)).digest()
