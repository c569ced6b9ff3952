"""Packs tokenised documents into sequences of a fixed capacity by hierarchical best fit.

1. Every partition tokenises its documents, cuts only those that are longer
   than a sequence, and packs the pieces by best fit, longest first.
2. Bins that are nearly full are final.  Underfull bins become items of the next
   round: they are dealt to fewer, larger groups and packed again, up a tree
   whose groups never hold more than ``group_pieces`` pieces.
3. The rounds end at a single group, or when another round saves almost nothing.

No text or id leaves the first step, only (document, piece, length, checksum).

Defined results: a null or empty text is a document with only its end token;
repeated rows are packed as documents of their own; an empty table gives an
empty result; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.llm.common import whole_text
from nestwise.session import materialize

CACHED_WORDS = 300_000
LATIN_END = "\u0250"  # below it, letters are the same in every version of Unicode
JOINED_MARKS = re.compile(r"[,.] (?<=(?:[^\w\s]|_)[,.] )")  # marks that form one token with the comma or full stop
PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64()), ("offset", pa.int64())])
BIN = "used long, pieces array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>>"


class WordTokenizer:
    """Token ids of whole texts, remembered by word.

    For vocabularies that ignore case and whose words never cross a space: a text
    is cut at spaces and line ends, and only words not met before go through the
    tokenizer.  Western texts are put in lower case and parted from commas and full
    stops first, which leaves fewer different words.  Lower-case Latin words need no
    normalising; they go through in one string, and the marks for word ends tell
    their ids apart.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers
        self.tokenizer, self.plain = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
        for tokenizer in (self.tokenizer, self.plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.plain.normalizer = normalizers.Sequence([])
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        self.ends_word[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; new words of all texts are met at once."""
        cut = [self.words(text) for text in texts]
        if new := set().union(*cut).difference(self.known):
            if len(self.known) > CACHED_WORDS:
                self.known, new = {"": b""}, set().union(*cut) - {""}
            self._learn(new)
        for words in cut:
            yield b"".join(map(self.known.__getitem__, words))

    def words(self, text: str) -> list[str]:
        text = text.replace("\n", " ")
        if is_western(text):
            text = text.lower()
            if not JOINED_MARKS.search(text):
                text = text.replace(", ", " , ").replace(". ", " . ")
        return text.split(" ")

    def _learn(self, words: set[str]) -> None:
        plain = [w for w in words if w.isalpha() and w.islower() and (w.isascii() or max(w) < LATIN_END)]
        if plain:
            ids = np.array(self.plain.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            packed = ids.tobytes()
            self.known.update(zip(plain, [packed[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        if other := list(words.difference(plain)):
            for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
                self.known[word] = array("I", found.ids).tobytes()


def is_western(text: str) -> bool:
    """Whether all characters are in Latin-1, where lower case does not depend on neighbours."""
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return False


@lru_cache(maxsize=4)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest items first, each into the fullest bin that still takes it."""
    slots = np.empty(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set while some bin has exactly r places left
    bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            slot = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, slot, bins = capacity, bins, bins + 1
        left -= size
        slots[item] = slot
        if left:
            room[left].append(slot)
            free |= 1 << left
    return slots


def fill_bins(used: np.ndarray, pieces: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Pack bins (or single pieces) into new bins, giving every piece its offset there."""
    slots = best_fit(used, capacity)
    order = np.argsort(slots, kind="stable")
    pieces = pieces.take(pa.array(order))
    counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.bincount(slots[order], weights=counts)).astype(np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    flat = pieces.flatten()
    lengths = flat.field("length").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(lengths)])
    offset = before[:-1] - np.repeat(before[starts], ends - starts)
    columns = [flat.field(f.name) for f in PIECE][:-1] + [pa.array(offset, pa.int64())]
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                     pa.StructArray.from_arrays(columns, fields=list(PIECE)))
    return pa.RecordBatch.from_arrays([pa.array(before[ends] - before[starts], pa.int64()), lists], ["used", "pieces"])


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 4096, end_id: int = 1,
                   slack: int = 8, group_pieces: int = 200_000) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``slack`` is the number of free places at which a sequence counts as nearly
    full.  ``group_pieces`` bounds what one task packs at a time.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = word_tokenizer(shared.value)
        end = array("I", [end_id]).tobytes()
        for part in (batch.slice(at, 250) for batch in batches for at in range(0, batch.num_rows, 250)):
            for doc_id, ids in zip(part.column(0), tokenizer.encode(part.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    yield doc_id.as_py(), piece, at // 4, len(own) // 4, zlib.crc32(own), 0

    def pack_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)]
            singles = pa.ListArray.from_arrays(pa.array(range(len(rows) + 1), pa.int32()),
                                               pa.StructArray.from_arrays(columns, fields=list(PIECE)))
            return fill_bins(columns[3].to_numpy(), singles, capacity)

        rows: list[tuple] = []
        for row in pieces_of(batches):
            rows.append(row)
            if len(rows) == group_pieces:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if group := list(batches):
            bins = pa.Table.from_batches(group).combine_chunks()
            yield fill_bins(bins["used"].to_numpy(), bins["pieces"].chunk(0), capacity)

    full = F.col("used") >= capacity - slack
    bins = materialize(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
                       .mapInArrow(pack_locally, BIN), "packed-bins")
    final = []
    while True:
        rest = bins.where(~full)
        count, pieces = rest.agg(F.count("*"), F.sum(F.size("pieces"))).first()
        if count < 2:
            break
        final.append(bins.where(full))
        groups = math.ceil(pieces / group_pieces)
        bins = materialize(rest.repartition(groups).mapInArrow(pack_again, BIN), "merged-bins")
        if groups == 1 or bins.count() > 0.99 * count:
            break
    final = reduce(DataFrame.unionAll, final, bins)
    numbered = final.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return (numbered.select("sequence_id", F.explode("pieces").alias("p"))
            .select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset"))
