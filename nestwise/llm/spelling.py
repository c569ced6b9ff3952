"""Groups spelling variants: words of a corpus that differ by a single letter.

Every word may point to a much more frequent word one edit away, its form; the
last word of such a chain is its root.

Near words are found in a bit-sliced index.  For each (place, letter), a bitset
tells which words of the vocabulary have that letter there.  A word is read letter
by letter, and three sets are kept at once: the words equal to it so far, those with
one letter replaced, and those with one letter left out, which are read one place
behind.  Each step is a few bitwise operations over 64 words at a time, for many
asking words together.

Two words with one edit agree fully in the half that does not hold it.  So words are
dealt by both halves, and only words with an equal half share an index.  Halves that
more than ``chunk`` words have are split into chunks, and every two chunks meet in an
index of their own.

Defined results: null and empty texts have no words; repeated rows count again; equal
counts are resolved in code-point order; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.llm.common import whole_text
from nestwise.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
GAP = re.compile(f"[^{LETTERS}]")
SLICE = 1 << 20  # characters of a text read at once
HELD = 100_000  # different words counted before they are passed on
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def slices(text: str) -> Iterator[str]:
    """``text`` in parts of about ``SLICE`` characters, cut between words."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + SLICE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def count_words(docs: DataFrame, min_letters: int = 6, text: str = "text") -> DataFrame:
    """(word, n): runs of at least ``min_letters`` letters in all texts, with A-Z lower-cased."""
    word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array([w.translate(LOWER) for w in found], pa.string()),
                                               pa.array(list(found.values()), pa.int64())], ["word", "n"])
            found.clear()
            return rows

        for batch in batches:
            for value in batch.column(0):
                for part in slices(value.as_py()):
                    found.update(word.findall(part))
                    if len(found) > HELD:
                        yield counted()
        yield counted()

    return docs.select(whole_text(text)).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def bitsets(codes: np.ndarray, letters: int) -> np.ndarray:
    """For each letter, the set of words that have it, 64 words to a number."""
    has = np.zeros((letters, -(-len(codes) // 64) * 64), bool)
    has[codes, np.arange(len(codes))] = True
    return np.packbits(has, axis=1, bitorder="little").view(np.uint64)


def one_edit_apart(words: np.ndarray, asked: np.ndarray, indexed: np.ndarray, first_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (asked word, indexed word) with one edit between them.

    Asked words have the full length; indexed ones that length or one letter less.  With
    ``first_half``, only pairs that agree in the first half are returned, else only the others.
    """
    length = int(np.strings.str_len(words[asked]).max(initial=0))
    points = words.astype(f"U{length}").view(np.uint32).reshape(len(words), length)  # shorter words end in zeros
    alphabet, codes = np.unique(points, return_inverse=True)
    codes = codes.reshape(points.shape)
    every = bitsets(np.zeros(len(indexed), np.int64), 1)
    equal = np.repeat(every, len(asked), axis=0)
    replaced, left_out, alike = np.zeros_like(equal), np.zeros_like(equal), None
    behind = np.zeros((len(alphabet), equal.shape[1]), np.uint64)
    for place in range(length):
        if place == length // 2:
            alike = equal
        letter = codes[asked, place]
        here = bitsets(codes[indexed, place], len(alphabet))
        same, shifted = here[letter], behind[letter]
        may_differ = equal if (place >= length // 2) == first_half else np.zeros_like(equal)
        replaced = (replaced & same) | (may_differ & ~same)
        left_out = (left_out & shifted) | may_differ
        equal, behind = equal & same, here
    full = np.strings.str_len(words[indexed]) == length
    whole = bitsets((~full).astype(np.int64), 2)
    near = (replaced & whole[0]) | (left_out & whole[1])
    if not first_half and alike is not None:
        near &= ~alike
    some = np.flatnonzero(near.any(axis=1))
    row, column = np.nonzero(np.unpackbits(near[some].view(np.uint8), axis=1, bitorder="little"))
    return asked[some[row]], indexed[column]


def index_links(table: pa.Table) -> pa.Table:
    """(word, near, near_n) in both directions for the words of each index in ``table``."""
    words = np.array(table["word"].to_pylist(), str)
    counts, asks, held = (table[c].to_numpy() for c in ("n", "asks", "held"))
    sizes = np.strings.str_len(words)
    keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("length", "first_half", "meeting")])
    order = np.lexsort(keys)
    starts = np.flatnonzero((np.diff(keys[:, order], axis=1, prepend=keys[:, order[:1]] - 1) != 0).any(axis=0))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for own in np.split(order, starts[1:]):
        length, first_half, _ = keys[:, own[0]]
        asked, indexed = own[asks[own] & (sizes[own] == length)], own[held[own]]
        for at in range(0, len(asked), 1024):  # bounds the sets that are held at once
            part, local = asked[at:at + 1024], np.concatenate([asked[at:at + 1024], indexed])
            a, b = one_edit_apart(words[local], np.arange(len(part)), np.arange(len(part), len(local)), bool(first_half))
            left.append(local[a])
            right.append(local[b])
    a, b = np.concatenate(left), np.concatenate(right)
    shorter = sizes[b] < sizes[a]  # words of equal length ask for each other
    a, b = np.concatenate([a, b[shorter]]), np.concatenate([b, a[shorter]])
    return pa.table({"word": table["word"].take(pa.array(a)), "near": table["word"].take(pa.array(b)), "near_n": counts[b]})


def near_words(words: DataFrame, chunk: int = 4096) -> DataFrame:
    """(word, near, near_n) for all pairs of different ``words`` (word, n) that one edit separates, in both directions."""
    size = F.char_length("word")
    half = F.floor(F.col("length") / 2).cast("int")
    dealt = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("length"))  # the longer word of a pair
    dealt = dealt.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first_half"))
    part = F.when(F.col("first_half"), F.left("word", half)).otherwise(F.right("word", F.col("length") - half))
    dealt = dealt.withColumn("half", F.xxhash64("length", "first_half", part))
    large = dealt.groupBy("half").count().where(F.col("count") > chunk).select(
        "half", F.ceil(F.col("count") / chunk).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int")
    meeting = lambda asks, held: F.xxhash64("half", asks, held)
    meetings = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.array(
        F.struct(meeting(own, other).alias("meeting"), F.lit(True).alias("asks"), (own == other).alias("held")),
        F.struct(meeting(other, own).alias("meeting"), F.lit(False).alias("asks"), F.lit(True).alias("held"))))
    meetings = F.filter(F.flatten(meetings), lambda m: m["asks"] | (m["meeting"] != meeting(own, own)))
    alone = F.array(F.struct(F.lit(0).cast("long").alias("meeting"), F.lit(True).alias("asks"), F.lit(True).alias("held")))
    dealt = dealt.join(large, "half", "left").select(
        "word", "n", "length", "first_half", F.col("half").alias("task"), F.inline(F.when(F.col("chunks").isNull(), alone).otherwise(meetings)))
    tasks = max(1, round(4 * words.count() / 20_000))
    task = F.pmod(F.when(F.col("meeting") == 0, F.col("task")).otherwise(F.col("meeting")), F.lit(tasks))
    return dealt.withColumn("task", task).groupBy("task").applyInArrow(index_links, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): each round doubles the steps that a word has followed."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("after"))
        moved = materialize(roots.join(after, "root", "left").select("word", "root", "after"), "roots")
        roots = moved.select("word", F.coalesce("after", "root").alias("root"))
        if moved.where("after is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near, form_n of every row of ``words`` (word, n).

    The form is the near word with the largest ``n``, if that is at least ``times`` the word's own.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.less") >= times * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``spelling_variants`` of the words of all texts that occur at least ``min_count`` times."""
    return spelling_variants(materialize(count_words(docs, min_letters).where(F.col("n") >= min_count), "words"), times)
