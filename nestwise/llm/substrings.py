"""Removes passages that repeat across the corpus, by hashing lines and their sentences.

A unit is a line, cut further at sentence ends, since repeated passages seldom
fill whole lines.  Units are normalised (lower case, single spaces) and hashed;
the digests are grouped over the whole corpus, and the occurrence ranked first by
document and place stays.  Of all later occurrences, whole lines are removed
whatever their length, and so are runs of neighbouring units with at least
``min_words`` words together.  Shorter fragments inside lines are the common
phrases that any two texts share, and stay.  What is kept has its offsets in the
original text.

Lines of fewer than ``min_words`` words have digests of their own, as their
sentences may also stand inside other lines.  Longer lines need none: when such a
line repeats, all its units do, and they are a run that is long enough.

Defined results: null and empty texts come back as they are, with no spans;
repeated rows (same id and text) count as one document, so none of them loses
text to another; ties of rank cannot occur between different rows; an empty table
gives an empty result; other columns are kept, whatever their names.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestwise.llm.common import free_name, row_key
from nestwise.session import materialize

MIN_WORDS = 20
UNIT = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
SPAN = "array<struct<start:long,end:long>>"


def units(text: str) -> list[tuple[int, int]]:
    """(start, end) of every unit."""
    return [m.span() for m in UNIT.finditer(text)]


def lines(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(first, end) of the units of every line that has any."""
    starts = [n for n in range(len(spans)) if n == 0 or "\n" in text[spans[n - 1][1]:spans[n][0]]]
    return list(zip(starts, [*starts[1:], len(spans)]))


def n_words(text: str, spans: list[tuple[int, int]], first: int, end: int) -> int:
    """Words from unit ``first`` up to unit ``end``."""
    return len(text[spans[first][0]:spans[end - 1][1]].split())


def digest(passage: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(passage.lower().split()), seed) - (1 << 63)


def passage_digests(text: str, min_words: int) -> list[int]:
    """Digests of all units, then those of all lines with fewer than ``min_words`` words."""
    spans = units(text)
    short = [(a, b) for a, b in lines(text, spans) if n_words(text, spans, a, b) < min_words]
    return [digest(text[a:b]) for a, b in spans] + [digest(text[spans[a][0]:spans[b - 1][1]], seed=1) for a, b in short]


def all_digests(text: Column, min_words: int) -> Column:

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([passage_digests(t.as_py() or "", min_words) for t in texts], pa.list_(pa.int64()))

    return run(text)


def runs(places: set[int]) -> list[tuple[int, int]]:
    """(first, end) of every run of neighbouring places."""
    return list(zip(sorted(p for p in places if p - 1 not in places), sorted(p + 1 for p in places if p + 1 not in places)))


def repeated_spans(text: str, places: list[int], min_words: int) -> list[tuple[int, int]]:
    """Spans to remove, given the places of repeated digests among the ``passage_digests`` of the text."""
    spans, repeated = units(text), set(places)
    rows = lines(text, spans)
    short = [(a, b) for a, b in rows if n_words(text, spans, a, b) < min_words]
    gone = {p for a, b in runs({p for p in repeated if p < len(spans)}) if n_words(text, spans, a, b) >= min_words for p in range(a, b)}
    gone |= {p for n, (a, b) in enumerate(short, len(spans)) if n in repeated for p in range(a, b)}
    line_starts, found = {a for a, _ in rows}, []
    for first, end in runs(gone):
        start, stop = spans[first][0], spans[end][0] if end < len(spans) else len(text)
        if first in line_starts and end in line_starts:  # whole lines go with their own indent, not with that of the next
            start = text.rfind("\n", spans[first - 1][1] if first else 0, start) + 1
            stop = text.rfind("\n", spans[end - 1][1], stop) + 1
        found.append((start, stop))
    return found


def cut(text: Column, places: Column, min_words: int) -> Column:
    """A struct of the remaining text, the kept and the removed spans (in code points of the original)."""

    @F.arrow_udf(f"text string, kept {SPAN}, removed {SPAN}")
    def run(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, places):
            text = text.as_py()
            removed = repeated_spans(text, own.as_py(), min_words) if text and own.is_valid else []
            edges = [0, *(edge for span in removed for edge in span), len(text or "")]
            kept = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
            named = lambda spans: [{"start": a, "end": b} for a, b in spans]
            out.append({"text": text if not removed else "".join(text[a:b] for a, b in kept),
                        "kept": named(kept), "removed": named(removed)})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(out, pa.struct([("text", pa.string()), ("kept", span), ("removed", span)]))

    return run.asNondeterministic()(text, places)  # so that its three fields come from one run


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, spans: bool = True) -> DataFrame:
    """All rows of ``docs`` with repeated passages cut from ``text``.

    With ``spans``, the columns ``kept_spans`` and ``removed_spans`` follow
    (renamed if ``docs`` has such columns).  Otherwise the columns stay those of
    ``docs``, and a column ``n_chars`` is brought up to date.
    """
    hashed = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"),
                                     all_digests(F.col("text").cast("string"), min_words).alias("digests")), "passage-digests")
    seen = hashed.select("doc_id", "row_key", F.posexplode("digests").alias("place", "digest"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "place")
    # a digest is worth carrying back only if it has a second occurrence
    first = (seen.groupBy("digest").agg(F.min(rank).alias("first"), F.max(rank).alias("last"))
             .where("first != last").select("digest", "first"))
    first = materialize(first, "first-places")  # as a table of its own, so that the join below can split frequent digests
    repeats = (seen.join(first, "digest").where(rank != F.col("first"))
               .groupBy("row_key").agg(F.collect_set("place").alias("places")))

    key, places, result = free_name(docs, "row_key"), free_name(docs, "places"), free_name(docs, "result")
    repeats = repeats.select(F.col("row_key").alias(f"{key}_own"), F.col("places").alias(places))
    joined = docs.withColumn(key, row_key()).join(repeats, F.col(key) == F.col(f"{key}_own"), "left")
    done = joined.withColumn(result, cut(F.col("text").cast("string"), F.col(places), min_words))
    columns = []
    for c in docs.columns:
        if c == "text":
            columns.append(F.col(f"{result}.text").alias(c))
        elif c == "n_chars" and not spans:
            columns.append(F.char_length(F.col(f"{result}.text")).cast(docs.schema[c].dataType).alias(c))
        else:
            columns.append(F.col(f"`{c}`"))
    if spans:
        columns += [F.col(f"{result}.{k}").alias(free_name(docs, f"{k}_spans")) for k in ("kept", "removed")]
    return done.select(*columns)
