"""Finds all keywords of a vocabulary in one pass over each text."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"[\p{L}\p{M}]+")


@lru_cache(maxsize=8)
def automaton(keywords: tuple[str, ...]) -> ahocorasick.Automaton:
    """Reports the length of every occurrence of a keyword, overlapping ones too; built once in each worker."""
    found = ahocorasick.Automaton()
    for word in filter(None, keywords):
        found.add_word(word, len(word))
    found.make_automaton()
    return found


def words_outside(text: str, keywords: tuple[str, ...]) -> list[str]:
    """The different words of ``text`` that have a place where no keyword covers any of their characters."""
    known = bytearray(len(text))
    search = automaton(keywords)
    for end, size in search.iter(text) if len(search) else ():
        known[end + 1 - size:end + 1] = b"\1" * size
    return sorted({m.group() for m in WORD.finditer(text) if not any(known[m.start():m.end()])})


def unknown_words(text: Column, keywords: list[str]) -> Column:
    """``words_outside`` of a text column; nothing for null."""
    known = tuple(sorted(set(keywords)))

    @F.arrow_udf("array<string>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([words_outside(t.as_py() or "", known) for t in texts], pa.list_(pa.string()))

    return run(text)


def count_unknown_words(texts: DataFrame, keywords: list[str]) -> DataFrame:
    """word, searches and first_search_id of every unknown word in ``texts`` (search_id, text)."""
    words = texts.select("search_id", F.explode(unknown_words(F.col("text"), keywords)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("searches"), F.min("search_id").alias("first_search_id"))
