"""Quality rules whose thresholds follow the corpus.

Two fixed rules hold everywhere: a minimum of words and a maximum of repetition.
Every text is also measured by a few ratios.  For each language and source,
mergeable quantile sketches of the documents that pass the fixed rules give the
usual range: it goes beyond an outer quantile by ``reach`` times the distance of
that quantile from the median.  A document outside the range of its group fails.
Groups with fewer than ``min_group`` such documents take the merged sketch of
their language, small languages that of the whole corpus.

Defined results: null and empty texts have no words and fail; null languages and
sources form groups of their own; repeated rows are judged alike; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestwise.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: Ratio, the share of documents beyond each outer quantile, and the least distance from it that counts as
#: unusual.  Few good texts repeat anything, so their spread shows only far out.  The least distances are for
#: groups without any spread, where a single symbol or repeated line would be unusual.
RATIOS = {"word_length": (0.1, 0.1), "symbol_share": (0.1, 0.01), "dup_line_share": (0.01, 0.1), "repeat_share": (0.01, 0.05)}


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text.

    Windows are numbered by doubling: equal pairs get equal numbers, then equal
    pairs of pairs, so that equality is exact and no window is ever built.
    """
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    width = 1
    while width < window:
        pairs = codes[:-width] * (codes.max() + 1) + codes[width:]
        values, codes = np.unique(pairs, return_inverse=True)
        if len(values) == len(pairs):
            return 0
        width *= 2
    often = np.bincount(codes)[codes] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(often), 1)
    np.add.at(covered, np.flatnonzero(often) + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines))


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    rows = [measure(t.as_py() or "") for t in texts]
    columns = zip(*rows) if rows else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def add_ratios(measured: DataFrame) -> DataFrame:
    share = lambda part, of: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(of).cast("double")), F.lit(0.0))
    return measured.withColumns({
        "word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")})


def usual_ranges(measured: DataFrame, reach: float = 3.0, min_group: int = 200) -> DataFrame:
    """lang, source and the lowest and highest usual value of each ratio there."""
    own = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS])
    own = materialize(own, "sketches")

    def merged(*keys: str) -> DataFrame:
        return own.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATIOS])

    def wider(narrow: DataFrame, wide: DataFrame, on: Column | None) -> DataFrame:
        """Sketches of ``wide`` where a group of ``narrow`` is too small."""
        enough = F.col("a.n") >= min_group
        pair = narrow.alias("a").join(wide.alias("b"), on, "left") if on is not None else narrow.alias("a").join(wide.alias("b"))
        keys = [F.col(f"a.{k}") for k in ("lang", "source") if k in narrow.columns]
        return pair.select(*keys, F.when(enough, F.col("a.n")).otherwise(F.col("b.n")).alias("n"),
                           *[F.when(enough, F.col(f"a.{r}")).otherwise(F.col(f"b.{r}")).alias(r) for r in RATIOS])

    languages = wider(merged("lang"), merged(), None)  # one row for the whole corpus
    groups = wider(own, languages, F.col("a.lang").eqNullSafe(F.col("b.lang")))
    limits = []
    for ratio, (outer, least) in RATIOS.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(ratio, F.lit(q)) for q in (outer, 0.5, 1 - outer))
        limits += [(low - F.greatest(F.lit(least), reach * (middle - low))).alias(f"{ratio}_low"),
                   (high + F.greatest(F.lit(least), reach * (high - middle))).alias(f"{ratio}_high")]
    return groups.select("lang", "source", *limits)


def judge(docs: DataFrame, min_words: int = 20, max_repeat: float = 0.3) -> DataFrame:
    """doc_id, the measures, base_failed (fixed rules) and kept (fixed rules and usual ranges)."""
    text = F.col("text").cast("string")
    measured = docs.select("doc_id", "lang", "source", measures.asNondeterministic()(text).alias("m")).select("doc_id", "lang", "source", "m.*")
    measured = materialize(add_ratios(measured), "measures")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(max_repeat) * F.col("n_words"))
    ranges = usual_ranges(measured.where(~failed))  # a group without a range has only failed documents
    same = F.col("d.lang").eqNullSafe(F.col("r.lang")) & F.col("d.source").eqNullSafe(F.col("r.source"))
    usual = F.lit(True)
    for ratio in RATIOS:
        usual &= F.col(ratio).between(F.col(f"{ratio}_low"), F.col(f"{ratio}_high"))
    return (measured.alias("d").join(ranges.alias("r"), same, "left")
            .select("doc_id", *MEASURES[:5], failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(True))).alias("kept"),
                    "d.lang", "d.source", *RATIOS))
