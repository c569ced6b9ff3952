"""Document fingerprints: the ``size`` smallest distinct hashes of a text's word shingles.

A fingerprint is a sorted array of 64-bit hashes.  Fingerprints of the parts of a
document, or of many documents, merge into that of the whole, and estimate
resemblance, containment and the number of distinct shingles without the texts.
Everything here is a column expression of built-in functions.

Defined results: a null or empty text has an empty fingerprint; a text with fewer
words than a shingle has a single shingle of all its words; two empty fingerprints
resemble each other fully, an empty and a filled one not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 128
WORDS = 5
BLANKS = r"[\x20\x09-\x0D]+"


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The bottom-``size`` sketch of the word shingles of ``text``."""
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")

    def hashes(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(tokens) - words)
        shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + n) for n in range(words)]))
        short = F.when(F.size(tokens) > 0, F.array(F.xxhash64(F.array_join(tokens, " ")))).otherwise(
            F.array().cast("array<bigint>"))
        return F.when(F.size(tokens) >= words, shingles).otherwise(short)

    # transform over a one-element array names the token list, so that it is computed once
    found = F.transform(F.array(tokens), hashes)[0]
    return F.slice(F.sort_array(F.array_distinct(found)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_parts(parts: DataFrame, keys: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each key, merged from those of its parts.

    Hashes are ranked within each key after equal ones are gone, so no task
    holds all parts of a large key at once.
    """
    from pyspark.sql import Window
    hashes = parts.select(*keys, F.explode(column).alias("shingle_hash")).distinct()
    ranked = hashes.withColumn("shingle_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("shingle_hash")))
    return (ranked.where(F.col("shingle_rank") <= size).groupBy(*keys)
            .agg(F.sort_array(F.collect_list("shingle_hash")).alias(column)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of shingles that two texts have in common, of all that either has (0 to 1)."""
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while they are fewer than ``size``."""
    span = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / span)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too (0 to 1)."""
    together = distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, size) * together / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string of 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
