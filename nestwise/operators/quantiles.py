"""Exact quantiles of whole columns by selection over value ranges.

An ordinary exact percentile merges every different value of a column in one task.
Here a mergeable sketch gives, for each wanted quantile, a narrow range of values that
holds it.  One more pass counts the values below the range and those inside by value,
and only the latter are ranked.  While a range may hold more than ``LIMIT`` rows, it is
narrowed by another sketch of the rows inside it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 2_000  # a sketch errs by at most this part of its rows
LIMIT = 20_000  # rows of a range that are ranked


@dataclass
class Range:
    """Where the ``place``-th of ``rows`` values lies (a fraction lies between two neighbours)."""

    value: Column
    place: float
    rows: int  # inside the range, at most
    low: float = -math.inf
    high: float = math.inf
    skipped: int = 0  # values below the range

    def inside(self) -> Column:
        return self.value.between(F.lit(self.low), F.lit(self.high))

    def sketch(self) -> Column:
        """Values a safe distance before and after the wanted place; null where the range must stay open."""
        slack = 2 * self.rows / ACCURACY + 2
        share = lambda place: min(1.0, max(0.0, place / max(self.rows, 1)))
        own = self.place - self.skipped
        return F.percentile_approx(F.when(self.inside(), self.value), [share(own - slack), share(own + 1 + slack)], ACCURACY)

    def narrow(self, borders: list[float]) -> None:
        slack = 2 * self.rows / ACCURACY + 2
        own = self.place - self.skipped
        if own - slack > 0:
            self.low = borders[0]
        if own + 1 + slack < self.rows:
            self.high = borders[1]


def exact_quantiles(df: DataFrame, wanted: dict[str, list[float]]) -> dict[str, list[float | None]]:
    """The quantiles of each column in ``wanted``, interpolated linearly like those of ``percentile``.

    Nulls and NaN are left out; a column without other values gives None.
    """
    names = list(wanted)
    numbers = {c: F.nullif(F.col(c).cast("double"), F.lit(math.nan)) for c in names}
    counts = df.agg(*[F.count(v) for v in numbers.values()]).first()
    ranges = {(c, q): Range(numbers[c], (n - 1) * q, n) for c, n in zip(names, counts) if n for q in wanted[c]}
    while large := [r for r in ranges.values() if r.rows > LIMIT]:
        for own, borders in zip(large, df.agg(*[r.sketch() for r in large]).first()):
            own.narrow(borders)
        sizes = df.agg(*[F.count_if(f) for r in large for f in (r.value < r.low, r.inside())]).first()
        for own, below, rows in zip(large, sizes[::2], sizes[1::2]):
            narrowed = rows < own.rows
            own.skipped, own.rows = below, rows
            if not narrowed or own.low == own.high:
                own.rows = min(rows, LIMIT)  # copies of few values, which are counted and not listed
    found = ranked_values(df, list(ranges.values())) if ranges else []
    values = dict(zip(ranges, found))
    return {c: [values.get((c, q)) for q in wanted[c]] for c in names}


def ranked_values(df: DataFrame, ranges: list[Range]) -> list[float]:
    """The value at the place of each range, from the counts of the values inside."""
    listed = F.filter(F.array(*[F.struct(F.lit(n).alias("n"), F.when(r.inside(), r.value).alias("value")) for n, r in enumerate(ranges)]),
                      lambda v: v["value"].isNotNull())
    counted = df.select(F.inline(listed)).groupBy("n", "value").count().collect()
    out = []
    for n, own in enumerate(ranges):
        lower, upper = math.floor(own.place), math.ceil(own.place)
        place, at = own.skipped, {}
        for value, count in sorted(((r["value"], r["count"]) for r in counted if r["n"] == n)):
            at |= {wish: value for wish in (lower, upper) if place <= wish < place + count}
            place += count
        a, b = at[lower], at[upper]
        out.append(a if a == b or lower == upper else (upper - own.place) * a + (own.place - lower) * b)
    return out
