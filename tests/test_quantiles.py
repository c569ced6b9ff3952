"""Selected quantiles equal those of an ordinary exact percentile."""

import math
import random

import pytest
from pyspark.sql import functions as F

from nestwise.operators import quantiles

SHARES = [0.0, 0.1, 0.25, 0.33, 0.5, 0.66, 0.9, 1.0]


@pytest.mark.parametrize("limit", [20_000, 40])
def test_quantiles_equal_percentile(spark, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "LIMIT", limit)
    monkeypatch.setattr(quantiles, "ACCURACY", 200)
    rng = random.Random(1)
    rows = [(rng.gauss(0, 1), float(rng.choice([1, 1, 1, 2, 5])), 7.0, rng.choice([None, rng.random()]), None, rng.choice([0.0, rng.expovariate(1e-5)]))
            for _ in range(5000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f double").repartition(7)
    found = quantiles.exact_quantiles(df, dict.fromkeys("abcdef", SHARES))
    expected = df.agg(*[F.percentile(c, F.array(*map(F.lit, SHARES))).alias(c) for c in "abcdef"]).first()
    assert found.pop("e") == [None] * len(SHARES)
    assert found == {c: expected[c] for c in "abcdf"}


def test_few_and_odd_values(spark):
    df = spark.createDataFrame([(1.0, 3), (math.nan, 4), (None, None)], "x double, n int")
    assert quantiles.exact_quantiles(df, {"x": [0.5], "n": [0.25, 0.5]}) == {"x": [1.0], "n": [3.25, 3.5]}
    assert quantiles.exact_quantiles(df.limit(0), {"x": [0.5]}) == {"x": [None]}
