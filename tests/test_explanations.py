"""Unknown search words, outliers explained, advice in hindsight and fair rents against plain versions."""

import math
from collections import defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from nestwise.ml.labels import exact_folds
from nestwise.ml.neighbours import nearest_among
from nestwise.operators.keywords import count_unknown_words
from nestwise.plans import search
from nestwise.plans.prepared import prepared


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_words_are_known_only_where_a_keyword_touches_them(spark):
    texts = [(1, "flats near techpark7park"), (2, "park flats flats"), (3, "अच्छा घर"), (4, ""), (5, None), (6, "abcd abc")]
    rows = count_unknown_words(spark.createDataFrame(texts, "search_id long, text string"), ["tech", "घर", "abc", "bcd", ""])
    assert {tuple(r) for r in rows.collect()} == {("flats", 2, 1), ("near", 1, 1), ("park", 2, 1), ("अच्छा", 1, 3)}
    assert count_unknown_words(spark.createDataFrame([(1, "a b")], "search_id long, text string"), []).count() == 2


def test_unknown_words_of_the_search_log(spark, base):
    keywords = {r.keyword for r in spark.read.parquet(f"{base}/vocabulary.parquet").collect()}
    found = defaultdict(set)
    for r in search.normalize_search_text(spark, base).collect():
        known = set()
        for k in keywords:
            at = r.text.find(k)
            while at >= 0:
                known.update(range(at, at + len(k)))
                at = r.text.find(k, at + 1)
        for m in regex.finditer(r"[\p{L}\p{M}]+", r.text):
            if known.isdisjoint(range(*m.span())):
                found[m.group()].add(r.search_id)
    order = sorted(found, key=lambda w: (-len(found[w]), w))
    assert order and sorted(tuple(r) for r in search.find_unknown_search_words(spark, base).collect()) == [
        (n, w, len(found[w]), min(found[w])) for n, w in enumerate(order, 1)]


def test_nearest_of_another_table(spark):
    rng = np.random.default_rng(5)
    others = np.concatenate([rng.normal(0, 1, (300, 3)), np.ones((40, 3)), rng.integers(3, 6, (80, 3))])
    asked = np.concatenate([rng.normal(0, 6, (60, 3)), np.ones((2, 3)), np.full((1, 3), 3.5)])
    table = lambda points, first: spark.createDataFrame([(first + n, p.tolist()) for n, p in enumerate(points)], "row_id long, z array<double>")
    distance = np.sqrt(sum((asked[:, None, a] - others[None, :, a]) ** 2 for a in range(3)))
    found = {r.row_id: (r.distance, r.nearest_id) for r in nearest_among(table(asked, 1000), table(others, 0), leaf_size=20).collect()}
    assert found == {1000 + n: (own.min(), own.argmin()) for n, own in enumerate(distance)}
    assert nearest_among(table(asked, 0), table(others[:0], 0)).count() == 0
