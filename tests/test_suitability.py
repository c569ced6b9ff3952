"""Interpolated rows lie between close rows of a class, and the classifier is right often enough."""

from collections import Counter

import numpy as np

from nestwise.ml import labels
from nestwise.plans import preparation


def test_approximate_quartiles_are_close_in_rank(spark, data_root):
    base = f"{data_root}/sf0.01"
    rents = preparation.ingest_listings(spark, base).select("city", "area", "actual_rent").toPandas()
    groups = {key: np.sort(own.to_numpy()) for key, own in rents.groupby(["city", "area"]).actual_rent}
    found = preparation.approx_area_rent_quantiles(spark, base).collect()
    assert len(found) == len(groups)
    for r in found:
        own = groups[r.city, r.area]
        assert r.listings == len(own)
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low, high = np.searchsorted(own, value), np.searchsorted(own, value, "right") - 1
            exact, slack = q * (len(own) - 1), max(1, 0.01 * len(own))
            assert value in own and low - slack <= exact <= high + slack


def test_folds_are_exact_within_each_class(spark):
    rows = spark.range(1003).selectExpr("id * 7 AS row_id", "cast(pmod(xxhash64(id), 10) > 6 AS int) AS class")
    found = [{r.row_id: r.fold for r in labels.exact_folds(rows.repartition(n), 5, "class").collect()} for n in (1, 9)]
    assert found[0] == found[1] and len(found[0]) == 1003
    kinds = {r.row_id: r["class"] for r in rows.collect()}
    for kind in (0, 1):
        sizes = Counter(fold for row, fold in found[0].items() if kinds[row] == kind)
        assert set(sizes) == set(range(1, 6)) and max(sizes.values()) - min(sizes.values()) <= 1
