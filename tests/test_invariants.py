"""Invariants of jobs without exact reference SQL, on the smallest table set."""

import os

from pyspark.sql import functions as F

from nestwise.ml.labels import split_sides
from nestwise.plans import models, serving


def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_split_is_exact_and_repeatable(spark, data_root):
    rows = [(i, i % 3) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "row_id long, house_code int")
    a = split_sides(df).collect()
    b = split_sides(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for code in range(3):
        n = sum(1 for r in a if r.house_code == code)
        t = sum(1 for r in a if r.house_code == code and r.side == "test")
        assert abs(t - round(0.2 * n)) <= 1


def test_ranks_are_dense_and_scores_bounded(spark, data_root):
    r = serving.rank_areas(spark, base(data_root))
    g = r.groupBy("request_id").agg(F.count("*").alias("n"), F.max("rank").alias("m"), F.min("rank").alias("lo"))
    assert g.where((F.col("n") != F.col("m")) | (F.col("lo") != 1)).count() == 0
    assert r.where((F.col("score") < 0) | (F.col("score") > 100)).count() == 0


def test_segments_cover_all_listings(spark, data_root):
    prof = models.segment_profiles(spark, base(data_root)).collect()
    feats = serving.prepared(spark, base(data_root)).features().count()
    assert sum(p.listings for p in prof) == feats
    assert {p.cluster_name for p in prof} == {"Budget-friendly", "Balanced", "Premium"}


def test_rent_model_selects_one(spark, data_root):
    rows = models.train_rent_model(spark, base(data_root)).collect()
    assert sum(1 for r in rows if r.selected) == 1
    imp = models.feature_importance(spark, base(data_root)).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-6 and len(imp) == 19


def test_class_distribution_includes_empty_classes(spark, data_root):
    d = models.class_distribution(spark, base(data_root)).collect()
    assert len(d) == 6
