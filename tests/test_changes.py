"""Jobs follow their input: replaced files, absent logs, missing labels and extreme numbers."""

import shutil

from nestwise.operators.features import build_features
from nestwise.operators.summaries import exact_mean
from nestwise.plans import preparation, serving
from nestwise.plans.prepared import prepared


def test_replaced_listings_are_read_again(spark, data_root, tmp_path):
    for name in ("listings", "outlets"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    before = preparation.ingest_listings(spark, str(tmp_path)).count()
    half = spark.read.parquet(str(tmp_path / "listings.parquet")).where("row_id % 2 = 0").toPandas()
    half.to_parquet(tmp_path / "listings.parquet", coerce_timestamps="us")
    assert 0 < preparation.ingest_listings(spark, str(tmp_path)).count() < before


def test_absent_travel_log_is_empty(spark, tmp_path):
    assert serving.load_travel_times(spark, str(tmp_path)).collect() == []


def test_codes_do_not_depend_on_the_labels_present(spark, data_root):
    p = prepared(spark, f"{data_root}/sf0.001")
    features, codes = build_features(p.clean_listings().where("house_type <> '1BHK'"), p.clean_outlets())
    assert codes["house_type"] == ["1BHK", "2BHK", "PG"]
    assert {r.house_type: r.house_code for r in features.select("house_type", "house_code").distinct().collect()} == {"2BHK": 1, "PG": 2}


def test_means_take_any_number(spark):
    rows = [("a", 0.1), ("a", 0.2), ("a", None), ("b", 1e20), ("b", 0.0), ("c", 1e300), ("c", 0.0), ("d", 1 / 3), ("e", None)]
    found = spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_mean("x").alias("m"))
    assert {r.k: r.m for r in found.collect()} == {"a": 0.15, "b": 5e19, "c": 5e299, "d": 1 / 3, "e": None}
