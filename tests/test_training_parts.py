"""Rows that models learn from are dealt evenly, whatever the joins before left behind."""

from pyspark.sql import functions as F

from nestwise.session import training_parts


def test_one_large_part_is_dealt_evenly(spark):
    rows = spark.range(1000).repartition(4, F.lit(1))
    dealt = training_parts(rows, "even", part=100)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == min(10, spark.sparkContext.defaultParallelism)
    assert max(sizes) - min(sizes) <= 1
    assert dealt.select("id").distinct().count() == 1000
