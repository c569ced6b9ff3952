"""Tells people about better dwellings while listings and ranking requests stream in.

Each batch writes its new leaders, requests and changes of alerts to folders named by its
number, so a batch that is repeated after a restart replaces its own output.  Alerts of a
batch are compared with those of the batches before it: only new ones are written, and
those that a late listing has overtaken are withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestwise.operators import alerts as A
from nestwise.operators.cleaning import listing_reject_reason, normalize_listing_fields
from nestwise.operators.shortlist import read_requests
from nestwise.session import materialize
from nestwise.streaming.jobs import _batch_path, _run, _stream, stream_folder

CHANGES = "request_id long, row_id long, alerted_at timestamp, tcol double, score double, withdrawn boolean"


def standing(changes: DataFrame) -> DataFrame:
    """The alerts that were written and not withdrawn since; ``changes`` name their ``batch``."""
    last = F.max_by(F.struct("alerted_at", "tcol", "score", "withdrawn"), "batch").alias("last")
    return changes.groupBy("request_id", "row_id").agg(last).select("request_id", "row_id", "last.*").where("not withdrawn").drop("withdrawn")


def write_changes(spark: SparkSession, root: str, batch_id: int) -> None:
    """Write what the batch's own requests and leaders change in the alerts of all batches before it."""
    log = spark.read.parquet(f"{root}/requests")
    requests = log.groupBy(*[c for c in log.columns if c != "batch"]).agg(F.max("batch").alias("batch"))  # delivered again: still one
    leaders = spark.read.schema(f"{A.LEADERS}, batch long").parquet(f"{root}/leaders")
    place = ["city", "house_type"]
    new = leaders.where(F.col("batch") == batch_id).select(*place, F.lit(True).alias("touched")).distinct()
    asking = materialize(requests.join(new, place, "left").where((F.col("batch") == batch_id) | F.col("touched")).drop("batch", "touched"), "asking")
    now = materialize(A.alerts(asking, A.leaders(leaders.drop("batch"))), "alerts-now")
    before = standing(spark.read.schema(f"{CHANGES}, batch long").parquet(f"{root}/alerts").where(F.col("batch") < batch_id))
    before = before.join(asking.select("request_id"), "request_id", "left_semi")
    key = ["request_id", "row_id"]
    changes = now.join(before, key, "left_anti").withColumn("withdrawn", F.lit(False)).unionByName(
        before.join(now, key, "left_anti").withColumn("withdrawn", F.lit(True)))
    changes.write.mode("overwrite").parquet(_batch_path(f"{root}/alerts", batch_id))


def alert_better_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every new dwelling that suited a ranking request better than all those loaded before it."""
    root = f"{stream_folder(spark, base_dir, 'listings')}/{stream_folder(spark, base_dir, 'rank_requests').rsplit('/', 1)[1]}"
    accepted = normalize_listing_fields(_stream(spark, base_dir, "listings")).where(listing_reject_reason().isNull())
    requests = _stream(spark, base_dir, "rank_requests")
    arrived = A.offers(accepted).select(F.struct("*").alias("listing")).unionByName(requests.select(F.struct("*").alias("request")), True)
    spark.createDataFrame([], CHANGES).write.mode("ignore").parquet(_batch_path(f"{root}/alerts", -1))  # nothing before the first batch

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            A.leaders(batch.where("listing is not null").select("listing.*")).write.mode("overwrite").parquet(_batch_path(f"{root}/leaders", batch_id))
            read_requests(batch.where("request is not null").select("request.*").distinct(), ("requested_at",)).write.mode("overwrite") \
                .parquet(_batch_path(f"{root}/requests", batch_id))
        finally:
            batch.unpersist()
        write_changes(batch.sparkSession, root, batch_id)

    _run(arrived, f"{root}/_checkpoints/alerts", handle)
    found = standing(spark.read.schema(f"{CHANGES}, batch long").parquet(f"{root}/alerts"))
    position = F.row_number().over(Window.partitionBy("request_id").orderBy("alerted_at", "row_id"))  # records are few
    return found.select("request_id", position.alias("position"), "row_id", "alerted_at", "tcol", "score")
