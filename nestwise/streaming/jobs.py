"""Streaming jobs over arriving listings, searches, travel log rows and ranking requests.

Every job reads its source with ``readStream``, does its per-batch work in
``foreachBatch`` and writes each batch's output under a folder named by the
batch id, overwriting it.  A batch replayed after a restart therefore replaces
its own output instead of adding to it.  Each job has one fixed folder for its
input under the shared checkpoint folder, so a later run, also of a new session,
goes on where the last one stopped and reads only files that arrived since.  Merges are written so that replaying or reordering batches gives
the same final table: keep-smallest de-duplication, min-by upserts and
latest-batch-per-key summaries.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from nestwise.operators.cleaning import CLEAN_LISTING_COLUMNS, dedup_keep_smallest, listing_reject_reason, \
    normalize_listing_fields
from nestwise.operators.common import first_by_order
from nestwise.operators.summaries import exact_mean
from nestwise.operators import ranking
from nestwise.operators.text import Vocabulary, enrich_search_log
from nestwise.operators.travel import resolve_travel_log
from nestwise.plans.prepared import prepared
from nestwise.session import checkpoint_root
from nestwise.sources.tables import SCHEMAS, read_raw, table_path, table_states


BATCH_BYTES = 1 << 30  # of files that one batch reads


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Files of a table as they arrive; those that wait are read together, as every batch also looks back at earlier ones."""
    # The source watches a glob so a table stored as one file or as a folder of files both work.
    path = table_path(base_dir, name)
    return spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES) \
        .parquet(path[:-1] + "[" + path[-1] + "]")


def _run(query_df: DataFrame, checkpoint: str, handler) -> None:
    q = query_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler) \
        .trigger(availableNow=True).start()
    q.awaitTermination()


def stream_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """The folder that holds the output and progress of the stream over table ``name`` of ``base_dir``.

    Files that arrive in the table's folder continue a stream.  A table that is a single file
    can't grow; when it is replaced, a new stream starts.
    """
    place = os.path.abspath(base_dir) if "://" not in base_dir else base_dir.rstrip("/")
    state, = table_states(spark, base_dir, (name,))
    source = repr((place, state if state and state[0] else None))
    return f"{checkpoint_root(spark)}/nestwise-streams/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


# Listings -------------------------------------------------------------------------

def run_listing_ingest(spark: SparkSession, base_dir: str, out_root: str) -> None:
    """Stream listings: quarantine rejects, append accepted rows, refresh touched summary groups."""
    typed = normalize_listing_fields(_stream(spark, base_dir, "listings")).withColumn("reason", listing_reject_reason())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNotNull()).write.mode("overwrite") \
                .parquet(_batch_path(f"{out_root}/quarantine", batch_id))
            accepted = batch.where(F.col("reason").isNull()).select(*CLEAN_LISTING_COLUMNS)
            accepted.write.mode("overwrite").partitionBy("city").parquet(_batch_path(f"{out_root}/accepted", batch_id))
            touched = accepted.select("city", "area", "work_location").distinct()
            refresh_summary_groups(spark, out_root, touched, batch_id)
        finally:
            batch.unpersist()

    _run(typed, f"{out_root}/_checkpoints/listings", handle)


def accepted_listings(spark: SparkSession, out_root: str, groups: DataFrame | None = None) -> DataFrame:
    """The accepted listing log with copies merged: the smallest row_id of each content remains.

    With ``groups`` (city, area, work_location), only their listings are read; copies lie in the same group.
    """
    typed = normalize_listing_fields(spark.createDataFrame([], SCHEMAS["listings"])).select(*CLEAN_LISTING_COLUMNS)
    log = spark.read.schema(typed.schema).parquet(f"{out_root}/accepted")  # there may be no accepted row yet
    if groups is not None:
        log = log.join(groups, groups.columns, "left_semi")
    return dedup_keep_smallest(log.select(*CLEAN_LISTING_COLUMNS), "row_id", ignore=["listed_at"], carry=["listed_at"]) \
        .select(*CLEAN_LISTING_COLUMNS)


def stream_summary_aggregate(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city", "area", "work_location").agg(
        F.count(F.lit(1)).alias("listings"),
        exact_mean("actual_rent").alias("mean_rent"),
        exact_mean("avg_meal_price").alias("mean_meal_price"),
        exact_mean("distance_km").alias("mean_distance_km"),
        exact_mean("actual_safety_score").alias("mean_safety"),
        F.max("listed_at").alias("last_listed_at"),
    )


def refresh_summary_groups(spark: SparkSession, out_root: str, touched: DataFrame, batch_id: int) -> None:
    """Recompute the summary rows of the groups a batch touched, from the merged log."""
    stream_summary_aggregate(accepted_listings(spark, out_root, touched)).withColumn("batch_id", F.lit(batch_id).cast("long")) \
        .write.mode("overwrite").parquet(_batch_path(f"{out_root}/summary_updates", batch_id))


def current_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Latest summary row per group across all batch updates."""
    upd = spark.read.parquet(f"{out_root}/summary_updates").drop("batch")
    cols = ["listings", "mean_rent", "mean_meal_price", "mean_distance_km", "mean_safety", "last_listed_at"]
    latest = first_by_order(upd, ["city", "area", "work_location"], [(-F.col("batch_id"))], cols)
    return latest


def _listing_run(spark: SparkSession, base_dir: str) -> str:
    root = stream_folder(spark, base_dir, "listings")
    run_listing_ingest(spark, base_dir, root)
    return root


def stream_listing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings ingested as a stream: validated, normalised and de-duplicated (no outlier stage)."""
    return accepted_listings(spark, _listing_run(spark, base_dir))


def stream_area_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-group counts and average costs kept current while listings stream in."""
    return current_summary(spark, _listing_run(spark, base_dir)).select(
        "city", "area", "work_location", "listings", "mean_rent", "mean_meal_price", "mean_distance_km",
        "mean_safety", "last_listed_at")


# Searches -------------------------------------------------------------------------

def stream_search_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches parsed as they arrive, redelivered copies dropped, routed per intent."""
    root = stream_folder(spark, base_dir, "searches")
    vocab, coords = Vocabulary(read_raw(spark, base_dir, "vocabulary")), read_raw(spark, base_dir, "area_coords")
    # Every seen search_id stays in the state, so that a late copy is dropped; the store keeps it on disk.
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    spark.conf.set(store, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = enrich_search_log(batch, vocab, coords)
        parsed.select("search_id", "searched_at", "lang", "intent", "budget", "city", "area") \
            .withColumn("route", F.col("intent")) \
            .write.mode("overwrite").partitionBy("route").parquet(_batch_path(f"{root}/routed", batch_id))

    try:
        _run(_stream(spark, base_dir, "searches").dropDuplicates(["search_id"]), f"{root}/_checkpoints/searches", handle)
    finally:
        spark.conf.set(store, before)
    return spark.read.parquet(f"{root}/routed").select(
        "search_id", "searched_at", "lang", "intent", "budget", "city", "area")


# Travel times ---------------------------------------------------------------------

def stream_travel_time_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resolved travel table maintained while log rows arrive (earliest record wins)."""
    root = stream_folder(spark, base_dir, "travel_times")

    def handle(batch: DataFrame, batch_id: int) -> None:
        resolve_travel_log(batch).write.mode("overwrite").parquet(_batch_path(f"{root}/upserts", batch_id))

    _run(_stream(spark, base_dir, "travel_times"), f"{root}/_checkpoints/travel", handle)
    upserts = spark.read.parquet(f"{root}/upserts").drop("batch")
    # Merging per-batch winners with the same rule gives the rule's winner over all rows.
    return resolve_travel_log(upserts)


# Ranking requests -----------------------------------------------------------------

def stream_rank_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranking requests answered as they arrive against the area summary of that time."""
    root = stream_folder(spark, base_dir, "rank_requests")
    summary = prepared(spark, base_dir).summary()

    def handle(batch: DataFrame, batch_id: int) -> None:
        ranking.rank_areas(batch, summary).write.mode("overwrite").parquet(_batch_path(f"{root}/ranked", batch_id))

    _run(_stream(spark, base_dir, "rank_requests"), f"{root}/_checkpoints/rank", handle)
    return spark.read.parquet(f"{root}/ranked").select("request_id", "rank", "area", "work_location", "tcol",
                                                       "score", "label")
