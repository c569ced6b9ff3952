"""Streams go on after a stop, models are found again, and parsed pairs replace form fields."""

import shutil

import pyarrow.parquet as pq
import pytest
from nestwise.operators.comparison import comparison_sets
from nestwise.plans import serving
from nestwise.plans.prepared import prepared
from nestwise.streaming import jobs
from tests.helpers import same_rows


def arrive(spark, data_root, folder, name, key, n, late=None):
    """Adds the ``n``-th third of a table as a new file, with some rows of an earlier third once more."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    part = rows.where(f"pmod(xxhash64({key}), 3) = {n}")
    if late is not None:
        part = part.unionByName(late(rows.where(f"pmod(xxhash64({key}), 3) = {n - 1}")))
    pq.write_table(part.toArrow(), folder / f"{name}.parquet" / f"{n}.parquet", coerce_timestamps="us")


def whole(spark, folder, name, target):
    """The same rows as one table that has been there from the start."""
    target.mkdir(parents=True)
    spark.read.parquet(str(folder / f"{name}.parquet")).write.parquet(str(target / f"{name}.parquet"))


def test_listing_stream_goes_on_and_merges_late_copies(spark, data_root, tmp_path):
    live, once = tmp_path / "live", tmp_path / "once"
    (live / "listings.parquet").mkdir(parents=True)
    copies = lambda rows: rows.limit(40).selectExpr("row_id + 9000000000000000 AS row_id", "* EXCEPT (row_id)")
    for n in range(3):
        arrive(spark, data_root, live, "listings", "row_id", n, copies if n else None)
        found = jobs.stream_area_summary(spark, str(live)).collect()
        whole(spark, live, "listings", once / str(n))
        ok, message = same_rows(map(tuple, found), map(tuple, jobs.stream_area_summary(spark, str(once / str(n))).collect()))
        assert ok, message
    batches = spark.read.parquet(f"{jobs.stream_folder(spark, str(live), 'listings')}/summary_updates").select("batch_id").distinct().count()
    assert batches == 3  # each file was read once
    listings = jobs.stream_listing_ingest(spark, str(live))
    assert listings.count() == prepared(spark, str(once / "2")).deduped_listings().count()
    assert listings.where("row_id > 9000000000000000").count() == 0


@pytest.mark.parametrize("job, name, key, written", [
    (jobs.stream_area_summary, "listings", "row_id", "summary_updates"),
    (jobs.stream_search_routing, "searches", "search_id", "routed"),
    (jobs.stream_rank_requests, "rank_requests", "request_id", "ranked"),
])
def test_waiting_files_are_read_together(spark, data_root, tmp_path, job, name, key, written):
    (tmp_path / f"{name}.parquet").mkdir()
    for other in {"listings", "outlets", "vocabulary", "area_coords"} - {name}:
        shutil.copyfile(f"{data_root}/sf0.001/{other}.parquet", tmp_path / f"{other}.parquet")
    for n in range(3):
        arrive(spark, data_root, tmp_path, name, key, n)
    ok, message = same_rows(map(tuple, job(spark, str(tmp_path)).collect()), map(tuple, job(spark, f"{data_root}/sf0.001").collect()))
    assert ok, message
    root = jobs.stream_folder(spark, str(tmp_path), name)
    assert spark.read.parquet(f"{root}/{written}").select("batch").distinct().count() == 1


def test_searches_delivered_again_after_a_restart_are_dropped(spark, data_root, tmp_path):
    (tmp_path / "searches.parquet").mkdir()
    for name in ("vocabulary", "area_coords"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    for n in range(2):
        arrive(spark, data_root, tmp_path, "searches", "search_id", n, (lambda rows: rows) if n else None)
        found = jobs.stream_search_routing(spark, str(tmp_path))
        ids = spark.read.parquet(str(tmp_path / "searches.parquet")).select("search_id").distinct().count()
        assert found.count() == found.select("search_id").distinct().count() == ids


def test_travel_times_and_requests_arrive_in_parts(spark, data_root, tmp_path):
    for name, key in (("travel_times", "origin"), ("rank_requests", "request_id")):
        (tmp_path / f"{name}.parquet").mkdir()
    for name in ("listings", "outlets"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    for n in range(3):
        arrive(spark, data_root, tmp_path, "travel_times", "recorded_at", n)
        arrive(spark, data_root, tmp_path, "rank_requests", "request_id", n)
        times, ranked = jobs.stream_travel_time_upserts(spark, str(tmp_path)), jobs.stream_rank_requests(spark, str(tmp_path))
        times.count(), ranked.count()
    base = f"{data_root}/sf0.001"
    ok, message = same_rows(map(tuple, times.collect()), map(tuple, serving.load_travel_times(spark, base).collect()))
    assert ok, message
    same = serving.rank_areas(spark, base).select(*ranked.columns)
    ok, message = same_rows(map(tuple, ranked.collect()), map(tuple, same.collect()))
    assert ok, message


def test_parsed_pair_replaces_current_area_and_targets(spark):
    known = spark.createDataFrame([("c", a) for a in ("a1", "a2", "a3", "a4")] + [("d", "a9")], "city string, area string")
    requests = spark.createDataFrame([(n, " C", "A1", ["A2", "a3 ", "a2", "a1", "zz"]) for n in range(4)] + [(4, "c", None, None), (5, None, "a1", ["a2"])],
                                     "request_id long, city string, current_area string, target_areas array<string>")
    pairs = spark.createDataFrame([(0, "A3", "a4"), (1, None, "a4"), (2, "a2", None), (3, None, None)], "request_id long, area_a string, area_b string")
    found = {}
    for r in comparison_sets(requests, known, pairs).orderBy("request_id", "position").collect():
        found.setdefault(r.request_id, []).append(r.area.upper() if r.is_current else r.area)
    assert found == {0: ["A3", "a4"], 1: ["A1", "a4"], 2: ["A2", "a3", "a1"], 3: ["A1", "a2", "a3", "a2"], 4: ["a1", "a2"]}
