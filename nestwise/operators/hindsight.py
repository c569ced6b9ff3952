"""Looks back at the advice that ranking requests got from the listings known at their time.

The summary of an area changes with every listing, so each request needs its own.  Sums
over listings are kept by day: a request takes the sums of all days before its own and
adds the listings of its day that came before it.  So no task sorts more than one day of an area.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestwise.functions.scoring import PRESETS
from nestwise.operators.ranking import candidate_areas, over_budget, rank_scored, request_parameters, score_candidates
from nestwise.operators.summaries import SUMMARY_KEYS
from nestwise.session import materialize

MEASURES = ["avg_meal_price", "distance_km", "safety_score", "actual_rent"]
DAY = 86_400_000_000  # microseconds


def summands(measure: str) -> dict[str, Column]:
    """What adds up to a mean: exact decimals, and ordinary numbers for values that decimals can't state."""
    value = F.col(measure).cast("double")
    exact = value.try_cast("decimal(27,12)")
    inexact = value.isNotNull() & ~F.coalesce(exact.cast("double") == value, F.lit(False))
    return {f"{measure}_count": value.isNotNull().cast("long"), f"{measure}_inexact": inexact.cast("long"),
            f"{measure}_exact": exact, f"{measure}_sum": value}


def mean(measure: str) -> Column:
    exact = F.when(F.col(f"{measure}_inexact") == 0, F.col(f"{measure}_exact").cast("double"))
    return F.try_divide(F.coalesce(exact, F.col(f"{measure}_sum")), F.col(f"{measure}_count").cast("double"))


def summaries_at(asked: DataFrame, listings: DataFrame) -> DataFrame:
    """``asked`` (request_id, at, and the keys of an area summary) with ``known`` listings and their means at that time.

    ``listings`` have the same keys, the measures and ``ingested_at``; one that came at the very time counts.
    """
    parts = {name: column for m in MEASURES for name, column in summands(m).items()} | {"known": F.lit(1).cast("long")}
    loaded = listings.select(*SUMMARY_KEYS, F.col("ingested_at").alias("at"), *[c.alias(name) for name, c in parts.items()])
    events = materialize(loaded.unionByName(asked.select("request_id", "at", *SUMMARY_KEYS), True)
                         .withColumn("day", F.floor(F.unix_micros("at") / DAY)), "hindsight-events")
    days = events.groupBy(*SUMMARY_KEYS, "day").agg(*[F.sum(name).alias(name) for name in parts])
    earlier = Window.partitionBy(*SUMMARY_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(*SUMMARY_KEYS, "day", *[F.sum(name).over(earlier).alias(f"{name}_before") for name in parts])
    so_far = Window.partitionBy(*SUMMARY_KEYS, "day").orderBy("at")  # includes all rows of the same time
    inside = events.select("request_id", *SUMMARY_KEYS, "day", *[F.sum(name).over(so_far).alias(name) for name in parts])
    both = inside.where("request_id is not null").join(opening, [*SUMMARY_KEYS, "day"])

    def total(name: str) -> Column:
        kind = "decimal(37,12)" if name.endswith("_exact") else "double" if name.endswith("_sum") else "long"
        return F.coalesce(name, F.lit(0)).cast(kind) + F.coalesce(f"{name}_before", F.lit(0)).cast(kind)

    totals = both.select("request_id", *SUMMARY_KEYS, *[total(name).alias(name) for name in parts])
    return totals.select("request_id", *SUMMARY_KEYS, "known", *[mean(m).alias(m) for m in MEASURES])


def outdated_advice(requests: DataFrame, listings: DataFrame, summary: DataFrame) -> DataFrame:
    """The first-ranked area of every request at its own time and today, and what became of the earlier one."""
    preset = PRESETS["web"]
    params = request_parameters(requests, preset, ("requested_at",))
    today = materialize(candidate_areas(params, summary.select(*SUMMARY_KEYS, "listing_count", *MEASURES)), "candidates")
    at_request = summaries_at(today.select("request_id", F.col("requested_at").alias("at"), *SUMMARY_KEYS), listings)
    past = today.join(at_request.where("known > 0").select("request_id", *SUMMARY_KEYS, "known", *[F.col(m).alias(f"past_{m}") for m in MEASURES]),
                      ["request_id", *SUMMARY_KEYS])
    # an area without new listings keeps its means to the last digit
    past = past.withColumns({m: F.when(F.col("known") == F.col("listing_count"), F.col(m)).otherwise(F.col(f"past_{m}")) for m in MEASURES})

    costed = score_candidates(today, replace(preset, budget_gate=None), "actual_rent")
    ranked = materialize(rank_scored(costed.where(~over_budget(F.col("tcol"), preset))).select("request_id", "area", "work_location", "rank"), "ranked-today")
    now = ranked.where("rank = 1").select("request_id", F.col("area").alias("area_now"), F.col("work_location").alias("work_location_now"))
    then = rank_scored(score_candidates(past, preset, "actual_rent")).where("rank = 1").select(
        "request_id", "area", "work_location", F.col("tcol").alias("tcol_then"))
    place = ["request_id", "area", "work_location"]
    then = then.join(costed.select(*place, F.col("tcol").alias("tcol_now")), place).join(ranked.withColumnRenamed("rank", "rank_now"), place, "left")
    same = F.col("area").eqNullSafe(F.col("area_now")) & F.col("work_location").eqNullSafe(F.col("work_location_now"))
    return requests.select("request_id").join(then, "request_id", "left").join(now, "request_id", "left").select(
        "request_id", F.col("area").alias("area_then"), F.col("work_location").alias("work_location_then"), "area_now", "work_location_now",
        (~same).alias("outdated"), F.col("rank_now").cast("int").alias("rank_now"), "tcol_then", "tcol_now")
