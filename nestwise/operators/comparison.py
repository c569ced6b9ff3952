"""Side-by-side comparison of a current area and target areas, per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestwise.functions.columns import norm_key, round_even
from nestwise.functions.scoring import (
    WEB, affordability, budget_fit_label, clamp_safety, commute_score, food_score, suitability_label,
    weighted_score,
)
from nestwise.operators.common import first_by_order
from nestwise.operators.features import commute_cost_expr

# Fixed priority weights of a comparison: budget, safety, commute, food.
COMPARE_WEIGHTS = (3, 3, 2, 2)
COMPARE_MEALS = 60
DEFAULT_BUDGET = 20000


def comparison_sets(requests: DataFrame, summary: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Ordered areas each comparison request compares.

    ``pairs`` (request_id, area_a, area_b) holds two areas parsed from free text:
    the first replaces the current area, the second all targets; a missing one
    replaces nothing.  Returns (request_id, city, position, area, is_current).
    """
    known = summary.select("city", "area").where(F.col("area").isNotNull()).distinct()
    r = requests.select("request_id", norm_key(F.col("city")).alias("city"),
                        norm_key(F.col("current_area")).alias("current"), "target_areas")
    if pairs is not None:
        parsed = pairs.select("request_id", norm_key(F.col("area_a")).alias("__pa"), norm_key(F.col("area_b")).alias("__pb"))
        r = r.join(parsed, "request_id", "left").withColumns({
            "current": F.coalesce("__pa", "current"),
            "target_areas": F.when(F.col("__pb").isNotNull(), F.array("__pb")).otherwise(F.col("target_areas")),
        }).drop("__pa", "__pb")
    targets = F.transform(F.coalesce(F.col("target_areas"), F.array().cast("array<string>")), lambda t: norm_key(t))
    r = r.withColumn("targets", targets)
    # Defaults: the first two known areas of the city other than the current one.
    per_city = known.groupBy("city").agg(F.array_sort(F.collect_list("area")).alias("__known"))
    r = r.join(per_city, "city", "left").withColumn("__known", F.coalesce("__known", F.array().cast("array<string>")))
    defaults = F.slice(F.filter(F.col("__known"), lambda a: ~F.coalesce(a == F.col("current"), F.lit(False))), 1, 2)
    r = r.withColumn("targets", F.when(F.size("targets") == 0, defaults).otherwise(F.col("targets")))
    entries = F.concat(
        F.array(F.struct(F.col("current").alias("area"), F.lit(True).alias("is_current"))),
        F.transform("targets", lambda t: F.struct(t.alias("area"), F.lit(False).alias("is_current"))),
    )
    kept = F.filter(entries, lambda e: F.array_contains(F.col("__known"), e["area"])
                    & (e["is_current"] | ~F.coalesce(e["area"] == F.col("current"), F.lit(False))))
    out = r.select("request_id", "city", F.posexplode(kept).alias("p", "e"))
    return out.select("request_id", "city", (F.col("p") + 1).cast("int").alias("position"),
                      F.col("e.area").alias("area"), F.col("e.is_current").alias("is_current"))


def representative_rows(summary: DataFrame) -> DataFrame:
    """One summary row per (city, area): the one with the alphabetically first work location."""
    cols = ["work_location", "actual_rent", "avg_meal_price", "distance_km", "safety_score"]
    return first_by_order(summary, ["city", "area"], ["work_location"], cols)


def compare_areas(sets: DataFrame, requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Cost and score each compared area with fixed weights.

    Returns the contract columns plus unrounded ``rent_raw``/``tcol_raw`` and
    ``city``/``budget`` for downstream summaries.
    """
    rep = representative_rows(summary)
    budget = requests.select("request_id", F.coalesce(F.col("monthly_budget"), F.lit(DEFAULT_BUDGET)).alias("budget"))
    j = sets.join(rep, ["city", "area"], "inner").join(budget, "request_id", "left")
    food = F.col("avg_meal_price") * F.lit(float(COMPARE_MEALS))
    j = j.withColumns({"rent_raw": F.col("actual_rent"), "food_raw": food,
                       "commute_raw": commute_cost_expr(F.col("distance_km"))})
    j = j.withColumn("tcol_raw", F.col("rent_raw") + F.col("food_raw") + F.col("commute_raw"))
    parts = [affordability(F.col("tcol_raw"), F.col("budget"), WEB), clamp_safety(F.col("safety_score")),
             commute_score(F.col("commute_raw"), WEB), food_score(F.col("food_raw"), WEB)]
    score = weighted_score(parts, [F.lit(w) for w in COMPARE_WEIGHTS])
    j = j.withColumn("raw_score", score)
    return j.select(
        "request_id", "position", "area", "is_current",
        round_even(F.col("rent_raw"), 0).alias("rent"), round_even(F.col("food_raw"), 0).alias("food"),
        round_even(F.col("commute_raw"), 0).alias("commute"), round_even(F.col("tcol_raw"), 0).alias("tcol"),
        round_even(F.col("safety_score"), 2).alias("safety"), round_even(F.col("raw_score"), 2).alias("score"),
        suitability_label(F.col("raw_score")).alias("label"),
        "city", "budget", "rent_raw", "tcol_raw",
    )


def comparison_profile(compared: DataFrame) -> DataFrame:
    """Each compared area scored against the dearest one of its request, per component."""
    w = Window.partitionBy("request_id")

    def score(c):
        return round_even(F.lit(100.0) - F.lit(100.0) * F.col(c) / F.greatest(F.max(c).over(w), F.lit(1.0)), 1)

    return compared.select(
        "request_id", "position",
        score("rent").alias("rent_score"), score("food").alias("food_score"),
        score("commute").alias("commute_score"), score("tcol").alias("tcol_score"),
        round_even(round_even(F.col("safety"), 2), 1).alias("safety_score"),
    )


def rent_delta(compared: DataFrame) -> DataFrame:
    """Rent difference of a single target against the current area, or the number compared."""
    g = compared.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("compared"),
        F.max(F.when(F.col("is_current"), F.col("rent_raw"))).alias("cur"),
        F.max(F.when(~F.col("is_current"), F.col("rent_raw"))).alias("tgt"),
        F.count_if(F.col("is_current")).alias("n_cur"),
    )
    pair = (F.col("compared") == 2) & (F.col("n_cur") == 1)
    diff = F.col("tgt") - F.col("cur")
    verdict = F.when(diff > 0, F.lit("higher")).when(diff < 0, F.lit("saves")).when(diff == 0, F.lit("similar"))
    return g.select("request_id", "compared",
                    F.when(pair, round_even(diff, 0)).alias("delta"),
                    F.when(pair, verdict).alias("verdict"))


def food_snapshot(sets: DataFrame, outlets: DataFrame) -> DataFrame:
    """Outlet count, mean price and mean rating of every compared area (0, 0, 0 without outlets)."""
    per_area = outlets.groupBy("city", "area").agg(
        F.count(F.lit(1)).alias("outlets"), F.avg("avg_meal_price").alias("mp"), F.avg("rating").alias("mr"))
    j = sets.join(per_area, ["city", "area"], "left")
    has = F.col("outlets").isNotNull()
    return j.select(
        "request_id", "position",
        F.coalesce(F.col("outlets"), F.lit(0)).cast("long").alias("outlets"),
        F.when(has, round_even(F.col("mp"), 2)).otherwise(F.lit(0.0)).alias("mean_price"),
        F.when(has, round_even(F.col("mr"), 2)).otherwise(F.lit(0.0)).alias("mean_rating"),
    )


def budget_fit_labels(compared: DataFrame) -> DataFrame:
    """Label each compared area by unrounded total cost against the budget alone."""
    ratio = F.col("tcol_raw") / F.greatest(F.col("budget").cast("double"), F.lit(1.0))
    return compared.select("request_id", "position", ratio.alias("ratio"),
                           budget_fit_label(F.col("tcol_raw"), F.col("budget")).alias("label"))


def compare_areas_dashboard(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Current area and one target, each represented by its smallest-row_id listing."""
    first_listing = first_by_order(
        features, ["city", "area"], ["row_id"], ["row_id", "actual_rent", "monthly_food_cost", "commute_cost"])
    areas = features.select("city", "area").distinct() \
        .groupBy("city").agg(F.array_sort(F.collect_list("area")).alias("__known"))
    r = requests.select("request_id", norm_key(F.col("city")).alias("city"),
                        norm_key(F.col("current_area")).alias("current"),
                        norm_key(F.try_element_at(F.col("target_areas"), F.lit(1))).alias("target"),
                        F.size(F.coalesce(F.col("target_areas"), F.array().cast("array<string>"))).alias("__nt"),
                        F.coalesce(F.col("monthly_budget"), F.lit(DEFAULT_BUDGET)).alias("budget"))
    r = r.join(areas, "city", "inner").where(F.array_contains("__known", F.col("current")))
    default = F.try_element_at(F.filter("__known", lambda a: a != F.col("current")), F.lit(1))
    r = r.withColumn("target", F.when(F.col("__nt") == 0, default).otherwise(F.col("target")))
    entries = F.array(F.struct(F.lit(1).alias("position"), F.col("current").alias("area")),
                      F.struct(F.lit(2).alias("position"), F.col("target").alias("area")))
    e = r.select("request_id", "city", "budget", "__known", F.explode(entries).alias("e")) \
        .select("request_id", "city", "budget", "__known", "e.position", "e.area") \
        .where(F.array_contains("__known", F.col("area")))
    j = e.join(first_listing, ["city", "area"], "inner")
    tcol = F.col("actual_rent") + F.col("monthly_food_cost") + F.col("commute_cost")
    return j.select("request_id", F.col("position").cast("int").alias("position"), "area", "row_id",
                    F.col("actual_rent").alias("rent"), F.col("monthly_food_cost").alias("food"),
                    F.col("commute_cost").alias("commute"), tcol.alias("tcol"),
                    budget_fit_label(tcol, F.col("budget")).alias("label"))
