"""Area-, city- and facet-level aggregates over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from nestwise.functions.columns import round_even

SUMMARY_KEYS = ["city", "area", "work_location"]
SUMMARY_MEDIANS = ["size_sqft", "furnishing_code", "traffic_code"]
SUMMARY_MEANS = [
    "avg_meal_price", "accident_count", "crime_count", "police_station_count", "congestion_index",
    "distance_km", "safety_score", "risk_index", "traffic_score", "overall_score",
    "accessibility_score", "actual_rent",
]
SUMMARY_COLUMNS = [*SUMMARY_KEYS, "listing_count", *SUMMARY_MEDIANS, *SUMMARY_MEANS]


def exact_mean(c: str) -> F.Column:
    """Mean that does not depend on summation order wherever decimals can state the inputs.

    Values with up to 12 decimals are summed exactly, so rounded outputs are the
    same on every run.  If a group holds any other value, or the sum leaves the
    range of decimals, its mean is the ordinary floating-point one.
    """
    value = F.col(c).cast("double")
    exact = value.try_cast("decimal(38,12)")
    stated = F.bool_and(value.isNull() | F.coalesce(exact.cast("double") == value, F.lit(False)))
    mean = F.try_divide(F.try_sum(exact).cast("double"), F.count(value).cast("double"))
    return F.coalesce(F.when(stated, mean), F.avg(value))


def area_summary(features: DataFrame) -> DataFrame:
    """One row per (city, area, work_location): medians, means and the listing count.

    Medians use Spark's exact percentile, which aggregates a value -> count map
    map-side, so a hot area is merged from partial counts, never from its rows.
    """
    aggs = [F.count(F.lit(1)).alias("listing_count")]
    aggs += [F.median(F.col(c).cast("double")).alias(c) for c in SUMMARY_MEDIANS]
    aggs += [exact_mean(c).alias(c) for c in SUMMARY_MEANS]
    return features.where(F.col("city").isNotNull() & F.col("area").isNotNull()
                          & F.col("work_location").isNotNull()) \
        .groupBy(*SUMMARY_KEYS).agg(*aggs).select(*SUMMARY_COLUMNS)


def area_summary_by_area(features: DataFrame, work_location: str | None = None,
                         with_rent: bool = False) -> DataFrame:
    """One row per (city, area), ignoring work location, for the dashboard ranking.

    With ``work_location``, only that location's listings are summarised.
    ``work_location`` in the output is the alphabetically first of the group.
    """
    src = features
    if work_location is not None:
        src = src.where(F.col("work_location") == F.lit(work_location))
    aggs = [
        F.min("work_location").alias("work_location"),
        F.count(F.lit(1)).alias("listing_count"),
        F.median(F.col("size_sqft")).alias("size_sqft"),
        exact_mean("avg_meal_price").alias("avg_meal_price"),
        exact_mean("distance_km").alias("distance_km"),
        exact_mean("safety_score").alias("safety_score"),
        exact_mean("overall_score").alias("overall_score"),
    ]
    if with_rent:
        aggs.append(exact_mean("actual_rent").alias("actual_rent"))
    return src.where(F.col("city").isNotNull() & F.col("area").isNotNull()).groupBy("city", "area").agg(*aggs)


def city_profiles(summary: DataFrame) -> DataFrame:
    """Per city: unweighted means over its summary rows, scored against the dearest city."""
    per_city = summary.groupBy("city").agg(
        F.countDistinct("area").alias("areas"),
        F.avg("actual_rent").alias("mean_rent"),
        F.avg("avg_meal_price").alias("mean_meal_price"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.avg("safety_score").alias("mean_safety"),
    )
    # The maxima over cities are three scalars, attached to every city row.
    tops = Window.partitionBy(F.lit(0))
    scored = per_city.withColumns({
        "top_rent": F.max("mean_rent").over(tops), "top_meal": F.max("mean_meal_price").over(tops),
        "top_distance": F.max("mean_distance_km").over(tops),
    })

    def score(x, top):
        return round_even(F.lit(100.0) - F.lit(100.0) * F.col(x) / F.greatest(F.col(top), F.lit(1.0)), 1)

    return scored.select(
        "city", "areas", "mean_rent", "mean_meal_price", "mean_distance_km",
        score("mean_rent", "top_rent").alias("rent_score"),
        score("mean_meal_price", "top_meal").alias("meal_score"),
        score("mean_distance_km", "top_distance").alias("distance_score"),
        round_even(F.col("mean_safety"), 1).alias("safety_score"),
    )


FUNNEL_RATIOS = [0.75, 0.68, 0.58]


def decision_funnel(profiles: DataFrame) -> DataFrame:
    """Illustrative four-stage narrowing per city: fixed ratios, rounded at each step."""
    n1 = F.col("areas").cast("double")
    n2 = F.rint(n1 * F.lit(FUNNEL_RATIOS[0]))
    n3 = F.rint(n2 * F.lit(FUNNEL_RATIOS[1]))
    n4 = F.rint(n3 * F.lit(FUNNEL_RATIOS[2]))
    stages = F.array(*[F.struct(F.lit(i + 1).alias("stage"), v.cast("long").alias("areas"))
                       for i, v in enumerate([n1, n2, n3, n4])])
    return profiles.select("city", F.inline(stages))


def facet_values(summary: DataFrame, outlets: DataFrame) -> DataFrame:
    """Form choices: cities; areas and work locations per city; cuisines per area led by ``All``."""
    null_s = F.lit(None).cast("string")
    cities = summary.select(F.lit("city").alias("kind"), null_s.alias("city"), null_s.alias("area"),
                            F.col("city").alias("value"))
    areas = summary.select(F.lit("area").alias("kind"), "city", null_s.alias("area"), F.col("area").alias("value"))
    wls = summary.select(F.lit("work_location").alias("kind"), "city", null_s.alias("area"),
                         F.col("work_location").alias("value"))
    cuisines = outlets.select(F.lit("cuisine").alias("kind"), "city", "area", F.col("cuisine").alias("value"))
    vals = cities.unionByName(areas).unionByName(wls).unionByName(cuisines) \
        .where(F.col("value").isNotNull()).distinct()
    vals = vals.where(~((F.col("kind") == "cuisine") & (F.col("city").isNull() | F.col("area").isNull())))
    # Positions within (kind, city, area); cuisines shift by one to make room for All.
    w = Window.partitionBy("kind", "city", "area").orderBy(F.col("value").cast("binary"))
    ranked = vals.withColumn("position", F.row_number().over(w)
                             + F.when(F.col("kind") == "cuisine", F.lit(1)).otherwise(F.lit(0)))
    alls = vals.where(F.col("kind") == "cuisine").select("kind", "city", "area").distinct() \
        .withColumns({"position": F.lit(1), "value": F.lit("All")})
    return ranked.select("kind", "city", "area", F.col("position").cast("int").alias("position"), "value") \
        .unionByName(alls.select("kind", "city", "area", F.col("position").cast("int").alias("position"), "value"))


def price_bounds(outlets: DataFrame, default_cap: int = 300) -> DataFrame:
    """Per (city, area): the highest outlet price truncated to an integer, and a default cap."""
    out = outlets.where(F.col("city").isNotNull() & F.col("area").isNotNull()) \
        .groupBy("city", "area").agg(F.max("avg_meal_price").alias("m"))
    mx = F.floor(F.col("m")).cast("int")
    return out.select("city", "area", mx.alias("max_price"), F.least(F.lit(default_cap), mx).alias("default_cap"))
