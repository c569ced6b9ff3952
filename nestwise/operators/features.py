"""Per-listing features: category codes, filled gaps, safety and cost columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions.columns import round_even
from nestwise.operators.cleaning import LISTING_CATEGORIES, encode_labels
from nestwise.operators.quantiles import exact_quantiles
from nestwise.sources.tables import NUMERIC_TEXT_COLUMNS

CATEGORY_CODE_COLUMNS = {"house_type": "house_code", "furnishing": "furnishing_code", "traffic_level": "traffic_code"}

FEATURE_COLUMNS = [
    "row_id", "city", "area", "work_location", "house_code", "furnishing_code", "traffic_code",
    "size_sqft", "avg_meal_price", "accident_count", "crime_count", "police_station_count",
    "congestion_index", "distance_km", "actual_rent", "safety_score", "risk_index", "traffic_score",
    "overall_score", "accessibility_score", "monthly_food_cost", "commute_cost",
]

# Commute: kilometres x rate per km x working days x trips per day.
COMMUTE_RATE, COMMUTE_DAYS, COMMUTE_TRIPS = 4, 26, 2
DEFAULT_MEALS = 60


def commute_cost_expr(distance) -> F.Column:
    return distance * F.lit(COMMUTE_RATE) * F.lit(COMMUTE_DAYS) * F.lit(COMMUTE_TRIPS)


def risk_scores(df: DataFrame) -> DataFrame:
    """Risk, traffic, overall and accessibility scores (half-to-even rounding)."""
    risk = round_even(F.lit(0.6) * F.col("crime_count") + F.lit(0.4) * F.col("accident_count"), 2)
    traffic = round_even(F.col("traffic_code") * F.col("congestion_index"), 2)
    return df.withColumns({
        "risk_index": risk,
        "traffic_score": traffic,
    }).withColumns({
        "overall_score": round_even(F.col("safety_score") - F.col("traffic_score") - F.col("risk_index"), 2),
        "accessibility_score": round_even(
            F.try_divide(F.col("police_station_count"), F.col("distance_km") + F.lit(1.0)), 4),
    })


def area_meal_prices(outlets: DataFrame) -> DataFrame:
    """Mean outlet meal price per normalised (city, area)."""
    return outlets.groupBy("city", "area").agg(F.avg("avg_meal_price").alias("area_price"))


def attach_area_food_price(listings: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add ``area_price`` and ``matched`` to listings.

    Listings of areas without outlets take the mean of ``area_price`` over the
    listings that have one (so the fill is weighted by listings).
    """
    prices = area_meal_prices(outlets)
    joined = listings.join(prices, ["city", "area"], "left")
    fill = joined.agg(F.avg("area_price").alias("m")).collect()[0]["m"]
    return joined.withColumns({
        "matched": F.col("area_price").isNotNull(),
        "area_price": F.coalesce(F.col("area_price"), F.lit(fill).cast("double")),
    })


def build_features(listings: DataFrame, outlets: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Feature table from clean listings and clean outlets.

    Returns the table (contract columns plus ``house_type``, ``area_price``
    and ``matched``) and the label-to-code mapping per category.
    """
    cats = list(CATEGORY_CODE_COLUMNS)
    modes = listings.agg(*[F.mode(c, True).alias(c) for c in cats]).first()
    medians = exact_quantiles(listings, {c: [0.5] for c in NUMERIC_TEXT_COLUMNS})
    codes = {c: LISTING_CATEGORIES[c] for c in cats}  # fixed, so that a label absent from the data shifts no code
    filled = listings.withColumns({
        **{c: F.coalesce(F.col(c), F.lit(modes[c]).cast("string")) for c in cats},
        **{c: F.coalesce(F.col(c), F.lit(medians[c][0]).cast("double")) for c in NUMERIC_TEXT_COLUMNS},
    })
    coded = encode_labels(filled, codes)
    coded = coded.withColumnsRenamed({f"{c}_code": v for c, v in CATEGORY_CODE_COLUMNS.items()})
    scored = risk_scores(coded.withColumn("safety_score", F.col("actual_safety_score")))
    priced = attach_area_food_price(scored, outlets)
    out = priced.withColumns({
        "monthly_food_cost": round_even(F.col("area_price") * F.lit(DEFAULT_MEALS), 2),
        "commute_cost": round_even(commute_cost_expr(F.col("distance_km")), 2),
    })
    return out.select(*FEATURE_COLUMNS, "house_type", "area_price", "matched"), codes


def cost_of_living(features: DataFrame, rent_col: str = "predicted_rent") -> DataFrame:
    """Rent basis (predicted rent when present, else actual) and total cost of living."""
    basis = F.col("actual_rent")
    if rent_col in features.columns:
        basis = F.coalesce(F.col(rent_col), F.col("actual_rent"))
    return features.withColumn("rent_basis", basis).withColumn(
        "tcol", round_even(F.col("rent_basis") + F.col("monthly_food_cost") + F.col("commute_cost"), 2))
