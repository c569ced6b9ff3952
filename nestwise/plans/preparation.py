"""Cleaning, feature and summary jobs over a folder of raw relocation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.functions.columns import norm_key, round_even, title_case, canonical_label
from nestwise.operators.cleaning import (
    CLEAN_LISTING_COLUMNS, IQR_COLUMNS, LISTING_CATEGORIES, LISTING_KEYS, coerce_numeric, impute_medians,
    impute_modes, iqr_filter, normalize_listing_fields, price_range_filter,
)
from nestwise.operators.features import attach_area_food_price, cost_of_living, FEATURE_COLUMNS
from nestwise.operators.summaries import (
    SUMMARY_COLUMNS, area_summary_by_area as _by_area, city_profiles as _city_profiles,
    decision_funnel as _funnel, facet_values as _facets, price_bounds as _price_bounds,
)
from nestwise.plans.prepared import prepared
from nestwise.sources.tables import NUMERIC_TEXT_COLUMNS, read_raw


def coerce_listing_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine numeric text columns of every listing parsed to doubles, with a bad-cell count."""
    raw = read_raw(spark, base_dir, "listings").select("row_id", *NUMERIC_TEXT_COLUMNS)
    return coerce_numeric(raw, NUMERIC_TEXT_COLUMNS, count_bad="bad_cells")


def impute_listing_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing with numeric gaps filled by the whole-column median."""
    parsed = coerce_numeric(read_raw(spark, base_dir, "listings").select("row_id", *NUMERIC_TEXT_COLUMNS),
                            NUMERIC_TEXT_COLUMNS)
    return impute_medians(parsed, NUMERIC_TEXT_COLUMNS)


def impute_category_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing with missing keys and labels filled by the column's commonest value."""
    typed = normalize_listing_fields(read_raw(spark, base_dir, "listings")).select(
        "row_id", *LISTING_KEYS, *LISTING_CATEGORIES)
    return impute_modes(typed, [*LISTING_KEYS, *LISTING_CATEGORIES])


def dedup_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct raw listing content: the smallest row_id and the number of copies."""
    raw = read_raw(spark, base_dir, "listings").drop("ingested_at")
    content = [c for c in raw.columns if c != "row_id"]
    return raw.groupBy(*content).agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies")) \
        .select("row_id", "copies")


def iqr_filter_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings inside the size, rent and distance fences, applied one after another."""
    parsed = coerce_numeric(read_raw(spark, base_dir, "listings").select("row_id", *IQR_COLUMNS), IQR_COLUMNS)
    return iqr_filter(parsed, IQR_COLUMNS)


def outlet_price_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlets whose parsed meal price lies strictly between 20 and 2000."""
    raw = read_raw(spark, base_dir, "outlets").select("outlet_id", "avg_meal_price")
    return price_range_filter(coerce_numeric(raw, ["avg_meal_price"]))


def normalize_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case keys and display forms of every distinct raw (city, area) of listings and outlets."""
    def keys(name: str, source: str) -> DataFrame:
        return read_raw(spark, base_dir, name).select(
            F.lit(source).alias("source"), F.col("city").alias("raw_city"), F.col("area").alias("raw_area")
        ).distinct()
    both = keys("listings", "listing").unionByName(keys("outlets", "outlet"))
    return both.select(
        "source", "raw_city", "raw_area",
        norm_key(F.col("raw_city")).alias("key_city"),
        norm_key(F.col("raw_area")).alias("key_area"),
        title_case(F.col("raw_area")).alias("display_area"),
    )


def label_encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """(column, label, code, rows) for house type, furnishing and traffic level."""
    typed = read_raw(spark, base_dir, "listings").select(
        *[canonical_label(F.col(c), labs).alias(c) for c, labs in LISTING_CATEGORIES.items()])
    stacked = typed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in LISTING_CATEGORIES
    ])).alias("p")).select("p.column", "p.label").where(F.col("label").isNotNull())
    counts = stacked.groupBy("column", "label").agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy("label")
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int")) \
        .select("column", "label", "code", "rows")


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in, removed and remaining at each stage of listing cleaning."""
    counts = prepared(spark, base_dir).cleaning_counts()
    rows = [(i + 1, name, n_in, n_in - n_out, n_out) for i, (name, n_in, n_out) in enumerate(counts.stages)]
    return spark.createDataFrame(rows, "step int, stage string, rows_in bigint, removed bigint, remaining bigint")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count, range, mean and bias-corrected skewness of each numeric listing column."""
    parsed = coerce_numeric(read_raw(spark, base_dir, "listings").select(*NUMERIC_TEXT_COLUMNS),
                            NUMERIC_TEXT_COLUMNS)
    parsed = parsed.withColumn("log_rent", F.when(F.col("actual_rent") > 0, F.log1p("actual_rent")))
    cols = [*NUMERIC_TEXT_COLUMNS, "log_rent"]
    aggs = []
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
            F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.avg(c).alias(f"{c}__mean"),
            F.count(c).alias(f"{c}__n"), F.skewness(c).alias(f"{c}__g1"),
        ]
    one = parsed.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__missing").alias("missing"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__n").alias("n"), F.col(f"{c}__g1").alias("g1"))
        for c in cols
    ]))
    out = one.select(rows.alias("r")).select("r.*")
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("max") > F.col("min")) & ~F.isnan("g1"),
                  F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    return out.select("column", "missing", "min", "max", "mean", skew.alias("skew"))


def ingest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, validated, de-duplicated listings inside the quartile fences."""
    return prepared(spark, base_dir).clean_listings().select(*CLEAN_LISTING_COLUMNS)


def ingest_outlets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, validated, de-duplicated outlets inside the plausible price range."""
    return prepared(spark, base_dir).clean_outlets()


def build_listing_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-listing feature table."""
    return prepared(spark, base_dir).features().select(*FEATURE_COLUMNS)


def build_area_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per (city, area, work_location)."""
    return prepared(spark, base_dir).summary().select(*SUMMARY_COLUMNS)


def listing_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk, traffic, overall and accessibility scores of every clean listing."""
    return prepared(spark, base_dir).features().select(
        "row_id", "risk_index", "traffic_score", "overall_score", "accessibility_score")


def area_food_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean listing's area meal price and whether its area had outlets."""
    p = prepared(spark, base_dir)
    return attach_area_food_price(p.clean_listings(), p.clean_outlets()).select("row_id", "area_price", "matched")


def listing_cost_of_living(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly food, commute and total cost of living of every listing."""
    return cost_of_living(prepared(spark, base_dir).features()).select(
        "row_id", "rent_basis", "monthly_food_cost", "commute_cost", "tcol")


def area_summary_by_area(spark: SparkSession, base_dir: str, work_location: str | None = None) -> DataFrame:
    """Per-(city, area) summary ignoring work location."""
    wl = norm_key(F.lit(work_location)) if work_location is not None else None
    feats = prepared(spark, base_dir).features()
    if wl is not None:
        feats = feats.where(F.col("work_location") == wl)
    return _by_area(feats).select("city", "area", "work_location", "listing_count", "size_sqft",
                                  "avg_meal_price", "distance_km", "safety_score", "overall_score")


def city_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities compared on rent, meal price, distance and safety."""
    return _city_profiles(prepared(spark, base_dir).summary())


def decision_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-stage illustrative narrowing per city."""
    return _funnel(_city_profiles(prepared(spark, base_dir).summary()))


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choices for request forms: cities, areas, work locations and cuisines."""
    p = prepared(spark, base_dir)
    return _facets(p.summary(), p.clean_outlets())


def price_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's highest outlet price and default price cap."""
    return _price_bounds(prepared(spark, base_dir).clean_outlets())


def approx_area_rent_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rent quartiles of each area from mergeable sketches, off by at most a thousandth of the area's listings."""
    rents = F.percentile_approx("actual_rent", [0.25, 0.5, 0.75], 1000)
    return (prepared(spark, base_dir).clean_listings().groupBy("city", "area").agg(F.count("*").alias("listings"), rents.alias("p"))
            .select("city", "area", "listings", *[F.get("p", F.lit(n)).alias(f"p{q}") for n, q in enumerate((25, 50, 75))]))
