"""Request-answering jobs: rank areas, compare areas, find food, resolve requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.functions.columns import norm_key, rupees
from nestwise.operators import comparison as C
from nestwise.operators import food as FD
from nestwise.operators import ranking
from nestwise.operators import requests as RQ
from nestwise.operators import travel as TR
from nestwise.operators.summaries import area_summary_by_area as _by_area
from nestwise.operators.text import Vocabulary, comparison_sides, extract_budget, normalize_text
from nestwise.plans.prepared import LISTING_TABLES, prepared
from nestwise.session import materialize
from nestwise.sources.tables import read_raw, scan_travel_log, table_path

COMPARED = (*LISTING_TABLES, "compare_requests", "vocabulary")


def _raw(spark, base_dir, name):
    return read_raw(spark, base_dir, name)


def _ranked_with_city(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepared(spark, base_dir)

    def build():
        req = _raw(spark, base_dir, "rank_requests")
        return materialize(ranking.rank_areas(req, p.summary(), carry=("lang",)), "ranked")
    return p.keep("ranked", build, (*LISTING_TABLES, "rank_requests"))


def rank_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked candidate areas for every ranking request (web preset)."""
    return _ranked_with_city(spark, base_dir).select(
        "request_id", "rank", "area", "work_location", "rent", "tcol", "safety", "score", "label")


def rank_areas_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked areas for every ranking request under the dashboard preset."""
    p = prepared(spark, base_dir)
    by_area = p.keep("by_area_with_rent", lambda: _by_area(p.features(), with_rent=True))
    return ranking.rank_areas_dashboard(_raw(spark, base_dir, "rank_requests"), p.summary(), by_area)


def best_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's recommended area: a named area's best row, else rank 1."""
    ranked = _ranked_with_city(spark, base_dir)
    vocab = Vocabulary(_raw(spark, base_dir, "vocabulary"))
    named = _raw(spark, base_dir, "rank_requests").select(
        "request_id", vocab.first_hit(normalize_text(F.col("search_query")), "area").alias("__n")) \
        .select("request_id", norm_key(F.col("__n")).alias("named_area"))
    return ranking.best_area(ranked, named)


def top_mapped_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five ranked areas per request that have map coordinates."""
    coords = _raw(spark, base_dir, "area_coords").select(
        norm_key(F.col("city")).alias("city"), norm_key(F.col("area")).alias("area"), "lat", "lon")
    return ranking.top_mapped_areas(_ranked_with_city(spark, base_dir), coords)


def score_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's ranked areas from lowest to highest score."""
    return ranking.score_ladder(_ranked_with_city(spark, base_dir))


def localize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked rows with label and area display text in the request's language."""
    ranked = _ranked_with_city(spark, base_dir).withColumn("lang", F.coalesce(F.col("lang"), F.lit("en")))
    tr = _raw(spark, base_dir, "translations").select("lang", F.col("value").alias("__v"), "display") \
        .dropDuplicates(["lang", "__v"])
    from nestwise.functions.columns import strip_ws

    def localize(df, col, out):
        j = df.withColumn("__v", strip_ws(F.col(col))).join(tr, ["lang", "__v"], "left")
        val = F.when(F.col(col).isNull(), F.lit(None).cast("string")) \
            .when(F.col("lang") == "en", F.col(col)).otherwise(F.coalesce(F.col("display"), F.col(col)))
        return j.withColumn(out, val).drop("__v", "display")

    out = localize(ranked, "label", "label_display")
    out = localize(out, "area", "area_display")
    return out.select("request_id", "rank", "lang", "label_display", "area_display")


def travel_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.resolve_travel_log(scan_travel_log(spark, table_path(base_dir, "travel_times")))


def load_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored car time per directed (area, work location) pair."""
    return travel_log(spark, base_dir)


def extend_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved pairs plus estimates for the summary pairs the log lacks."""
    ext = TR.extend_travel_times(travel_log(spark, base_dir), prepared(spark, base_dir).summary())
    return ext.select("origin", "destination", "car_time", "source")


def travel_mode_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car, bike, bus, train and metro minutes of every summary row."""
    return TR.travel_mode_times(prepared(spark, base_dir).summary(), travel_log(spark, base_dir))


def export_ranked_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked rows formatted with currency, minutes and status text."""
    ranked = _ranked_with_city(spark, base_dir)
    modes = travel_mode_times(spark, base_dir).select("city", "area", "work_location", "car")
    j = ranked.join(modes, ["city", "area", "work_location"], "left")
    return j.select("request_id", "rank", rupees(F.col("rent")).alias("rent_text"),
                    rupees(F.col("tcol")).alias("tcol_text"),
                    F.concat(F.col("car").cast("string"), F.lit(" mins")).alias("car_text"))


def nearest_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest area centroid of each ranking request's map point."""
    return RQ.nearest_area(_raw(spark, base_dir, "rank_requests"), _raw(spark, base_dir, "area_coords"))


def resolve_landmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work location named by a landmark in each request's place text."""
    return RQ.resolve_landmarks(_raw(spark, base_dir, "rank_requests"), _raw(spark, base_dir, "landmarks"))


def destination_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered work-location choices per request."""
    return RQ.destination_options(_raw(spark, base_dir, "rank_requests"), _raw(spark, base_dir, "personas"),
                                  prepared(spark, base_dir).summary())


def resolve_rank_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated ranking parameters of every request."""
    return RQ.resolve_rank_requests(
        _raw(spark, base_dir, "rank_requests"), Vocabulary(_raw(spark, base_dir, "vocabulary")),
        _raw(spark, base_dir, "landmarks"), _raw(spark, base_dir, "area_coords"), prepared(spark, base_dir).summary())


def validate_food_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated city, area, type, cuisine and limits of each food request."""
    return RQ.validate_food_choices(_raw(spark, base_dir, "food_requests"), prepared(spark, base_dir).clean_outlets())


def _comparison_pairs(spark, base_dir, requests: DataFrame) -> DataFrame:
    vocab = Vocabulary(_raw(spark, base_dir, "vocabulary"))
    matched, side_a, side_b = comparison_sides(normalize_text(F.col("search_query")))
    return requests.select("request_id", F.when(matched, side_a).alias("a"), F.when(matched, side_b).alias("b")) \
        .select("request_id", vocab.first_hit(F.col("a"), "area").alias("area_a"), vocab.first_hit(F.col("b"), "area").alias("area_b"))


def _sets(spark, base_dir) -> DataFrame:
    p = prepared(spark, base_dir)

    def build():
        req = _raw(spark, base_dir, "compare_requests")
        return materialize(C.comparison_sets(req, p.summary(), _comparison_pairs(spark, base_dir, req)), "sets")
    return p.keep("comparison_sets", build, COMPARED)


def comparison_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered areas each comparison request compares."""
    return _sets(spark, base_dir).select("request_id", "position", "area", "is_current")


def _compared(spark, base_dir) -> DataFrame:
    p = prepared(spark, base_dir)
    return p.keep("compared", lambda: C.compare_areas(
        _sets(spark, base_dir), _raw(spark, base_dir, "compare_requests"), p.summary()), COMPARED)


def compare_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current and target areas costed and scored side by side."""
    return _compared(spark, base_dir).select(
        "request_id", "position", "area", "is_current", "rent", "food", "commute", "tcol", "safety", "score", "label")


def comparison_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compared areas scored against the dearest of their comparison."""
    return C.comparison_profile(_compared(spark, base_dir))


def rent_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rent difference of a single target, or the number of compared areas."""
    return C.rent_delta(_compared(spark, base_dir))


def food_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlet summary of every compared area."""
    return C.food_snapshot(_sets(spark, base_dir), prepared(spark, base_dir).clean_outlets())


def budget_fit_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget-only label of every compared area."""
    return C.budget_fit_labels(_compared(spark, base_dir))


def compare_areas_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard comparison: one stored listing per area and a budget-only label."""
    return C.compare_areas_dashboard(_raw(spark, base_dir, "compare_requests"), prepared(spark, base_dir).features())


def _food_choices(spark, base_dir) -> DataFrame:
    p = prepared(spark, base_dir)

    def build():
        req = _raw(spark, base_dir, "food_requests")
        choices = RQ.validate_food_choices(req, p.clean_outlets())
        budget = req.select("request_id", extract_budget(F.col("search_query")).alias("__tb"))
        return materialize(choices.join(budget, "request_id", "left")
                           .withColumn("max_price", F.coalesce(F.col("__tb"), F.col("max_price"))).drop("__tb"), "food-choices")
    return p.keep("food_choices", build, ("outlets", "food_requests"))


def _matches(spark, base_dir) -> DataFrame:
    p = prepared(spark, base_dir)
    return p.keep("food_matches", lambda: materialize(
        FD.match_outlets(_food_choices(spark, base_dir), p.clean_outlets()), "food-matches"), ("outlets", "food_requests"))


def _unordered_matches(spark, base_dir) -> DataFrame:
    """Matches to be summed up as they are found; there may be far too many to sort or write."""
    return FD.matching_outlets(_food_choices(spark, base_dir), prepared(spark, base_dir).clean_outlets())


def search_food(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching outlets of every food request, best-rated first."""
    return _matches(spark, base_dir)


def food_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean price and mean rating of each food request's matches."""
    return FD.food_stats(_unordered_matches(spark, base_dir))


def top_cuisines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight most common cuisines among each food request's matches."""
    return FD.top_cuisines(_unordered_matches(spark, base_dir))


def best_value_outlets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight best-value matches of each food request."""
    return FD.best_value_matches(_food_choices(spark, base_dir), prepared(spark, base_dir).clean_outlets())


def top_outlets_per_area(spark: SparkSession, base_dir: str, food_type: str | None = None) -> DataFrame:
    """The ten best-rated outlets of every area."""
    return FD.top_outlets_per_area(prepared(spark, base_dir).clean_outlets(), food_type=food_type)
