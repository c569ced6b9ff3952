"""Search-log jobs: parse free-text searches and answer them end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.operators import text as TX
from nestwise.operators.common import with_positions
from nestwise.operators.keywords import count_unknown_words
from nestwise.plans.prepared import prepared
from nestwise.sources.tables import read_raw


def _distinct_searches(spark, base_dir) -> DataFrame:
    return read_raw(spark, base_dir, "searches").dropDuplicates(["search_id"])


def _vocab(spark, base_dir) -> TX.Vocabulary:
    return TX.Vocabulary(read_raw(spark, base_dir, "vocabulary"))


def normalize_search_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised text of every distinct search."""
    return _distinct_searches(spark, base_dir).select("search_id", TX.normalize_text(F.col("search_query")).alias("text"))


def detect_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stated language, else the script's, of every distinct search."""
    s = _distinct_searches(spark, base_dir)
    return s.select("search_id", F.coalesce(F.col("lang"), TX.detect_script(F.col("search_query"))).alias("lang"),
                    TX.detect_script(F.col("search_query")).alias("detected"))


def extract_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 4-6 digit run of every distinct search."""
    return _distinct_searches(spark, base_dir).select("search_id", TX.extract_budget(F.col("search_query")).alias("budget"))


def tag_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """City, area, work location, house type, food type, cuisine and persona named in each search."""
    vocab = _vocab(spark, base_dir)
    s = _distinct_searches(spark, base_dir).withColumn("text", TX.normalize_text(F.col("search_query")))
    return s.select("search_id", *[v.alias(k) for k, v in TX.tag_entities(F.col("text"), vocab).items()])


def classify_intent(spark: SparkSession, base_dir: str) -> DataFrame:
    """comparison, food_search or ranked_search for every distinct search."""
    s = _distinct_searches(spark, base_dir)
    return s.select("search_id", TX.classify_intent(TX.normalize_text(F.col("search_query"))).alias("intent"))


def classify_intent_extended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intent from the wider word lists, mode flags and multilingual preferences."""
    vocab = _vocab(spark, base_dir)
    s = _distinct_searches(spark, base_dir).withColumn("raw_text", F.lower(F.coalesce(F.col("search_query"), F.lit(""))))
    s = s.withColumn("text", TX.normalize_text(F.col("search_query")))
    intent = TX.classify_intent(F.col("raw_text"), TX.COMPARISON_WORDS_EXTENDED, TX.FOOD_WORDS_EXTENDED)
    s = s.withColumn("intent", intent)
    prefs = TX.tag_preferences(F.col("text"), vocab)
    return s.select("search_id", "intent", (F.col("intent") == "comparison").alias("comparison_mode"),
                    (F.col("intent") == "food_search").alias("food_mode"), *[v.alias(k) for k, v in prefs.items()])


def tag_priorities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priorities raised to High by keywords in each search."""
    s = _distinct_searches(spark, base_dir).withColumn("text", TX.normalize_text(F.col("search_query")))
    return s.select("search_id", *[v.alias(k) for k, v in TX.tag_priorities(F.col("text")).items()])


def tag_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four priorities from multilingual preference words."""
    vocab = _vocab(spark, base_dir)
    s = _distinct_searches(spark, base_dir).withColumn("text", TX.normalize_text(F.col("search_query")))
    return s.select("search_id", *[v.alias(k) for k, v in TX.tag_preferences(F.col("text"), vocab).items()])


def parse_comparison_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two sides of a ``compare A vs B`` search and the areas they name."""
    vocab = _vocab(spark, base_dir)
    s = _distinct_searches(spark, base_dir).withColumn("text", TX.normalize_text(F.col("search_query")))
    matched, a, b = TX.comparison_sides(F.col("text"))
    s = s.where(matched).select("search_id", a.alias("side_a"), b.alias("side_b"))
    return s.select("search_id", "side_a", "side_b", vocab.first_hit(F.col("side_a"), "area").alias("area_a"),
                    vocab.first_hit(F.col("side_b"), "area").alias("area_b"))


def infer_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each search's city: named, else that of the area or compared areas it names."""
    p = TX.parse_searches(read_raw(spark, base_dir, "searches"), _vocab(spark, base_dir),
                          read_raw(spark, base_dir, "area_coords"))
    return p.select("search_id", "city")


def _enriched(spark, base_dir) -> DataFrame:
    pr = prepared(spark, base_dir)

    def build():
        from nestwise.session import materialize
        e = TX.enrich_search_log(read_raw(spark, base_dir, "searches"), _vocab(spark, base_dir),
                                 read_raw(spark, base_dir, "area_coords"))
        return materialize(e, "enriched-searches")
    return pr.keep("enriched_searches", build, ("searches", "vocabulary", "area_coords"))


def enrich_search_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed language, intent, budget, entities and priorities of every distinct search."""
    return _enriched(spark, base_dir).select(*TX.ENRICHED_COLUMNS)


def search_requests_by_intent(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Request tables derived from the search log, one per intent, shaped like the request tables."""
    e = _enriched(spark, base_dir)
    null_s = F.lit(None).cast("string")
    rank = e.where(F.col("intent") == "ranked_search").select(
        F.col("search_id").alias("request_id"), F.col("searched_at").alias("requested_at"), "city", "work_location",
        "house_type", "user_type", null_s.alias("custom_place"), "budget_priority", "safety_priority",
        "commute_priority", "food_priority", F.col("budget").alias("monthly_budget"),
        F.lit(None).cast("int").alias("eating_frequency"), F.lit(None).cast("double").alias("map_lat"),
        F.lit(None).cast("double").alias("map_lon"), F.col("text").alias("search_query"), "lang")
    compare = e.where(F.col("intent") == "comparison").select(
        F.col("search_id").alias("request_id"), F.col("searched_at").alias("requested_at"), "city",
        F.col("compare_a").alias("current_area"),
        F.when(F.col("compare_b").isNotNull(), F.array(F.col("compare_b"))).alias("target_areas"),
        F.col("budget").alias("monthly_budget"), F.col("text").alias("search_query"), "lang")
    food = e.where(F.col("intent") == "food_search").select(
        F.col("search_id").alias("request_id"), F.col("searched_at").alias("requested_at"), "city", "area",
        "food_type", "cuisine", F.col("budget").alias("max_price"), F.lit(None).cast("double").alias("min_rating"),
        F.col("text").alias("search_query"), "lang")
    return {"ranked_search": rank, "comparison": compare, "food_search": food}


def answer_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct search answered by its intent: best area, best compared area or top outlet."""
    from nestwise.operators import comparison as C, food as FD, ranking, requests as RQ
    pr = prepared(spark, base_dir)
    reqs = search_requests_by_intent(spark, base_dir)
    vocab = _vocab(spark, base_dir)
    e = _enriched(spark, base_dir)
    # ranked_search: resolve like a ranking request, rank, take the named area's row or rank 1.
    resolved = RQ.resolve_rank_requests(reqs["ranked_search"], vocab, read_raw(spark, base_dir, "landmarks"),
                                        read_raw(spark, base_dir, "area_coords"), pr.summary())
    ranked = ranking.rank_areas(resolved, pr.summary())
    named = e.select(F.col("search_id").alias("request_id"), F.lower(F.col("area")).alias("named_area"))
    first = F.struct(~F.coalesce(F.col("area") == F.col("named_area"), F.lit(False)), "rank")
    r_ans = ranked.join(named, "request_id", "left").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("answers"), F.min_by("area", first).alias("answer"))
    # comparison: the best-scored compared area, ties to the lower position.
    sets = C.comparison_sets(reqs["comparison"], pr.summary())
    compared = C.compare_areas(sets, reqs["comparison"], pr.summary())
    c_ans = compared.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.min_by("area", F.struct((-F.col("score")).alias("s"), F.col("position"))).alias("answer"))
    # food_search: validated choices, text budget as the price cap, the first match.
    choices = RQ.validate_food_choices(reqs["food_search"], pr.clean_outlets())
    matches = FD.match_outlets(choices, pr.clean_outlets())
    f_ans = matches.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("answers"), F.min_by("restaurant_name", F.col("position")).alias("answer"))
    answers = r_ans.unionByName(c_ans).unionByName(f_ans).withColumnRenamed("request_id", "search_id")
    out = e.select("search_id", "intent").join(answers, "search_id", "left")
    return out.select("search_id", "intent", F.coalesce(F.col("answers"), F.lit(0)).cast("long").alias("answers"),
                      "answer")


def find_unknown_search_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that people search with and the vocabulary doesn't know, most used first."""
    keywords = [r.keyword for r in read_raw(spark, base_dir, "vocabulary").select("keyword").dropna().distinct().collect()]
    words = count_unknown_words(normalize_search_text(spark, base_dir), keywords)
    return with_positions(words, [F.desc("searches"), F.asc("word")]).select("position", "word", "searches", "first_search_id")
