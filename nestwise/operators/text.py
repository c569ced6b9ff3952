"""Free-text search parsing as column expressions over a table of texts.

Every tagger is a projection built from built-in string and higher-order
array functions.  Vocabularies are small caller-supplied dimension tables;
each slot's ordered keywords are embedded as an array literal and scanned per
row with ``filter``, so no search x keyword pairs are ever materialised.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestwise.functions.columns import WS_CLASS, norm_key

ENTITY_SLOTS = ["city", "area", "work_location", "house_type", "food_type", "cuisine", "user_type"]
ENTITY_DEFAULTS = {"food_type": "Both", "cuisine": "All"}
PRIORITY_SLOTS = ["budget_priority", "safety_priority", "commute_priority", "food_priority"]

# Intent words (plain substrings, no word boundaries).
COMPARISON_WORDS = ["compare", "vs"]
FOOD_WORDS = ["food", "restaurant", "biryani"]
# The wider lists of the extended intent rules.
COMPARISON_WORDS_EXTENDED = ["compare", "comparison", "vs", "versus", "better than"]
FOOD_WORDS_EXTENDED = ["food", "restaurant", "eat", "cuisine", "cloud kitchen"]
# Words that raise one priority to High in a search.
PRIORITY_WORDS = {
    "budget_priority": ["cheap", "affordable", "budget"],
    "safety_priority": ["safe", "security"],
    "commute_priority": ["near", "office", "work"],
    "food_priority": ["food"],
}
# Words that end the second area of "compare A vs B".
PAIR_STOP_WORDS = ["in", "under", "with"]

# Decimal digits of the Devanagari, Tamil and Kannada scripts, 0 to 9 each.
NATIVE_DIGITS = (
    "०१२३४५६७८९"
    "௦௧௨௩௪௫௬௭௮௯"
    "೦೧೨೩೪೫೬೭೮೯"
)
ASCII_DIGITS = "0123456789" * 3

# Script ranges tested in order: Kannada, Tamil, Devanagari.
SCRIPT_RULES = [("kn", r"[\x{0C80}-\x{0CFF}]"), ("ta", r"[\x{0B80}-\x{0BFF}]"), ("hi", r"[\x{0900}-\x{097F}]")]


def normalize_text(c: Column) -> Column:
    """Null -> ''; strip; collapse white space; runs of 2+ of ``!?,.;:`` -> one space; lower-case."""
    s = F.coalesce(c, F.lit(""))
    s = F.regexp_replace(s, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")
    s = F.regexp_replace(s, rf"{WS_CLASS}+", " ")
    s = F.regexp_replace(s, r"[!?,.;:]{2,}", " ")
    return F.lower(s)


def detect_script(c: Column) -> Column:
    """kn, ta or hi by the first script found in that order; else (and for null) en."""
    out = F.lit("en")
    for lang, pat in reversed(SCRIPT_RULES):
        out = F.when(F.coalesce(c, F.lit("")).rlike(pat), F.lit(lang)).otherwise(out)
    return out


def extract_budget(c: Column) -> Column:
    """The first run of 4 to 6 digits (native digits included) as an int; else null."""
    s = F.translate(c, NATIVE_DIGITS, ASCII_DIGITS)
    m = F.regexp_extract(s, r"([0-9]{4,6})", 1)
    return F.when(c.isNotNull() & (m != ""), m.cast("int"))


def contains_any(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(F.lit(w))
    return cond


def classify_intent(text: Column, comparison=COMPARISON_WORDS, food=FOOD_WORDS) -> Column:
    return F.when(contains_any(text, comparison), F.lit("comparison")) \
        .when(contains_any(text, food), F.lit("food_search")).otherwise(F.lit("ranked_search"))


def tag_priorities(text: Column) -> dict[str, Column]:
    """High when a priority's words occur; otherwise null (unset)."""
    return {slot: F.when(contains_any(text, words), F.lit("High")) for slot, words in PRIORITY_WORDS.items()}


class Vocabulary:
    """Ordered keyword -> value lists per slot, from a vocabulary table (seq, slot, keyword, value)."""

    def __init__(self, vocabulary: DataFrame):
        rows = vocabulary.select("seq", "slot", "keyword", "value").orderBy("seq").collect()
        self.slots: dict[str, list[tuple[str, str]]] = {}
        for r in rows:
            if r["slot"] is None or r["keyword"] is None:
                continue
            self.slots.setdefault(r["slot"], []).append((r["keyword"], r["value"]))

    def keywords(self, slot: str) -> list[str]:
        return [k for k, _ in self.slots.get(slot, [])]

    def first_hit(self, text: Column, slot: str, default: str | None = None) -> Column:
        """Value of the first keyword of ``slot`` (vocabulary order) that occurs in ``text``."""
        entries = self.slots.get(slot, [])
        if not entries:
            return F.lit(default).cast("string")
        arr = F.from_json(F.lit(json.dumps([{"k": k, "v": v} for k, v in entries], ensure_ascii=False)),
                          "array<struct<k:string,v:string>>")
        hit = F.try_element_at(F.filter(arr, lambda e: text.contains(e["k"])), F.lit(1))
        return F.coalesce(hit["v"], F.lit(default).cast("string")) if default is not None else hit["v"]

    def any_hit(self, text: Column, slot: str) -> Column:
        return contains_any(text, self.keywords(slot))


def tag_entities(text: Column, vocab: Vocabulary) -> dict[str, Column]:
    return {s: vocab.first_hit(text, s, ENTITY_DEFAULTS.get(s)) for s in ENTITY_SLOTS}


def tag_preferences(text: Column, vocab: Vocabulary) -> dict[str, Column]:
    """Medium by default, High on a keyword of the slot; a premium word forces budget Low."""
    out = {s: F.when(vocab.any_hit(text, s), F.lit("High")).otherwise(F.lit("Medium")) for s in PRIORITY_SLOTS}
    out["budget_priority"] = F.when(vocab.any_hit(text, "premium"), F.lit("Low")).otherwise(out["budget_priority"])
    return out


def comparison_sides(text: Column) -> tuple[Column, Column, Column]:
    """(matched, side_a, side_b) of ``compare A vs B`` in a normalised text."""
    pat = r"(?s)compare (.*?) vs (.*)"
    matched = text.rlike(pat)
    a = F.regexp_extract(text, pat, 1)
    rest = F.regexp_extract(text, pat, 2)
    stops = "|".join(PAIR_STOP_WORDS)
    b = F.regexp_replace(rest, rf"(?s)(^|\s)({stops})(\s.*)?$", "")
    trim = lambda x: F.regexp_replace(x, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")
    return matched, trim(a), trim(b)


def area_city_lookup(coords: DataFrame) -> DataFrame:
    """Normalised area -> city of the smallest-seq coordinates row."""
    best = F.min_by(F.col("city"), F.col("seq"))
    return coords.select(norm_key(F.col("area")).alias("__akey"), "city", "seq").groupBy("__akey") \
        .agg(best.alias("__acity"))


def parse_searches(searches: DataFrame, vocab: Vocabulary, coords: DataFrame) -> DataFrame:
    """One parsed row per distinct search_id (redelivered copies count once)."""
    s = searches.dropDuplicates(["search_id"])
    text = normalize_text(F.col("search_query"))
    s = s.withColumn("text", text)
    t = F.col("text")
    matched, side_a, side_b = comparison_sides(t)
    cols = {
        "lang": F.coalesce(F.col("lang"), detect_script(F.col("search_query"))),
        "detected": detect_script(F.col("search_query")),
        "budget": extract_budget(F.col("search_query")),
        "intent": classify_intent(t),
        **tag_entities(t, vocab),
        **tag_priorities(t),
        "pair_found": matched,
        "side_a": F.when(matched, side_a),
        "side_b": F.when(matched, side_b),
    }
    s = s.withColumns(cols)
    s = s.withColumns({"area_a": F.when(F.col("pair_found"), vocab.first_hit(F.col("side_a"), "area")),
                       "area_b": F.when(F.col("pair_found"), vocab.first_hit(F.col("side_b"), "area"))})
    look = area_city_lookup(coords)

    def city_of(col: str, out: str, df: DataFrame) -> DataFrame:
        return df.withColumn("__akey", norm_key(F.col(col))).join(look, "__akey", "left") \
            .withColumnRenamed("__acity", out).drop("__akey")

    for col, out in [("area", "__c1"), ("area_a", "__c2"), ("area_b", "__c3")]:
        s = city_of(col, out, s)
    s = s.withColumn("tagged_city", F.col("city")) \
        .withColumn("city", F.coalesce("city", "__c1", "__c2", "__c3")).drop("__c1", "__c2", "__c3")
    return s


ENRICHED_COLUMNS = [
    "search_id", "text", "lang", "intent", "budget", "city", "area", "work_location", "house_type",
    "food_type", "cuisine", "user_type", "budget_priority", "safety_priority", "commute_priority",
    "food_priority", "compare_a", "compare_b",
]


def enrich_search_log(searches: DataFrame, vocab: Vocabulary, coords: DataFrame) -> DataFrame:
    """Language, intent, budget, entity and priority fields of every distinct search."""
    p = parse_searches(searches, vocab, coords)
    q = F.col("search_query").isNotNull()
    nullable = ["budget", "city", "area", "work_location", "house_type", "food_type", "cuisine", "user_type",
                *PRIORITY_SLOTS]
    p = p.withColumns({c: F.when(q, F.col(c)) for c in nullable})
    comp = q & (F.col("intent") == "comparison")
    p = p.withColumns({"compare_a": F.when(comp, F.col("area_a")), "compare_b": F.when(comp, F.col("area_b"))})
    return p.select(*ENRICHED_COLUMNS, "searched_at")
