"""Hand-worked boundary cases of the column rules, scoring presets and small operators."""

import pytest
from pyspark.sql import functions as F

from nestwise.functions.columns import WS_CHARACTERS, norm_key, parse_number, round_even, rupees, strip_ws, title_case
from nestwise.functions.scoring import DASHBOARD, WEB, affordability, commute_score, food_score, weighted_score
from nestwise.operators.cleaning import iqr_fences, listing_reject_reason, normalize_listing_fields
from nestwise.operators.features import risk_scores
from nestwise.operators.text import comparison_sides, extract_budget, normalize_text
from nestwise.sources.tables import SCHEMAS


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_parse_number_accepts_numerals_only(spark):
    cases = {"850": 850.0, " 850 ": 850.0, "850.0": 850.0, "8.5e+02": 850.0, "\t12 ": 12.0,
             "n/a": None, "": None, "NaN": None, "--": None, "12d": None, "Rs.12,500": None, None: None}
    for raw, want in cases.items():
        assert one(spark, parse_number, raw) == want, raw


def test_norm_key_strips_collapses_and_nulls(spark):
    assert one(spark, norm_key, "  Belvast \t ") == "belvast"
    assert one(spark, norm_key, "Kalv  Colony") == "kalv colony"
    assert one(spark, norm_key, "NaN") is None
    assert one(spark, norm_key, "   ") is None


def test_every_kind_of_space_is_stripped_and_no_other_character(spark):
    texts = [f"{chr(n)}a b{chr(n)}" for n in range(1, 0x3100)]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", strip_ws("v").alias("r")).collect()
    assert all(r.r == r.v.strip() for r in rows)
    assert sum(r.r == "a b" for r in rows) == len(WS_CHARACTERS)


def test_number_cells_are_parsed_once_under_a_filter(spark, tmp_path, capsys):
    spark.createDataFrame([], SCHEMAS["listings"]).write.parquet(str(tmp_path / "listings"))
    raw = spark.read.schema(SCHEMAS["listings"]).parquet(str(tmp_path / "listings"))
    normalize_listing_fields(raw).where(listing_reject_reason().isNull()).explain("formatted")
    conditions = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Condition")]
    assert conditions and not any("RLIKE" in c for c in conditions)


def test_title_case_matches_python_title(spark):
    for raw in ["OMX Road", "J.P. Extension", "st. ambel cross", "  kalv  colony", "2bhk flat"]:
        assert one(spark, title_case, raw) == raw.title()


def test_round_even_halves(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,), (0.125,)], "v double")
    got = [r[0] for r in df.select(round_even(F.col("v"), 0)).collect()]
    assert got == [2.0, 4.0, 0.0, 0.0]
    assert df.select(round_even(F.col("v"), 2)).collect()[3][0] == 0.12


def test_risk_scores_example(spark):
    df = spark.createDataFrame([(10.0, 5.0, 2, 6.5, 80.0, 3.0, 5.0)],
                               "crime_count double, accident_count double, traffic_code int, congestion_index double, "
                               "safety_score double, police_station_count double, distance_km double")
    r = risk_scores(df).collect()[0]
    assert (r.risk_index, r.traffic_score, r.overall_score, r.accessibility_score) == (8.0, 13.0, 59.0, 0.5)


@pytest.mark.parametrize("preset,want", [(WEB, 66.0), (DASHBOARD, 74.42)])
def test_score_presets(spark, preset, want):
    df = spark.createDataFrame([(17040.0, 20000, 80.0, 1040.0, 6000.0)],
                               "tcol double, budget int, safety double, commute double, food double")
    parts = [affordability(F.col("tcol"), F.col("budget"), preset), F.col("safety"),
             commute_score(F.col("commute"), preset), food_score(F.col("food"), preset)]
    s = df.select(round_even(weighted_score(parts, [F.lit(2)] * 4), 2)).collect()[0][0]
    assert s == want


def test_affordability_bands(spark):
    df = spark.createDataFrame([(t,) for t in (16000.0, 16001.0, 28000.0, 28001.0)], "tcol double")
    got = [r[0] for r in df.select(affordability(F.col("tcol"), F.lit(20000), WEB)).collect()]
    assert got == [100.0, 85.0, 45.0, 20.0]


def test_iqr_fences_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double")
    assert iqr_fences(df, "x") == (-1.0, 7.0)


def test_text_rules(spark):
    assert one(spark, normalize_text, "Safe!! PG") == "safe  pg"
    assert one(spark, normalize_text, None) == ""
    assert one(spark, extract_budget, "under 15000") == 15000
    assert one(spark, extract_budget, "15,000") is None
    assert one(spark, extract_budget, "1234567") == 123456
    assert one(spark, extract_budget, "बजट १५०००") == 15000


def test_comparison_sides(spark):
    df = spark.createDataFrame([("compare kalv park vs selvi nagar under 20000",)], "t string")
    m, a, b = comparison_sides(F.col("t"))
    r = df.select(m, a, b).collect()[0]
    assert tuple(r) == (True, "kalv park", "selvi nagar")


def test_rupees_format(spark):
    assert one(spark, rupees, 17040.4, "v double") == "Rs.17,040"
    assert one(spark, rupees, None, "v double") == "Rs.0"
