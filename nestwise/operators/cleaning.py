"""Cleaning of raw listings and outlets.

Raw cells arrive as text with case, padding and junk noise.  These operators
turn them into typed, validated and de-duplicated rows.  Global statistics
(medians, quartile fences) are exact quantiles, selected over value ranges, so
that no task merges all values of a column; modes count the few labels there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions.columns import (
    FOOD_TYPES, FURNISHINGS, HOUSE_TYPES, TRAFFIC_LEVELS, canonical_label, norm_key, parse_number,
    tidy_text,
)
from nestwise.operators.quantiles import exact_quantiles
from nestwise.sources.tables import NUMERIC_TEXT_COLUMNS

LISTING_KEYS = ["city", "area", "work_location"]
LISTING_CATEGORIES = {"house_type": HOUSE_TYPES, "furnishing": FURNISHINGS, "traffic_level": TRAFFIC_LEVELS}
CLEAN_LISTING_COLUMNS = [
    "row_id", "listed_at", "city", "area", "work_location", "house_type", "furnishing", "traffic_level",
    *NUMERIC_TEXT_COLUMNS,
]
CLEAN_OUTLET_COLUMNS = [
    "outlet_id", "city", "area", "restaurant_name", "food_type", "cuisine", "avg_meal_price", "rating",
]
IQR_COLUMNS = ["size_sqft", "actual_rent", "distance_km"]


def coerce_numeric(df: DataFrame, cols: list[str], count_bad: str | None = None) -> DataFrame:
    """Parse text columns into doubles; junk becomes null.

    With ``count_bad``, add an int column counting non-null cells that failed.
    """
    out = df.withColumns({c: parse_number(F.col(c)) for c in cols})
    if count_bad:
        bad = sum(
            (F.col(f"__raw_{c}").isNotNull() & F.col(c).isNull()).cast("int") for c in cols
        )
        out = (
            df.withColumns({f"__raw_{c}": F.col(c) for c in cols})
            .withColumns({c: parse_number(F.col(c)) for c in cols})
            .withColumn(count_bad, bad)
            .drop(*[f"__raw_{c}" for c in cols])
        )
    return out


def normalize_listing_fields(raw: DataFrame) -> DataFrame:
    """Typed listing rows: normalised keys, canonical labels and parsed numbers."""
    typed = F.struct(
        *[norm_key(F.col(k)).alias(k) for k in LISTING_KEYS],
        *[canonical_label(F.col(c), labs).alias(c) for c, labs in LISTING_CATEGORIES.items()],
        *[parse_number(F.col(c)).alias(c) for c in NUMERIC_TEXT_COLUMNS],
    )
    # As rows of their own, cells are parsed once; a filter on plain columns would parse them again.
    return raw.select("row_id", "listed_at", "ingested_at", F.inline(F.array(typed)))


def listing_reject_reason() -> F.Column:
    """Why a typed listing row is rejected, or null when it is valid."""
    checks = [(F.col(k).isNull(), f"missing {k}") for k in [*LISTING_KEYS, "house_type"]]
    checks += [(F.col(c).isNull(), f"null {c}") for c in ["size_sqft", "actual_rent", "distance_km"]]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, "; "))


def dedup_keep_smallest(df: DataFrame, key: str, ignore: list[str], carry: list[str] | None = None) -> DataFrame:
    """Keep one row per distinct content (all columns but ``key`` and ``ignore``).

    The survivor is the row with the smallest ``key``; ``carry`` columns are
    taken from that row.  Null equals null.  The aggregate is algebraic, so a
    hot content group is combined map-side before the shuffle.
    """
    carry = carry or []
    content = [c for c in df.columns if c != key and c not in ignore]
    aggs = [F.min(key).alias(key)] + [F.min_by(c, F.col(key)).alias(c) for c in carry]
    return df.groupBy(*content).agg(*aggs)


def iqr_fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[float, float] | None:
    """(low, high) fences p25 - k*IQR and p75 + k*IQR over the non-null values of ``col``.

    Quartiles interpolate linearly between order statistics.
    """
    q1, q3 = exact_quantiles(df, {col: [0.25, 0.75]})[col]
    if q1 is None:
        return None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


@dataclass
class StageCounts:
    """Rows entering and leaving each cleaning stage, in order."""

    stages: list[tuple[str, int, int]] = field(default_factory=list)

    def add(self, name: str, rows_in: int, remaining: int) -> None:
        self.stages.append((name, rows_in, remaining))


def iqr_filter(df: DataFrame, cols: list[str], k: float = 1.5, counts: StageCounts | None = None,
               stage_names: list[str] | None = None, materialize_fn=None) -> DataFrame:
    """Keep rows inside the interquartile fences of each column, one column after another.

    Quartiles are recomputed on each stage's survivors; a null in the stage's
    column drops the row.
    """
    cur = df
    for i, c in enumerate(cols):
        n_in = cur.count() if counts is not None else 0
        fences = iqr_fences(cur, c, k)
        if fences is None:
            cur = cur.where(F.lit(False))
        else:
            lo, hi = fences
            cur = cur.where(F.col(c).between(F.lit(lo), F.lit(hi)))
        if materialize_fn is not None and i < len(cols) - 1:
            cur = materialize_fn(cur, f"iqr-{c}")
        if counts is not None:
            name = stage_names[i] if stage_names else f"{c} fence"
            counts.add(name, n_in, cur.count())
    return cur


def impute_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with each column's interpolated median over all non-null values."""
    medians = exact_quantiles(df, {c: [0.5] for c in cols})
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c][0]).cast("double")) for c in cols})


def impute_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with each column's commonest non-null value; ties go to the smallest."""
    row = df.agg(*[F.mode(c, True).alias(c) for c in cols]).collect()[0]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(row[c]).cast("string")) for c in cols})


def normalize_outlet_fields(raw: DataFrame) -> DataFrame:
    """Typed outlet rows: key columns normalised, names tidied, price parsed."""
    return raw.select(
        "outlet_id",
        norm_key(F.col("city")).alias("city"),
        norm_key(F.col("area")).alias("area"),
        tidy_text(F.col("restaurant_name")).alias("restaurant_name"),
        canonical_label(F.col("food_type"), FOOD_TYPES).alias("food_type"),
        tidy_text(F.col("cuisine")).alias("cuisine"),
        parse_number(F.col("avg_meal_price")).alias("avg_meal_price"),
        F.when(F.isnan("rating"), F.lit(None).cast("double")).otherwise(F.col("rating")).alias("rating"),
    )


def outlet_reject_reason(lo: float = 20.0, hi: float = 2000.0) -> F.Column:
    p = F.col("avg_meal_price")
    return (
        F.when(F.col("city").isNull(), F.lit("missing city"))
        .when(F.col("area").isNull(), F.lit("missing area"))
        .when(p.isNull(), F.lit("null avg_meal_price"))
        .when(~((p > F.lit(lo)) & (p < F.lit(hi))), F.lit("price out of range"))
    )


def price_range_filter(df: DataFrame, lo: float = 20.0, hi: float = 2000.0, col: str = "avg_meal_price") -> DataFrame:
    """Keep lo < price < hi, both strict; null prices are dropped."""
    return df.where((F.col(col) > F.lit(lo)) & (F.col(col) < F.lit(hi)))


def clean_outlets(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) outlets: typed, validated, price-filtered, de-duplicated."""
    typed = normalize_outlet_fields(raw).withColumn("reason", outlet_reject_reason())
    rejected = typed.where(F.col("reason").isNotNull())
    kept = typed.where(F.col("reason").isNull()).drop("reason")
    clean = dedup_keep_smallest(kept, "outlet_id", ignore=[]).select(*CLEAN_OUTLET_COLUMNS)
    return clean, rejected


def label_codes(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Observed labels of each category column in alphabetical (code point) order.

    The result is bounded by the canonical label sets, so it is collected.
    """
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).collect()[0]
    return {c: list(row[c] or []) for c in cols}


def encode_labels(df: DataFrame, mapping: dict[str, list[str]], suffix: str = "_code") -> DataFrame:
    """Add an int code column per category: the label's index in ``mapping``."""
    out = {}
    for c, labels in mapping.items():
        expr = F.lit(None).cast("int")
        for i, lab in reversed(list(enumerate(labels))):
            expr = F.when(F.col(c) == lab, F.lit(i)).otherwise(expr)
        out[f"{c}{suffix}"] = expr
    return df.withColumns(out)


def decode_labels(df: DataFrame, code_col: str, labels: list[str], out_col: str) -> DataFrame:
    """Map a code column back to its label."""
    arr = F.array(*[F.lit(x) for x in labels])
    return df.withColumn(out_col, F.try_element_at(arr, F.col(code_col) + 1))
