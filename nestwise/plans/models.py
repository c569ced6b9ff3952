"""Model jobs over the feature table: labels, splits, rent models, segments."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestwise.functions.columns import norm_key, round_even
from nestwise.ml import labels as LB
from nestwise.ml import rent as RM
from nestwise.ml.register import trained
from nestwise.ml.segments import k_means, with_segment
from nestwise.operators.common import first_by_order
from nestwise.plans.prepared import LISTING_TABLES, prepared
from nestwise.session import materialize

SEGMENT_FEATURES = [
    "house_code", "size_sqft", "furnishing_code", "avg_meal_price", "accident_count", "crime_count",
    "police_station_count", "traffic_code", "congestion_index", "distance_km", "risk_index", "traffic_score",
]
DENSITY_FEATURES = [*SEGMENT_FEATURES, "overall_score", "accessibility_score"]
#: Name of the rent model in the register; a new number when its settings change, so that older ones are not used.
RENT_MODEL = "rent-2"
RENT_REPORT = "model string, train_r2 double, test_r2 double, gap double, test_mae double, selected boolean"
IMPORTANCES = "position int, feature string, importance double"
SEGMENT_NAMES = ["Budget-friendly", "Balanced", "Premium"]


def threshold_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed rent-and-safety suitability class of every listing."""
    return LB.threshold_labels(prepared(spark, base_dir).features()).select("row_id", "class", "label")


def quantile_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative cost-and-safety score of every listing cut at its tertiles."""
    return LB.quantile_labels(prepared(spark, base_dir).features()).select("row_id", "score", "class")


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share per suitability class under both labelling schemes."""
    f = prepared(spark, base_dir).features()
    return LB.class_distribution(LB.quantile_labels(f), "quantile").unionByName(
        LB.class_distribution(LB.threshold_labels(f), "threshold"))


def _sides(spark, base_dir) -> DataFrame:
    p = prepared(spark, base_dir)
    return p.keep("sides", lambda: materialize(
        LB.split_sides(p.features().select("row_id", "house_code")).select("row_id", "side"), "sides"))


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 split of clean listings, stratified by house type, repeatable."""
    return _sides(spark, base_dir)


def target_encode_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area and city mean-rent encodings fitted on training rows."""
    f = prepared(spark, base_dir).features().join(_sides(spark, base_dir), "row_id")
    area, city, glob = RM.fit_encodings(f.where(F.col("side") == "train"))
    return RM.apply_encodings(f, area, city, glob).select("row_id", "area_enc", "city_enc")


def rent_interaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five interaction terms of the rent model."""
    f = prepared(spark, base_dir).features().join(_sides(spark, base_dir), "row_id")
    area, city, glob = RM.fit_encodings(f.where(F.col("side") == "train"))
    return RM.interaction_terms(RM.apply_encodings(f, area, city, glob)).select("row_id", *RM.INTERACTIONS)


def _stand_in(spark, base_dir) -> dict[str, DataFrame]:
    f = prepared(spark, base_dir).features()
    sides = f.select("row_id", F.when(F.col("row_id") % 5 == 0, F.lit("test")).otherwise(F.lit("train")).alias("side"))
    return RM.stand_in_predictions(f, sides)


def _metrics_rows(spark, base_dir) -> list[tuple]:
    rows = []
    for name, df in _stand_in(spark, base_dir).items():
        rows.append(RM.regression_row(name, df.where(F.col("side") == "train"), df.where(F.col("side") == "test")))
    return rows


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test log-space R2, gap and test MAE of the mean-rent predictors."""
    return spark.createDataFrame(_metrics_rows(spark, base_dir),
                                 "predictor string, train_r2 double, test_r2 double, gap double, test_mae double")


def select_rent_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predictor with the best test R2 penalised by half the gap; ties to the first listed."""
    rows = RM.select_rows(_metrics_rows(spark, base_dir), prefer_last=False)
    out = [(r[0], r[2] - 0.5 * abs(r[3]) if r[2] is not None else None, r[5]) for r in rows]
    return spark.createDataFrame(out, "predictor string, criterion double, selected boolean")


def diagnose_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overfitting flag and verdict of each predictor."""
    m = regression_metrics(spark, base_dir)
    t = F.col("test_r2")
    verdict = F.when(t >= 0.80, "Strong").when(t >= 0.70, "Good").when(t >= 0.60, "Acceptable") \
        .otherwise("Needs improvement")
    return m.select("predictor", (F.col("gap") >= 0.10).alias("overfit"), verdict.alias("verdict"))


def rent_test_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 smallest-row_id test predictions with their errors."""
    df = _stand_in(spark, base_dir)["area_type"].where(F.col("side") == "test")
    top = df.orderBy("row_id").limit(20)
    w = Window.orderBy("row_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "row_id", "actual_rent", "predicted",
                      round_even(F.col("predicted") - F.col("actual_rent"), 0).alias("error"))


def _pairs(spark, base_dir):
    return LB.classification_pairs(prepared(spark, base_dir).features())


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """3 x 3 counts of predicted (threshold) against actual (quantile) classes."""
    return LB.confusion_matrix(_pairs(spark, base_dir))


def suitability_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, accuracy."""
    return LB.classification_report(_pairs(spark, base_dir))


def standardized(features: DataFrame, cols: list[str]) -> DataFrame:
    """``z``: (x - mean) / population deviation per column; a constant column gives 0."""
    st = features.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]) \
        .collect()[0]
    zs = []
    for c in cols:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        zs.append(F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return features.withColumn("z", F.array(*zs))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourteen density-model features of every listing, standardised."""
    return standardized(prepared(spark, base_dir).features(), DENSITY_FEATURES).select("row_id", "z")


def _segments(spark, base_dir, starts: int = 10, max_iter: int = 300) -> DataFrame:
    p = prepared(spark, base_dir)

    def build():
        data = materialize(standardized(p.features(), SEGMENT_FEATURES).select(
            "row_id", "actual_rent", "monthly_food_cost", "commute_cost", "safety_score", "overall_score", "z"), "segment-input")
        out = with_segment(data, k_means(data, len(SEGMENT_NAMES), starts, max_iter), "area_cluster")
        order = out.groupBy("area_cluster").agg(
            (F.avg("actual_rent") + F.avg("monthly_food_cost") + F.avg("commute_cost")).alias("cost"))
        names = F.array(*[F.lit(n) for n in SEGMENT_NAMES])
        order = order.withColumn("cluster_name", F.element_at(names, F.row_number().over(
            Window.orderBy("cost", "area_cluster")).cast("int")))
        out = out.join(F.broadcast(order.select("area_cluster", "cluster_name")), "area_cluster")
        return materialize(out.drop("z"), "segments")
    return p.keep(f"segments-{starts}-{max_iter}", build)


def segment_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three k-means segments of listings named by cost."""
    return _segments(spark, base_dir).select("row_id", "area_cluster", "cluster_name")


def segment_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average rent, food, commute, safety and overall score of each segment."""
    s = _segments(spark, base_dir)
    return s.groupBy("area_cluster", "cluster_name").agg(
        F.count(F.lit(1)).alias("listings"),
        round_even(F.avg("actual_rent"), 2).alias("mean_rent"),
        round_even(F.avg("monthly_food_cost"), 2).alias("mean_food"),
        round_even(F.avg("commute_cost"), 2).alias("mean_commute"),
        round_even(F.avg("safety_score"), 2).alias("mean_safety"),
        round_even(F.avg("overall_score"), 2).alias("mean_overall"),
    )


def ranked_cluster_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked rows per request and segment name."""
    from nestwise.plans.serving import _ranked_with_city
    f = prepared(spark, base_dir).features().select("row_id", "city", "area", "work_location")
    named = f.join(_segments(spark, base_dir).select("row_id", "cluster_name"), "row_id") \
        .where(F.col("cluster_name").isNotNull())
    first = first_by_order(named, ["city", "area", "work_location"], ["row_id"], ["cluster_name"])
    ranked = _ranked_with_city(spark, base_dir)
    j = ranked.join(first, ["city", "area", "work_location"], "inner")
    return j.groupBy("request_id", "cluster_name").agg(F.count(F.lit(1)).alias("rows"))


# Rent models ------------------------------------------------------------------

def _train_rents(spark: SparkSession, base_dir: str, path: str) -> None:
    """Fit both rent models, and save the better one in ``path`` with its encodings, importances and the comparison."""
    p = prepared(spark, base_dir)
    f = p.features().join(_sides(spark, base_dir), "row_id")
    train = f.where(F.col("side") == "train")
    area, city, glob = RM.fit_encodings(train)
    area, city = materialize(area, "rent-area-enc"), materialize(city, "rent-city-enc")
    frame = materialize(RM.rent_frame(f, area, city, glob), "rent-frame")
    inputs = RM.training_inputs(train, "rent-training")
    tr, te = frame.where(F.col("side") == "train"), frame.where(F.col("side") == "test")
    fitted = {name: RM.fit_pipeline(inputs, estimator) for name, estimator in RM.estimators().items()}
    rows = RM.select_rows([RM.regression_row(name, RM.predict(m, tr), RM.predict(m, te)) for name, m in fitted.items()], prefer_last=True)
    chosen = next(r[0] for r in rows if r[5])
    RM.save_bundle(path, fitted[chosen], area, city, glob, p.category_codes(), chosen)
    spark.createDataFrame(rows, RENT_REPORT).coalesce(1).write.parquet(f"{path}/report")
    weights = fitted[chosen].stages[-1].featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    largest = sorted(((w / total, name) for name, w in zip(RM.RENT_FEATURES, weights)), key=lambda x: (-x[0], x[1]))
    spark.createDataFrame([(n, name, w) for n, (w, name) in enumerate(largest, 1)], IMPORTANCES).coalesce(1).write.parquet(f"{path}/importances")


def rent_bundle(spark: SparkSession, base_dir: str) -> str:
    """The folder of the rent model trained on the present listings and outlets; trains it if there is none."""
    return trained(spark, base_dir, RENT_MODEL, LISTING_TABLES, lambda path: _train_rents(spark, base_dir, path))


def train_rent_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest and boosted rent models compared on a held-out fifth; one is selected and registered."""
    return spark.read.schema(RENT_REPORT).parquet(f"{rent_bundle(spark, base_dir)}/report")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each feature of the registered rent model, largest first."""
    return spark.read.schema(IMPORTANCES).parquet(f"{rent_bundle(spark, base_dir)}/importances")


def _bundle(spark, base_dir):
    return RM.load_bundle(spark, rent_bundle(spark, base_dir))


def score_listing_rents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted monthly rent of every listing from the saved bundle."""
    model, area, city, meta = _bundle(spark, base_dir)
    frame = RM.rent_frame(prepared(spark, base_dir).features(), area, city, meta["global_mean"])
    return RM.predict(model, frame).select("row_id", round_even(F.col("predicted"), 0).alias("predicted_rent"))


def _what_if(spark, base_dir) -> DataFrame:
    p = prepared(spark, base_dir)

    def build():
        model, area, city, meta = _bundle(spark, base_dir)
        labels = meta["codes"].get("house_type", ["1BHK", "2BHK", "PG"])
        frame = RM.what_if_frame(p.summary(), {lab: i for i, lab in enumerate(labels)})
        frame = RM.interaction_terms(RM.apply_encodings(frame, area, city, meta["global_mean"]))
        out = RM.predict(model, frame).select("city", "area", "work_location", "house_type",
                                              F.col("predicted").alias("predicted_rent"))
        return materialize(out, "what-if-rents")
    return p.keep("what_if", build)


def what_if_rents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted rent of every summary row as each house type."""
    return _what_if(spark, base_dir)


def rank_areas_with_model_rents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked areas priced with the model's rent for the requested house type."""
    from nestwise.operators import ranking
    from nestwise.sources.tables import read_raw
    return ranking.rank_areas(read_raw(spark, base_dir, "rank_requests"), prepared(spark, base_dir).summary(),
                              rents=_what_if(spark, base_dir))


def cross_validate_rent(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated log-space R2 of default forest and boosted models on training rows."""
    p = prepared(spark, base_dir)
    f = p.features().join(_sides(spark, base_dir), "row_id").where(F.col("side") == "train")
    f = f.withColumn("fold", (F.pmod(F.xxhash64("row_id", F.lit(7)), F.lit(folds)) + 1).cast("int"))
    f = materialize(f, "cv-input")

    def score(family: str, fold: int) -> float | None:
        tr, te = f.where(F.col("fold") != fold), f.where(F.col("fold") == fold)
        area, city, glob = RM.fit_encodings(tr)
        model = RM.fit_pipeline(RM.training_inputs(tr, "cv-fold"), RM.estimators()[family])
        return RM.log_r2(RM.predict(model, RM.rent_frame(te, area, city, glob)), "actual_rent", "predicted")

    fits = [(family, fold) for family in ("forest", "boosted") for fold in range(1, folds + 1)]
    with ThreadPool(2) as pool:  # the many short jobs of one fit leave workers idle
        scores = dict(zip(fits, pool.starmap(score, fits)))
    rows = []
    for family in ("forest", "boosted"):
        own = [scores[family, fold] for fold in range(1, folds + 1)]
        rows += [(family, fold, r2, None) for fold, r2 in enumerate(own, 1)]
        known = [r2 for r2 in own if r2 is not None]
        rows.append((family, 0, fmean(known), pstdev(known)) if known else (family, 0, None, None))
    return spark.createDataFrame(rows, "family string, fold int, r2 double, std_r2 double")
