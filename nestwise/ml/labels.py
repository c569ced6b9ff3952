"""Suitability labels, repeatable splits and label statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestwise.functions.columns import round_even
from nestwise.functions.scoring import CLASS_LABELS
from nestwise.operators.quantiles import exact_quantiles

# Fixed rule thresholds: (max rent, min safety) for classes 0 and 1.
THRESHOLD_RULES = [(10000.0, 75.0), (20000.0, 55.0)]
HASH_BUCKET_BITS = 20


def threshold_labels(features: DataFrame) -> DataFrame:
    r, s = F.col("actual_rent"), F.col("safety_score")
    (r0, s0), (r1, s1) = THRESHOLD_RULES
    cls = F.when((r <= r0) & (s >= s0), F.lit(0)).when((r <= r1) & (s >= s1), F.lit(1)).otherwise(F.lit(2))
    labels = F.array(*[F.lit(x) for x in CLASS_LABELS])
    return features.withColumn("class", cls).withColumn("label", F.element_at(labels, F.col("class") + 1))


def quantile_labels(features: DataFrame) -> DataFrame:
    """Relative cost-and-safety score over the whole table, cut at its 0.33 and 0.66 quantiles."""
    tcol = F.col("actual_rent") + F.col("monthly_food_cost") + F.col("commute_cost")
    df = features.withColumn("tcol", tcol)
    b = df.agg(F.min("tcol").alias("tmin"), F.max("tcol").alias("tmax"),
               F.min("safety_score").alias("smin"), F.max("safety_score").alias("smax")).collect()[0]

    def mm(c, lo, hi):
        if lo is None or hi is None or hi == lo:
            return F.lit(None).cast("double")
        return (F.col(c) - F.lit(lo)) / F.lit(hi - lo)

    score = F.lit(0.55) * F.lit(100.0) * (F.lit(1.0) - mm("tcol", b["tmin"], b["tmax"])) \
        + F.lit(0.45) * F.lit(100.0) * mm("safety_score", b["smin"], b["smax"])
    df = df.withColumn("score", score)
    q66, q33 = exact_quantiles(df, {"score": [0.66, 0.33]})["score"]
    if q66 is None:
        return df.withColumn("class", F.lit(None).cast("int"))
    cls = F.when(F.col("score") >= F.lit(q66), F.lit(0)).when(F.col("score") <= F.lit(q33), F.lit(2)) \
        .when(F.col("score").isNotNull(), F.lit(1))
    return df.withColumn("class", cls.cast("int"))


def class_distribution(labelled: DataFrame, scheme: str) -> DataFrame:
    """Rows and share per class 0..2, including empty classes."""
    spark = labelled.sparkSession
    classes = spark.createDataFrame([(scheme, i) for i in range(3)], "scheme string, class int")
    counts = labelled.where(F.col("class").isNotNull()).groupBy("class").agg(F.count(F.lit(1)).alias("rows"))
    j = classes.join(F.broadcast(counts), "class", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    total = F.sum("rows").over(Window.partitionBy("scheme"))
    return j.select("scheme", "class", "rows",
                    round_even(F.lit(100.0) * F.col("rows") / F.greatest(total, F.lit(1)).cast("double"), 2).alias("pct"))


def split_sides(df: DataFrame, test_fraction: float = 0.2, stratum: str | None = "house_code",
                key: str = "row_id", seed: int = 42) -> DataFrame:
    """Repeatable train/test split: exactly round(fraction x n) test rows per stratum.

    Rows are ordered by a hash of the key.  Counting per (stratum, hash
    bucket) finds the bucket where the test quota ends; only that bucket's
    rows are ranked, so no task ever sees a whole stratum.  The split depends
    only on the key, the seed and the parameters.
    """
    s = F.col(stratum) if stratum else F.lit(0)
    h = F.xxhash64(F.col(key), F.lit(seed))
    hb = df.withColumns({"__s": s, "__h": h}).withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - HASH_BUCKET_BITS))
    counts = hb.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy("__s").orderBy("__b")
    cum = counts.withColumns({
        "__before": F.coalesce(F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "__n": F.sum("__c").over(Window.partitionBy("__s")),
    }).withColumn("__k", F.rint(F.col("__n").cast("double") * F.lit(test_fraction)).cast("long"))
    bounds = cum.where((F.col("__before") < F.col("__k")) & (F.col("__before") + F.col("__c") >= F.col("__k"))) \
        .select("__s", F.col("__b").alias("__bb"), (F.col("__k") - F.col("__before")).alias("__need"))
    j = hb.join(bounds, "__s", "left")
    below = F.col("__bb").isNotNull() & (F.col("__b") < F.col("__bb"))
    at = F.col("__bb").isNotNull() & (F.col("__b") == F.col("__bb"))
    edge = j.where(at).withColumn("__r", F.row_number().over(
        Window.partitionBy("__s").orderBy(F.col("__h"), F.col(key))))
    edge = edge.withColumn("side", F.when(F.col("__r") <= F.col("__need"), F.lit("test")).otherwise(F.lit("train")))
    rest = j.where(~at | F.col("__bb").isNull()).withColumn(
        "side", F.when(below, F.lit("test")).otherwise(F.lit("train")))
    cols = [c for c in df.columns] + ["side"]
    return rest.select(*cols).unionByName(edge.select(*cols))


def numbered(rows: DataFrame, stratum: str | None = None, key: str = "row_id", buckets: int = 4096) -> DataFrame:
    """``rows`` with ``place``, counting from 0 without gaps, in each ``stratum`` if given.

    Rows are counted by hash bucket, and only one bucket is sorted at a time.
    """
    own = [stratum] if stratum else []
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = F.sum("count").over(Window.partitionBy(*own).orderBy("bucket")) - F.col("count")  # over at most so many buckets
    starts = rows.groupBy(*own, "bucket").count().select(*own, "bucket", before.alias("start"))
    place = F.row_number().over(Window.partitionBy(*own, "bucket").orderBy(key)) - 1
    return rows.join(starts, [*own, "bucket"]).withColumn("place", F.col("start") + place).drop("bucket", "start")


def exact_folds(rows: DataFrame, folds: int, stratum: str, key: str = "row_id") -> DataFrame:
    """``rows`` with ``fold`` from 1; within a stratum, fold sizes differ by at most one however the rows are partitioned."""
    return numbered(rows, stratum, key).withColumn("fold", (F.col("place") % folds + 1).cast("int")).drop("place")


def classification_pairs(features: DataFrame) -> DataFrame:
    """(row_id, actual, predicted): quantile class as actual, threshold class as predicted."""
    q = quantile_labels(features).select("row_id", F.col("class").alias("actual"))
    t = threshold_labels(features).select("row_id", F.col("class").alias("predicted"))
    return q.join(t, "row_id").where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    spark = pairs.sparkSession
    g = pairs.groupBy("actual").pivot("predicted", [0, 1, 2]).agg(F.count(F.lit(1)))
    base = spark.createDataFrame([(i,) for i in range(3)], "actual int")
    j = base.join(g, "actual", "left")
    return j.select(F.col("actual").cast("int"), *[F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(f"pred_{i}")
                                                   for i in range(3)])


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; macro and weighted means; accuracy."""
    cm = confusion_matrix(pairs).collect()
    m = {r["actual"]: [r[f"pred_{j}"] for j in range(3)] for r in cm}
    total = sum(sum(v) for v in m.values())
    rows = []
    for c in range(3):
        tp = m[c][c]
        pred = sum(m[a][c] for a in range(3))
        sup = sum(m[c])
        p = tp / pred if pred else 0.0
        r = tp / sup if sup else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        rows.append((str(c), p, r, f, sup))
    macro = tuple(sum(x[i] for x in rows) / 3 for i in (1, 2, 3))
    weighted = tuple(sum(x[i] * x[4] for x in rows) / total if total else 0.0 for i in (1, 2, 3))
    acc = sum(m[c][c] for c in range(3)) / total if total else 0.0
    rows.append(("macro", *macro, total))
    rows.append(("weighted", *weighted, total))
    rows.append(("accuracy", None, None, acc, total))
    return pairs.sparkSession.createDataFrame(
        rows, "row string, precision double, recall double, f1 double, support bigint")
