"""Finds the listings that suit a request better than every listing loaded before them.

A listing that an earlier one equals or beats in rent, meal price, distance and safety at
once can't be the best so far for anybody who eats out, whatever the budget and priorities.
The others, called leaders here, stay few as listings grow, so only they meet requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestwise.functions.scoring import PRESETS
from nestwise.operators.ranking import PRIORITY_COLUMNS, score_candidates
from nestwise.operators.shortlist import ANYWHERE

GROUP = ["city", "house_type", "work_location"]
MEASURES = ["rent", "avg_meal_price", "distance_km", "safety_score"]
LEADERS = ("city string, house_type string, work_location string, rent double, avg_meal_price double, distance_km double, "
           "safety_score double, ingested_at timestamp, row_id long")
EQUAL = 1e-9  # scores less than this apart are equal


def offers(accepted: DataFrame) -> DataFrame:
    """What accepted listings offer by their own values; those without a meal price or safety score are left out."""
    rows = accepted.withColumns({"rent": F.col("actual_rent"), "safety_score": F.col("actual_safety_score")})
    return rows.select(*GROUP, *MEASURES, "ingested_at", "row_id").dropna(subset=MEASURES)


def unbeaten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows, sorted by group and time, that no earlier row of the batches equals or beats in all measures."""
    group, best = None, np.empty((0, len(MEASURES)))
    for batch in batches:
        values = batch[MEASURES].to_numpy() * [1, 1, 1, -1]  # less is better, but for safety
        kept = np.zeros(len(batch), bool)
        for n, own in enumerate(batch[GROUP].itertuples(index=False, name=None)):
            if own != group:
                group, best = own, best[:0]
            if not (best <= values[n]).all(axis=1).any():
                best = np.vstack([best[~(values[n] <= best).all(axis=1)], values[n]])
                kept[n] = True
        yield batch[kept]


def leaders(listings: DataFrame) -> DataFrame:
    """``listings`` (of ``offers``) without most of those that an earlier one equals or beats.

    Large groups are split into ranges of time, each compared within itself.  So a few beaten
    listings may stay; they raise no alerts.
    """
    first = F.min(F.struct("ingested_at", "row_id")).alias("first")  # copies are merged before the shuffle
    distinct = listings.groupBy(*GROUP, *MEASURES).agg(first).select(*GROUP, *MEASURES, "first.*")
    order = [*GROUP, "ingested_at", "row_id"]
    return distinct.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(unbeaten, LEADERS)


def alerts(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """(request_id, row_id, alerted_at, tcol, score) of the ``listings`` that beat all earlier ones and came after the request.

    ``requests`` are those of ``shortlist.read_requests`` with ``requested_at``; ``listings`` those of ``leaders``.
    Requests that ask for the same share one search.
    """
    same = ["city", "house_type", "place", "monthly_budget", "eating_frequency", *PRIORITY_COLUMNS]
    asked = requests.groupBy(*same).agg(F.min("request_id").alias("asked_id"))
    placed = asked.where(F.col("place") != ANYWHERE).join(listings.withColumnRenamed("work_location", "place"), ["city", "house_type", "place"])
    anywhere = asked.where(F.col("place") == ANYWHERE).join(listings.drop("work_location"), ["city", "house_type"])
    scored = score_candidates(placed.unionByName(anywhere), PRESETS["web"])
    earlier = Window.partitionBy("asked_id").orderBy("ingested_at", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    better = scored.withColumn("before", F.max("raw_score").over(earlier)).where(
        F.col("before").isNull() | (F.col("raw_score") - F.col("before") >= EQUAL))
    found = better.select("asked_id", "row_id", F.col("ingested_at").alias("alerted_at"), "tcol", F.col("raw_score").alias("score"))
    return requests.join(asked, same).join(found, "asked_id").where(F.col("alerted_at") > F.col("requested_at")).select(
        "request_id", "row_id", "alerted_at", "tcol", "score")
