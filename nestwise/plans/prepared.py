"""Shared derived tables of one input folder: clean listings, outlets, features, summary.

The derived tables are built once per Spark application and state of their input tables, and
written to the shared scratch area, so every job that needs them reads files
instead of recomputing parsing, de-duplication and the sequential quartile
fences.  This mirrors the serving design: the summary is a materialised table
that ranking and comparison read.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.operators.cleaning import (
    CLEAN_LISTING_COLUMNS, IQR_COLUMNS, StageCounts, clean_outlets, dedup_keep_smallest, iqr_filter,
    listing_reject_reason, normalize_listing_fields,
)
from nestwise.operators.features import build_features
from nestwise.operators.summaries import area_summary
from nestwise.session import materialize
from nestwise.sources.tables import read_raw, table_states

#: The tables that the feature table and most results depend on.
LISTING_TABLES = ("listings", "outlets")
STAGE_NAMES = ["read", "validation", "de-duplication", "size fence", "rent fence", "distance fence"]


class Prepared:
    """Lazily built, materialised derived tables of one input folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, tuple] = {}
        self._lock = threading.RLock()

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base_dir, name)

    def keep(self, key: str, build, tables: tuple[str, ...] = LISTING_TABLES):
        """What ``build`` returns, kept under ``key`` until a file of the ``tables`` it depends on changes."""
        state = table_states(self.spark, self.base_dir, tables)
        with self._lock:
            if key not in self._cache or self._cache[key][0] != state:
                self._cache[key] = state, build()
            return self._cache[key][1]

    # listings -------------------------------------------------------------
    def typed_listings(self) -> DataFrame:
        """All listings typed and tagged with a reject reason (null when valid)."""
        return normalize_listing_fields(self.raw("listings")).withColumn("reason", listing_reject_reason())

    def listing_quarantine(self) -> DataFrame:
        return self.typed_listings().where(F.col("reason").isNotNull())

    def deduped_listings(self) -> DataFrame:
        """Valid listings with re-scraped copies removed (smallest row_id kept)."""
        def build():
            valid = self.typed_listings().where(F.col("reason").isNull()).drop("reason", "ingested_at")
            dd = dedup_keep_smallest(valid, "row_id", ignore=["listed_at"], carry=["listed_at"])
            return materialize(dd.select(*CLEAN_LISTING_COLUMNS), "dedup-listings")
        return self.keep("deduped_listings", build, ("listings",))

    def clean_listings(self) -> DataFrame:
        """De-duplicated listings inside the size, rent and distance fences."""
        return self.keep("clean_listings", lambda: materialize(
            iqr_filter(self.deduped_listings(), IQR_COLUMNS), "clean-listings"), ("listings",))

    def cleaning_counts(self) -> StageCounts:
        """Rows in and out of every cleaning stage (computed only when asked for)."""
        def build():
            counts = StageCounts()
            n_read = self.raw("listings").count()
            counts.add("read", n_read, n_read)
            n_valid = self.typed_listings().where(F.col("reason").isNull()).count()
            counts.add("validation", n_read, n_valid)
            dd = self.deduped_listings()
            counts.add("de-duplication", n_valid, dd.count())
            iqr_filter(dd, IQR_COLUMNS, counts=counts, stage_names=STAGE_NAMES[3:])
            return counts
        return self.keep("cleaning_counts", build, ("listings",))

    # outlets --------------------------------------------------------------
    def _outlets(self):
        clean, rejected = clean_outlets(self.raw("outlets"))
        return materialize(clean, "clean-outlets"), rejected

    def clean_outlets(self) -> DataFrame:
        return self.keep("outlets", self._outlets, ("outlets",))[0]

    def outlet_quarantine(self) -> DataFrame:
        return self.keep("outlets", self._outlets, ("outlets",))[1]

    # features and summary -------------------------------------------------
    def _features(self):
        feats, codes = build_features(self.clean_listings(), self.clean_outlets())
        return materialize(feats, "features"), codes

    def features(self) -> DataFrame:
        return self.keep("features", self._features)[0]

    def category_codes(self) -> dict[str, list[str]]:
        return self.keep("features", self._features)[1]

    def summary(self) -> DataFrame:
        return self.keep("summary", lambda: materialize(area_summary(self.features()), "area-summary"))


_REGISTRY: dict[tuple[str, str], Prepared] = {}
_REG_LOCK = threading.Lock()


def prepared(spark: SparkSession, base_dir: str) -> Prepared:
    """The shared derived tables of ``base_dir`` for this Spark application."""
    key = (spark.sparkContext.applicationId, os.path.abspath(base_dir) if "://" not in base_dir else base_dir)
    with _REG_LOCK:
        return _REGISTRY.setdefault(key, Prepared(spark, base_dir))
