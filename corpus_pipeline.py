"""Prepares a text corpus for training: quality, near duplicates, repeated passages, personal data, packing.

Every stage takes (spark, docs, base_dir) and returns what is left of ``docs``;
the last one returns the packed sequences.  ``run`` writes each result to the
shared checkpoint folder and reads it again, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestwise.llm import jobs, packing, pii, quality_model, simhash, substrings
from nestwise.llm.common import read_table
from nestwise.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    score = quality_model.quality_score(docs, jobs.fit_quality(spark, base_dir))
    return docs.where(score >= jobs.ACCEPTED)


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has too."""
    return substrings.drop_repeated_passages(docs, spans=False)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return pii.mask_documents(docs, pii.fit_tagger(docs))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``base_dir`` that pass every stage."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
