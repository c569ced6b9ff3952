"""Jobs over a folder of corpus tables; each takes (spark, base_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.llm import packing, pii, quality_model, quality_rules, resampling, simhash, substrings, vector_search
from nestwise.llm.bpe import byte_bpe
from nestwise.llm.common import read_table, whole_text


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has too, with the spans kept and removed."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return substrings.drop_repeated_passages(docs)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text decoded from these."""
    encode, decode = byte_bpe(spark, vocabulary_file("byte_bpe_50k.json"))
    ids = read_table(spark, base_dir, "documents").select("doc_id", encode(whole_text()).alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"))


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary_file("word_bpe_49k.json"))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", pii.personal_data(docs, pii.fit_tagger(docs)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    ruled = F.filter("found", lambda s: ~s["kind"].startswith("likely_"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind))
    return found.select(
        "doc_id", *[count(k).cast("long").alias(f"n_{k}") for k in pii.KINDS],
        F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents whose labels no model may see."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_quality(spark: SparkSession, base_dir: str) -> quality_model.NeighbourVote | None:
    labels = read_table(spark, base_dir, "labels").where(~held_out())
    return quality_model.fit_votes(read_table(spark, base_dir, "documents"), labels)


#: Documents with a lower score are predicted to be of low quality.
ACCEPTED = 0.3


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document by its labelled neighbours."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_model.quality_score(docs, fit_quality(spark, base_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def apply_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it is usual for its language and source."""
    return quality_rules.judge(read_table(spark, base_dir, "documents"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def draw_towards_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The importance weight of every document, and the rank of the quarter that resembles the benchmark texts most."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 rows with the highest inner product for every twentieth embedding, components taken in 64ths."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", vector_search.whole_numbers("embedding", 64).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0)
