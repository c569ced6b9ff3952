"""Scores documents by the labels of their nearest labelled neighbours.

A text becomes a vector of term weights: hashed byte trigrams, and a few terms for
its shape (repeated words, short lines, symbols).  Singular vectors of the labelled
sample turn these into a small latent-semantic vector.  The sample's vectors are
broadcast; each document is compared with all of them in blocks of exact cosine
products, and the most similar ones vote, weighted by similarity.

The model holds at most ``per_label`` labelled documents for each label, chosen by
a hash of their ids, and ``TERMS`` x ``rank`` weights, whatever the corpus size.
Of several rows with one labelled id, the one whose text has the least hash counts.

Defined results: null and empty texts have only shape terms and are scored like any
other; without labelled documents every score is 0.5; labels other than 0 and 1 are
ignored; repeated rows get equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestwise.llm.common import whole_text

HASHED = 1024
SHAPES = 8
TERMS = HASHED + SHAPES
NEIGHBOURS = 15
BLOCK = 2048
SLICE = 1 << 20


def text_terms(text: str) -> np.ndarray:
    """Term weights of a whole text, at unit length for each of the two kinds."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(HASHED)
    for at in range(0, len(data) - 2, SLICE):  # bounds the index arrays of very long texts
        own = data[at:at + SLICE + 2].astype(np.uint32)
        code = (own[:-2] * 0x9E3B + own[1:-1] * 0x85EB + own[2:] * 0xC2B3) >> 3
        counts += np.bincount(code % HASHED, minlength=HASHED)
    hashed = np.sqrt(counts)
    hashed /= max(np.linalg.norm(hashed), 1e-9)
    words = text.split()
    n = max(len(words), 1)
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    symbols = sum(map(text.count, "#*$%&|<>")) / max(len(text), 1)
    shape = np.array([1.0, again, len(set(words)) / n, min(symbols * 8, 1.0), min(text.count("|") / n, 1.0),
                      min(text.count("\n") / n * 5, 1.0), 1.0 if len(words) < 20 else 0.0, 0.0 if words else 1.0])
    return np.concatenate([hashed, shape / np.linalg.norm(shape)]).astype(np.float32)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def term_vectors(texts: pa.Array) -> pa.Array:
    return pa.array([text_terms(t.as_py()) for t in texts], pa.list_(pa.float32()))


class NeighbourVote:
    """Latent-semantic vectors of labelled texts, and the vote of the nearest ones."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray, rank: int = 48):
        self.labels = labels.astype(np.float32)
        self.weight = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = terms * self.weight
        _, _, axes = np.linalg.svd(weighted, full_matrices=False)
        self.axes = np.ascontiguousarray(axes[:rank].T)
        self.vectors = self.latent(terms)

    def latent(self, terms: np.ndarray) -> np.ndarray:
        vectors = (terms * self.weight) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        out = np.empty(len(terms))
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(terms), BLOCK):
            cosine = self.latent(terms[at:at + BLOCK]) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0.0) ** 8 + 1e-6
            out[at:at + BLOCK] = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return out


def fit_votes(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> NeighbourVote | None:
    """A model from labelled rows (doc_id, quality); None without any."""
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("quality"))
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_label) for q in (0, 1)]
    sample = picked[0].unionAll(picked[1])
    rows = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
            .groupBy("labelled_id", "quality").agg(F.min(F.struct(F.xxhash64("text").alias("hash"), "text")).alias("least"))
            .select(term_vectors("least.text").alias("terms"), "quality").toArrow())
    if not rows.num_rows:
        return None
    terms = rows["terms"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, TERMS)
    order = np.lexsort((rows["quality"].to_numpy(), *terms[:, :8].T))  # the model does not depend on the order of rows
    return NeighbourVote(terms[order], rows["quality"].to_numpy()[order])


def quality_score(docs: DataFrame, model: NeighbourVote | None, text: str = "text") -> Column:
    """The score (0 to 1) of each text; higher means that label 1 is likelier."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        model = shared.value
        if model is None or not len(texts):
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(np.concatenate([
            model.score(np.stack([text_terms(t.as_py()) for t in texts[at:at + BLOCK]])) for at in range(0, len(texts), BLOCK)]))

    return run.asNondeterministic()(whole_text(text))  # so that a filter on the score does not compute it twice
