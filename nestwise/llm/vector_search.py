"""Exact top-k search by inner product, with bounds from segment statistics.

Vectors are cut into segments of equal width.  The means and deviations of two
vectors' segments give a distance that the vectors cannot fall below, and so a score
that they cannot exceed.  Bounds go from a few wide segments to many narrow ones; queries
and rows that no longer form a promising pair drop out at each step, and exact scores are
computed for what survives.

Queries and rows are dealt into blocks, and every two blocks meet in one task, which
returns at most ``k`` rows for each query.  Rows are read in the order of their ids, so a
later row must score higher than the ``k`` best so far: copies of one vector, however
many, are soon passed over.

Defined results: rows without an id and vectors that are null, or hold a null or a
non-finite component, take no part; of rows with the same id, the smallest vector counts;
shorter vectors end in zeros; ties go to the smaller id; an empty table gives an empty
result; other columns are ignored.  Scores are exact up to 2^53.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestwise.session import materialize

WIDTHS = (16, 4, 2)  # components of a segment, from coarse to fine
BLOCK = 1 << 18  # queries or rows of a block, at most
SMALL = 1 << 12  # rows of a block, at least, unless there are fewer
TILE = 1024  # queries and rows whose scores are held at once
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector has a component that is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def padded(lists: pa.ChunkedArray) -> np.ndarray:
    """The vectors as a matrix; all widths in ``WIDTHS`` divide its width."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    width = -(-max(sizes.max(initial=1), 1) // WIDTHS[0]) * WIDTHS[0]
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that distances between them never exceed those of the vectors."""
    parts = vectors.reshape(len(vectors), -1, width)
    return math.sqrt(width) * np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1)


def score_bounds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The highest inner products that vectors with statistics ``a`` and ``b`` can have.

    Squared lengths are kept by the statistics, so half of what the least squared distance
    leaves of them is the product of the statistics.
    """
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)
    least = np.maximum(squares - 2 * (a @ b.T), 0)
    return (squares - least) / 2 + 1e-9 * squares  # more than rounding can take away


class Best:
    """The ``k`` best rows so far of some queries; missing ones score minus infinity."""

    def __init__(self, queries: int, k: int):
        self.score, self.id = np.full((queries, k), -np.inf), np.zeros((queries, k), np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Takes in rows whose ids are larger than all before."""
        touched, place = np.unique(query, return_inverse=True)
        k = self.score.shape[1]
        place = np.concatenate([np.repeat(np.arange(len(touched)), k), place])
        score, ids = np.concatenate([self.score[touched].ravel(), score]), np.concatenate([self.id[touched].ravel(), ids])
        order = np.lexsort((ids, -score, place))
        nth = np.arange(len(order)) - np.searchsorted(place[order], place[order])
        order = order[nth < k]
        self.score[touched], self.id[touched] = score[order].reshape(-1, k), ids[order].reshape(-1, k)


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Best:
    """The best ``rows`` (in the order of their ids) of each query, without the row of its own id."""
    best = Best(len(queries), k)
    levels = [(segment_statistics(queries, w), segment_statistics(rows, w)) for w in WIDTHS]
    for low in range(0, len(rows), TILE):
        for at in range(0, len(queries), TILE):
            asked, met = np.arange(at, min(at + TILE, len(queries))), np.arange(low, min(low + TILE, len(rows)))
            for own, other in levels:
                promising = score_bounds(own[asked], other[met]) > best.score[asked, -1:]
                asked, met = asked[promising.any(axis=1)], met[promising.any(axis=0)]
            if len(asked) and len(met):
                scores = queries[asked] @ rows[met].T
                q, r = np.nonzero((scores > best.score[asked, -1:]) & (query_ids[asked, None] != row_ids[met]))
                best.add(asked[q], scores[q, r], row_ids[met[r]])
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best other rows for each row that ``is_query`` selects.

    ``vectors`` has the columns vec_id and vector, an array of doubles.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usable = materialize(usable.withColumn("asks", F.coalesce(is_query, F.lit(False))), "vectors")
    rows, queries = usable.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks = max(1, math.ceil(queries / BLOCK))
    row_blocks = max(1, math.ceil(rows / BLOCK), min(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // SMALL))
    block = lambda use, of: F.pmod(F.xxhash64("vec_id", F.lit(use)), F.lit(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    asking = usable.where("asks").select("vec_id", "vector", "asks", block("query", query_blocks).alias("a"), every(row_blocks).alias("b"))
    asked = usable.select("vec_id", "vector", F.lit(False).alias("asks"), block("row", row_blocks).alias("b"), every(query_blocks).alias("a"))

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        asks, ids, values = table["asks"].to_numpy(), table["vec_id"].to_numpy(), padded(table["vector"])
        best = search(values[asks], ids[asks], values[~asks], ids[~asks], k)
        q, place = np.nonzero(np.isfinite(best.score))
        return pa.table({"query_id": ids[asks][q], "vec_id": best.id[q, place], "score": best.score[q, place].astype(np.int64)})

    found = asking.unionByName(asked).groupBy("a", "b").applyInArrow(meet, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
