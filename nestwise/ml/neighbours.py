"""Exact nearest neighbours and dense groups of points, without comparing all pairs.

A search tree, fitted on a bounded sample, deals all points into large leaves, one
for each task.  Every point first meets its own leaf, which gives a radius that must
hold its neighbours; then it visits only the leaves whose bounding box lies within
that radius.  As leaves are large, most points visit few others, so little is sent
around.  Inside a leaf, a tree of its own leads to the small blocks worth comparing.
Equal points are joined before and keep their smallest ids, so a large group of copies
costs no more than one point.  Leaves with many visitors are split over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestwise.operators.components import connected_components
from nestwise.session import materialize

SAMPLE = 100_000  # points that the tree is fitted on, at most
LEAF = 25_000  # points of a leaf, at least
LEAVES = 64  # leaves of a tree, at most; with more, each point would visit more of them as the table grows
BLOCK = 500  # points of a leaf that are compared at once
TOGETHER = 2_000  # visitors that look for blocks together
VISITORS = 100_000  # visitors of a leaf in one task, or two for each of its points if those are more


@dataclass
class SearchTree:
    """Splits numbered like a heap from 1; node ``n`` sends values above ``cut[n]`` in ``axis[n]`` to ``2 n + 1``."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray | None = None  # corners of each node's bounding box
    high: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "SearchTree":
        """Cuts the widest axis of every node at its median, or its mean if no value lies above that."""
        axis, cut = np.zeros(1 << depth, np.int64), np.full(1 << depth, np.inf)
        parts = {1: sample}
        for node in range(1, 1 << depth):
            own = parts.pop(node)
            if len(own):
                axis[node] = at = own.var(axis=0).argmax()
                cut[node] = np.median(own[:, at])
                if not (own[:, at] > cut[node]).any():
                    cut[node] = own[:, at].mean()
            above = own[:, axis[node]] > cut[node]
            parts[2 * node], parts[2 * node + 1] = own[~above], own[above]
        return cls(depth, axis, cut)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node

    def add_boxes(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.low = np.full((2 << self.depth, low.shape[1]), np.inf)
        self.high = -self.low
        self.low[leaves], self.high[leaves] = low, high
        for node in range((1 << self.depth) - 1, 0, -1):
            self.low[node] = self.low[2 * node:2 * node + 2].min(axis=0)
            self.high[node] = self.high[2 * node:2 * node + 2].max(axis=0)

    def gap(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The distance of each point from the box of its node; infinite if that is empty."""
        gap = np.maximum(np.maximum(self.low[node] - points, points - self.high[node]), 0)
        return np.sqrt((gap ** 2).sum(axis=1))

    def filled_leaf(self, points: np.ndarray) -> np.ndarray:
        """A leaf close to each point that is not empty."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (self.gap(points, 2 * node + 1) < self.gap(points, 2 * node))
        return node

    def reached(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, leaf) for every leaf whose box lies within the radius of a point."""
        who, node = np.arange(len(points)), np.ones(len(points), np.int64)
        for _ in range(self.depth):
            who, node = np.repeat(who, 2), np.stack([2 * node, 2 * node + 1], axis=1).ravel()
            near = self.gap(points[who], node) <= radius[who] * (1 + 1e-9)
            who, node = who[near], node[near]
        return who, node


def matrix(lists) -> np.ndarray:
    """The rows of a list column as a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class Blocks:
    """The points of one leaf in small blocks that are close in space."""

    def __init__(self, points: np.ndarray):
        self.tree = SearchTree.fit(points, int(np.ceil(np.log2(max(len(points) / BLOCK, 1)))))
        leaf = self.tree.leaf(points)
        self.order = np.argsort(leaf, kind="stable")
        self.points = points[self.order]
        leaves, start = np.unique(leaf[self.order], return_index=True)
        self.tree.add_boxes(leaves, np.minimum.reduceat(self.points, start), np.maximum.reduceat(self.points, start))
        self.span = {n: slice(a, b) for n, a, b in zip(leaves.tolist(), start, [*start[1:], len(points)])}

    @staticmethod
    def squares(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, float]:
        """Squared distances of all pairs, and how far rounding may have moved them."""
        centre = b.mean(axis=0)
        a, b = a - centre, b - centre
        own, other = (a * a).sum(axis=1), (b * b).sum(axis=1)
        return own[:, None] + other - 2 * (a @ b.T), 1e-12 * (own.max() + other.max())

    def groups(self, node: np.ndarray):
        """(places in ``node``, points) for each block named there, in parts of bounded size."""
        order = np.argsort(node, kind="stable")
        names, start = np.unique(node[order], return_index=True)
        for name, own in zip(names.tolist(), np.split(order, start[1:])):
            for at in range(0, len(own), 2 * TOGETHER):
                yield own[at:at + 2 * TOGETHER], self.span[name]

    def radius(self, visitors: np.ndarray, k: int) -> np.ndarray:
        """A distance within which each visitor has ``k`` points; infinite if there are fewer."""
        radius = np.full(len(visitors), np.inf)

        def look(own: np.ndarray, points: np.ndarray) -> None:
            if len(points) >= k and len(own):
                squares, slack = self.squares(visitors[own], points)
                radius[own] = np.sqrt(np.maximum(np.partition(squares, k - 1, axis=1)[:, k - 1], 0) + slack)

        for own, span in self.groups(self.tree.filled_leaf(visitors)):
            look(own, self.points[span])
        spread = self.points[::max(1, len(self.points) // BLOCK)] if len(self.points) >= BLOCK else self.points
        lost = np.flatnonzero(np.isinf(radius))  # their block is too small
        for at in range(0, len(lost), TOGETHER):
            look(lost[at:at + TOGETHER], spread)
        return radius

    def within(self, visitors: np.ndarray, radius: np.ndarray):
        """(visitors, points, distances) of all pairs within the visitors' radius, for some visitors at a time."""
        near = np.argsort(self.tree.filled_leaf(visitors), kind="stable")
        for at in range(0, len(near), TOGETHER):
            own = near[at:at + TOGETHER]
            who, node = self.tree.reached(visitors[own], radius[own])
            who = own[who]
            for part, span in self.groups(node):
                squares, slack = self.squares(visitors[who[part]], self.points[span])
                a, b = np.nonzero(squares <= (radius[who[part]] ** 2 * (1 + 1e-9) + slack)[:, None])
                a, b = who[part][a], b + span.start
                exact = np.zeros(len(a))
                for axis in range(visitors.shape[1]):
                    exact += (visitors[a, axis] - self.points[b, axis]) ** 2
                exact = np.sqrt(exact)
                kept = exact <= radius[a]
                yield a[kept], self.order[b[kept]], exact[kept]


def index_points(vectors: DataFrame, leaf_size: int) -> tuple[DataFrame, SearchTree]:
    """``vectors`` (vector, z, ...) with the column ``leaf``, and the tree with its boxes."""
    vectors = materialize(vectors, "points")
    count, width = vectors.agg(F.count("*"), F.max(F.size("z"))).first()
    rate = min(1.0, SAMPLE / max(count, 1))
    kept = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < rate * (1 << 20)).select("z").limit(2 * SAMPLE).toArrow()["z"]
    depth = int(np.ceil(np.log2(min(max(count / leaf_size, 1), LEAVES))))
    tree = SearchTree.fit(matrix(kept) if len(kept) else np.zeros((0, width or 1)), depth)

    @F.arrow_udf("long")
    def leaf(z: pa.Array) -> pa.Array:
        return pa.array(tree.leaf(matrix(z)) if len(z) else [], pa.int64())

    dealt = materialize(vectors.withColumn("leaf", leaf("z")), "dealt-points")
    corners = [f(F.get("z", F.lit(i))) for f in (F.min, F.max) for i in range(width or 0)]
    boxes = dealt.groupBy("leaf").agg(F.array(*corners).alias("box")).toArrow() if count else None
    if boxes:
        box = matrix(boxes["box"])
        tree.add_boxes(boxes["leaf"].to_numpy(), box[:, :width], box[:, width:])
    return dealt, tree


def visits(points: DataFrame, tree: SearchTree, radius: Column) -> DataFrame:
    """``points`` once for every other leaf within ``radius``; that leaf replaces their own."""

    @F.arrow_udf("array<long>")
    def leaves(z: pa.Array, radius: pa.Array, own: pa.Array) -> pa.Array:
        out: list[list[int]] = [[] for _ in range(len(z))]
        for at in range(0, len(z), 500):
            part = slice(at, at + 500)
            who, node = tree.reached(matrix(z[part]), radius[part].to_numpy(zero_copy_only=False))
            for n, leaf in zip((who + at).tolist(), node.tolist()):
                out[n].append(leaf)
        return pa.array([[n for n in found if n != home] for found, home in zip(out, own.to_pylist())], pa.list_(pa.int64()))

    return points.withColumn("leaf", F.explode(leaves("z", radius, "leaf")))


def meet(visitors: DataFrame, points: DataFrame, kernel, schema: str) -> DataFrame:
    """Runs ``kernel(visitors, points)`` for each leaf, in parts of about ``VISITORS`` visitors.

    A part holds at least two visitors for each point of its leaf, as the points are sent to every part.
    """
    sizes = points.groupBy("leaf").agg(F.count("*").alias("points"))
    visited = visitors.groupBy("leaf").agg(F.count("*").alias("visitors")).join(F.broadcast(sizes), "leaf", "left")
    size = F.greatest(F.lit(VISITORS), 2 * F.col("points"))
    parts = F.broadcast(visited.select("leaf", F.ceil(F.col("visitors") / size).cast("int").alias("parts")))  # a row for each leaf
    left = visitors.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts")).cast("int")).drop("parts")
    right = points.join(parts, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return left.groupBy("leaf", "part").cogroup(right.groupBy("leaf", "part")).applyInArrow(kernel, schema)


#: What ``closest`` finds: the points by distance, each with its row ids.
FOUND = "found array<struct<distance: double, ids: array<long>>>"


def closest(visitors: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """``visitors`` with their ``k`` closest points as ``found``, and the ``radius`` that holds ``k`` rows.

    Of equally close points, those with the smallest ids count.  Visitors that bring a
    ``radius`` find nothing beyond it.
    """
    size, first, ids = visitors.num_rows, points["vector"].to_numpy(), points["ids"].combine_chunks()
    who, near, far = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    if size and points.num_rows:
        z, blocks = matrix(visitors["z"]), Blocks(matrix(points["z"]))
        radius = visitors["radius"].to_numpy().copy() if "radius" in visitors.column_names else np.full(size, np.inf)
        unbounded = np.isinf(radius)
        radius[unbounded] = blocks.radius(z[unbounded], k)
        for a, b, distance in blocks.within(z, radius):
            who.append(a)
            near.append(b)
            far.append(distance)
    who, near, far = np.concatenate(who), np.concatenate(near), np.concatenate(far)
    order = np.lexsort((first[near], far, who))
    who, near, far = who[order], near[order], far[order]
    kept = np.arange(len(who)) - np.searchsorted(who, who) < k
    who, near, far = who[kept], near[kept], far[kept]
    found_ids = ids.take(pa.array(near))
    rows = np.cumsum(pc.list_value_length(found_ids).to_numpy(zero_copy_only=False))
    start = np.searchsorted(who, np.arange(size + 1))
    seen = rows - np.concatenate([[0], rows])[start[who]]
    radius = np.full(size, np.inf)
    np.minimum.at(radius, who[seen >= k], far[seen >= k])
    found = pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.StructArray.from_arrays([pa.array(far), found_ids], ["distance", "ids"]))
    known = visitors.drop_columns("radius") if "radius" in visitors.column_names else visitors
    return known.append_column("radius", pa.array(radius)).append_column("found", found)


def closest_elsewhere(known: DataFrame, points: DataFrame, tree: SearchTree, k: int, reach: float = 1.0) -> DataFrame:
    """``known`` (vector, z, leaf, radius, found) with ``found`` completed from the other leaves within ``reach`` x ``radius``."""
    away = visits(known.select("vector", "z", "leaf", "radius"), tree, F.col("radius") * reach)

    def kernel(visitors: pa.Table, own: pa.Table) -> pa.Table:
        result = closest(visitors, own, k).select(["vector", "found"])
        return result.filter(pc.greater(pc.list_value_length(result["found"]), 0))

    more = meet(away, points, kernel, f"vector long, {FOUND}").groupBy("vector").agg(F.flatten(F.collect_list("found")).alias("more"))
    best = F.slice(F.sort_array(F.when(F.col("more").isNull(), F.col("found")).otherwise(F.concat("found", "more"))), 1, k)
    return known.join(more, "vector", "left").withColumn("found", best).drop("more")


def distinct_points(rows: DataFrame, k: int) -> DataFrame:
    """One row for each different ``z``: its ``k`` smallest row ids, and the smallest as its name ``vector``."""
    place = F.row_number().over(Window.partitionBy("z").orderBy("row_id"))
    few = rows.select("row_id", "z").withColumn("place", place).where(F.col("place") <= k)
    return few.groupBy("z").agg(F.min("row_id").alias("vector"), F.sort_array(F.collect_list("row_id")).alias("ids"))


def nearest_neighbours(rows: DataFrame, k: int = 5, reach: float = 1.0, leaf_size: int = LEAF, asked: DataFrame | None = None) -> DataFrame:
    """``rows`` (row_id, z) with ``near``: the row itself, then its closest others as (distance, neighbour_id).

    ``near`` has ``k`` entries, or all rows if there are fewer, by distance and then id.  With a
    ``reach`` below 1, only leaves within that share of the radius are visited:
    faster, but some neighbours may be missed.  With ``asked``, which holds some of ``rows``, only
    these are returned; their neighbours still come from all ``rows``.
    """
    points, tree = index_points(distinct_points(rows, k), leaf_size)

    def own_leaf(visitors: pa.Table, own: pa.Table) -> pa.Table:
        return closest(visitors.select(["vector", "z", "leaf"]), own, k)

    schema = f"vector long, z array<double>, leaf long, radius double, {FOUND}"
    if asked is None:
        found = points.groupBy("leaf").applyInArrow(lambda own: own_leaf(own, own), schema)
    else:
        visitors = points.join(asked.select("z").distinct(), "z", "left_semi").select("vector", "z", "leaf")
        found = meet(visitors.toDF(*visitors.columns), points, own_leaf, schema)
        rows = asked
    known = materialize(found, "own-leaf")
    near = closest_elsewhere(known, points, tree, k, reach).select("z", "found")
    single = F.flatten(F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct(
        f["distance"].alias("distance"), i.alias("neighbour_id")))))
    others = F.filter(single, lambda n: n["neighbour_id"] != F.col("row_id"))
    itself = F.array(F.struct(F.lit(0.0).alias("distance"), F.col("row_id").alias("neighbour_id")))
    return rows.join(near, "z").select(*rows.columns, F.concat(itself, F.slice(F.sort_array(others), 1, k - 1)).alias("near"))


def nearest_among(asked: DataFrame, others: DataFrame, leaf_size: int = LEAF) -> DataFrame:
    """For every row of ``asked`` (row_id, z), the closest row of ``others``: row_id, distance, nearest_id.

    Of equally close rows, the one with the smallest id counts.  Without ``others`` there is no result.
    """
    points, tree = index_points(distinct_points(others, 1), leaf_size)
    if tree.low is None:
        return asked.sparkSession.createDataFrame([], "row_id long, distance double, nearest_id long")

    @F.arrow_udf("long")
    def home(z: pa.Array) -> pa.Array:
        return pa.array(tree.filled_leaf(matrix(z)) if len(z) else [], pa.int64())

    asked = materialize(asked.select(F.col("row_id").alias("vector"), "z", home("z").alias("leaf")), "asked-points")
    known = materialize(meet(asked, points, lambda v, p: closest(v.select(["vector", "z", "leaf"]), p, 1),
                             f"vector long, z array<double>, leaf long, radius double, {FOUND}"), "filled-leaf")
    best = F.get("found", F.lit(0))
    return closest_elsewhere(known, points, tree, 1).select(
        F.col("vector").alias("row_id"), best["distance"].alias("distance"), F.get(best["ids"], F.lit(0)).alias("nearest_id"))


def density_flags(near: DataFrame, eps: float, k: int = 5) -> DataFrame:
    """row_id, z, core and outlier_flag of every row of ``nearest_neighbours``.

    A core row has ``k`` rows within ``eps``.  Any other row has fewer, so its list
    holds all rows within ``eps``; it is an outlier if none of them is core.
    """
    core = (F.size("near") >= k) & (F.element_at("near", -1)["distance"] <= eps)
    marked = materialize(near.withColumn("core", core), "core-rows")
    close = marked.where(~F.col("core")).select("row_id", F.explode("near").alias("n")).where(F.col("n.distance") <= eps)
    cores = marked.where("core").select(F.col("row_id").alias("core_id"))
    edge = close.join(cores, F.col("n.neighbour_id") == F.col("core_id"), "left_semi").select("row_id").distinct().withColumn("edge", F.lit(True))
    return marked.join(edge, "row_id", "left").select(
        "row_id", "z", "core", (~F.col("core") & F.col("edge").isNull()).cast("int").alias("outlier_flag"))


def grouped(points: pa.Table, eps: float) -> pa.Table:
    """The points of a leaf, each with the smallest point that steps within ``eps`` reach inside the leaf."""
    points = points.sort_by("vector")
    z, root = matrix(points["z"]), np.arange(points.num_rows)
    for a, b, _ in Blocks(z).within(z, np.full(len(z), eps)):
        a, b = np.unique(np.stack([root[a], root[b]], axis=1), axis=0).T
        a, b = np.concatenate([a, np.arange(len(root))]), np.concatenate([b, root])
        before = None
        while before is None or (root != before).any():
            before = root.copy()
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
            root = root[root]
    return points.select(["vector", "z", "leaf"]).append_column("root", points["vector"].take(pa.array(root)))


def joined_groups(visitors: pa.Table, points: pa.Table, eps: float) -> pa.Table:
    """Links between the groups of visitors and those of a leaf's points within ``eps``, each once."""
    links = [np.zeros((0, 2), np.int64)]
    if visitors.num_rows and points.num_rows:
        own, other = visitors["root"].to_numpy(), points["root"].to_numpy()
        z = matrix(visitors["z"])
        for a, b, _ in Blocks(matrix(points["z"])).within(z, np.full(len(z), eps)):
            links.append(np.unique(np.stack([own[a], other[b]], axis=1), axis=0))
    a, b = np.unique(np.concatenate(links), axis=0).T
    return pa.table({"a": a, "b": b})


def count_clusters(flags: DataFrame, eps: float, leaf_size: int = LEAF) -> int:
    """The number of groups that core rows form by steps of at most ``eps``."""
    cores, tree = index_points(distinct_points(flags.where("core"), 1), leaf_size)
    local = materialize(cores.groupBy("leaf").applyInArrow(
        lambda points: grouped(points, eps), "vector long, z array<double>, leaf long, root long"), "leaf-groups")
    links = meet(visits(local.toDF(*local.columns), tree, F.lit(eps)), local, lambda v, p: joined_groups(v, p, eps), "a long, b long")
    groups = connected_components(links)
    nodes, merged = groups.agg(F.count("*"), F.count_distinct("component")).first()
    return local.select("root").distinct().count() - nodes + merged
