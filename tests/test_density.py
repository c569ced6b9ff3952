"""Neighbours, outliers and dense groups against brute force over all pairs."""

import numpy as np
import pytest

from nestwise.ml import neighbours as NB


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    blobs = [rng.normal(centre, 0.3, (120, 3)) for centre in (0, 4, 8)]
    copies = np.repeat([[4.0, 4.0, 4.0]], 90, axis=0)
    grid = rng.integers(0, 3, (60, 3)) + 12.0  # many equal distances
    far = np.array([[50.0, 0, 0], [0, 70.0, 0], [0, 70.2, 0]])
    z = np.concatenate([*blobs, copies, grid, far])
    return rng.permutation(len(z)) * 3, z


def brute(ids, z):
    distance = np.sqrt(sum((z[:, None, a] - z[None, :, a]) ** 2 for a in range(z.shape[1])))
    near = {}
    for n, own in enumerate(ids):
        order = np.lexsort((ids, ids != own, distance[n]))[:5]
        near[own] = [(distance[n, m], ids[m]) for m in order]
    return distance, near


def test_neighbours_flags_and_groups(spark, points):
    ids, z = points
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, z)], "row_id long, z array<double>")
    distance, expected = brute(ids, z)
    near = NB.nearest_neighbours(rows, leaf_size=40)
    found = {r.row_id: [tuple(n) for n in r.near] for r in near.collect()}
    assert found == expected

    eps = 0.5
    core = (distance <= eps).sum(axis=1) >= 5
    outlier = ~core & ~((distance <= eps) & core[None, :]).any(axis=1)
    flags = NB.density_flags(near, eps)
    assert {r.row_id: r.outlier_flag for r in flags.collect()} == dict(zip(ids.tolist(), outlier.astype(int).tolist()))

    label = np.arange(len(ids))
    links = (distance <= eps) & core[None, :] & core[:, None]
    for _ in range(len(ids)):
        label = np.where(core, np.where(links, label[None, :], len(ids)).min(axis=1), label)
    assert NB.count_clusters(flags, eps, leaf_size=40) == len(set(label[core]))


def test_points_are_not_sent_to_many_leaves(spark, monkeypatch):
    rng = np.random.default_rng(5)
    z, ids = rng.random((4000, 6)).round(2), rng.permutation(4000)
    sent, visits = [], NB.visits

    def counted(*args):
        away = visits(*args)
        sent.append(away.count())
        return away

    monkeypatch.setattr(NB, "visits", counted)
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, z)], "row_id long, z array<double>")
    found = {r.row_id: [tuple(n) for n in r.near] for r in NB.nearest_neighbours(rows).collect()}
    assert found == brute(ids, z)[1]
    assert sum(sent) < len(ids)


def test_few_and_no_rows(spark):
    schema = "row_id long, z array<double>"
    two = NB.nearest_neighbours(spark.createDataFrame([(1, [0.0]), (2, [3.0])], schema))
    assert {r.row_id: [tuple(n) for n in r.near] for r in two.collect()} == {1: [(0.0, 1), (3.0, 2)], 2: [(0.0, 2), (3.0, 1)]}
    assert {r.outlier_flag for r in NB.density_flags(two, 9.0).collect()} == {1}
    none = NB.nearest_neighbours(spark.createDataFrame([], schema))
    assert none.collect() == [] and NB.count_clusters(NB.density_flags(none, 1.0), 1.0) == 0


def test_large_tables_get_larger_leaves_instead_of_more(spark, points, monkeypatch):
    monkeypatch.setattr(NB, "LEAVES", 4)
    monkeypatch.setattr(NB, "VISITORS", 10)
    ids, z = points
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, z)], "row_id long, z array<double>")
    dealt, _ = NB.index_points(NB.distinct_points(rows, 5), leaf_size=10)
    assert dealt.select("leaf").distinct().count() <= 4
    found = {r.row_id: [tuple(n) for n in r.near] for r in NB.nearest_neighbours(rows, leaf_size=10).collect()}
    assert found == brute(ids, z)[1]


def test_only_asked_rows_look_for_neighbours(spark, points, monkeypatch):
    ids, z = points
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, z)], "row_id long, z array<double>")
    asked = rows.where("row_id % 7 = 0")
    looking, meet = [], NB.meet
    monkeypatch.setattr(NB, "meet", lambda visitors, *rest: looking.append(visitors.count()) or meet(visitors, *rest))
    found = {r.row_id: [tuple(n) for n in r.near] for r in NB.nearest_neighbours(rows, leaf_size=40, asked=asked).collect()}
    expected = brute(ids, z)[1]
    assert found == {i: expected[i] for i in ids.tolist() if i % 7 == 0}
    assert looking[0] <= len(found)
