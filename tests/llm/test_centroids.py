"""Clusters against plain exact k-means, and the bounds that rule centroids out."""

from hashlib import sha256

import numpy as np
import pytest

from tallyspark.llm.centroids import Simplex, clustered, possible, squared_distances


def plain_clusters(rows, clusters, rounds):
    """(vec_id, cluster, distance) of every row and the centroids, by comparing all with all."""
    ids, vectors = [i for i, _ in rows], np.floor(np.array([v for _, v in rows], float) * 64).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda k: (ids[k] is None, sha256(f"1:{ids[k]}".encode()).hexdigest(), rows[k][1]))
    centroids = vectors[order[:clusters]]
    for last in [False] * rounds + [True]:
        far = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        numbers = far.argmin(axis=1)
        if not last:
            centroids = np.array([vectors[numbers == k].sum(axis=0) // (numbers == k).sum() if (numbers == k).any() else centroids[k]
                                  for k in range(len(centroids))])
    return sorted(zip([str(i) for i in ids], numbers.tolist(), far.min(axis=1).tolist())), centroids


@pytest.mark.parametrize("width,spread,count,clusters", [(8, 1.0, 400, 16), (2, 0.05, 300, 16), (8, 1e5, 200, 5), (64, 0.2, 300, 16), (4, 1.0, 3, 16)])
def test_clusters_are_those_of_plain_comparison(spark, width, spread, count, clusters):
    """Narrow vectors have pivots that depend on each other, and many ties."""
    pick = np.random.default_rng(width)
    rows = [(i, (pick.normal(size=width) * spread).tolist()) for i in range(count)]
    rows += [rows[0], (count, rows[1][1]), (None, rows[2][1]), (count + 1, [0.0] * width)]
    odd = [(900, None), (901, []), (902, [1.0] * (width - 1)), (903, [None] + [1.0] * (width - 1)),
           (904, [float("nan")] * width), (905, [float("-inf")] * width), (906, [1e30] * width)]
    table = spark.createDataFrame([(*row, 7) for row in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found, about = clustered(table, clusters, 3, width)
    want, centroids = plain_clusters(rows, clusters, 3)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()) == want
    for row in about.collect():
        assert row.centroid == centroids[row.cluster].tolist()
        assert row.inertia == sum(far for _, cluster, far in want if cluster == row.cluster)


def test_bounds_hold_the_distance_and_rule_out_most():
    pick = np.random.default_rng(3)
    centres = pick.integers(-60, 60, (16, 20))
    vectors = centres[pick.integers(0, 16, 1000)] + pick.integers(-9, 9, (1000, 20))
    base = Simplex(centres)
    may = possible(base.apexes(vectors), base.apexes(centres + 1))
    far = squared_distances(vectors[:, None], centres + 1)
    assert may[np.arange(1000), far.argmin(axis=1)].all()
    assert may.sum() < 2000


def test_no_vectors_give_no_rows(spark):
    found, about = clustered(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert found.collect() == about.collect() == []
