"""How clustering models are fitted to many rows: few passes over them, and little memory beside them."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from postlens.operators import kmeans


def _peak_bytes(job) -> int:
    tracemalloc.start()
    job()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_rows_are_compared_with_many_centres_in_slices():
    rng = np.random.default_rng(6)
    x, centers = rng.normal(size=(5_000, 4)), rng.normal(size=(300, 4))
    nearest = kmeans._nearest(x, centers)
    assert nearest.tolist() == ((x[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1).tolist()
    assert _peak_bytes(lambda: kmeans._nearest(x, centers)) < 5_000 * 300 * 8 / 4
    sums = kmeans._sums(x, nearest, 301)
    assert np.allclose(sums[:300, :4], [x[nearest == i].sum(axis=0) for i in range(300)])
    assert sums[:, 4].tolist() == np.bincount(nearest, minlength=301).tolist()


def test_cost_curve_reads_the_rows_once_a_round_for_all_k(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rows = spark.createDataFrame([(i, (rng.normal(size=2) + 5 * (i % 4)).tolist()) for i in range(120)],
                                 "tweet_id long, features array<double>").persist()
    expected = []
    for k in (2, 3, 5, 200):
        costs = kmeans.cluster_costs(kmeans.fit_kmeans(rows, k=k)).agg(F.count("*"), F.sum("cost")).first()
        expected.append((k, costs[0], round(costs[1], 6)))
    passes, move = [], kmeans._move_centers
    monkeypatch.setattr(kmeans, "_move_centers", lambda *args: passes.append(1) or move(*args))
    found = kmeans.costs_by_k(rows, (2, 3, 5, 200))
    assert [(k, clusters, round(cost, 6)) for k, clusters, cost in found] == expected
    assert len(passes) <= 10
    assert kmeans.costs_by_k(rows.limit(0), (2, 3)) == [(2, 0, 0.0), (3, 0, 0.0)]
    rows.unpersist()
