"""Clustering operators against brute-force versions on small made-up point sets."""

import inspect

import numpy as np
import pytest
from postlens.operators.dbscan import dbscan
from postlens.operators.features import fit_projection


def _points(spark, xs):
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(xs)],
                                 "tweet_id long, features array<double>")


def _brute_dbscan(x, eps, min_samples):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    nbr = d <= eps
    core = nbr.sum(1) >= min_samples
    label = -np.ones(n, dtype=int)
    comp = 0
    for i in range(n):
        if core[i] and label[i] == -1:
            stack = [i]
            label[i] = comp
            while stack:
                j = stack.pop()
                for k in np.flatnonzero(nbr[j] & core):
                    if label[k] == -1:
                        label[k] = comp
                        stack.append(k)
            comp += 1
    for i in range(n):
        if not core[i]:
            cands = [k for k in np.flatnonzero(nbr[i] & core)]
            if cands:
                label[i] = label[min(cands)]
    return label


def _same_partition(a, b):
    return len(set(zip(a, b))) == len(set(a)) == len(set(b)) and ((np.array(a) == -1) == (np.array(b) == -1)).all()


@pytest.mark.parametrize("min_samples", [2, 3])
def test_dbscan_line(spark, min_samples):
    xs = [[0.0], [0.5], [1.0], [5.0], [5.0], [9.0]]
    pts = _points(spark, xs)
    got = {r.tweet_id: r.cluster for r in dbscan(pts, fit_projection(pts, k=1), 0.5, min_samples).collect()}
    expected = {2: [0, 0, 0, 1, 1, -1], 3: [0, 0, 0, -1, -1, -1]}[min_samples]
    assert [got[i] for i in range(6)] == expected


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(0, 0.2, (30, 3)), rng.normal(3, 0.2, (30, 3)), rng.uniform(-5, 8, (20, 3))])
    x = np.vstack([x, x[:5]])  # exact duplicates
    pts = _points(spark, x)
    got = dbscan(pts, fit_projection(pts, k=3), 0.3, 3).collect()
    labels = [r.cluster for r in sorted(got, key=lambda r: r.tweet_id)]
    assert _same_partition(labels, list(_brute_dbscan(x, 0.3, 3)))


@pytest.mark.parametrize("eps", [0.5, 1.0, 2.0])
def test_dbscan_on_weighted_counts(spark, eps):
    idf = np.array([0.2, 0.7, 1.5, 2.5])
    x = np.random.default_rng(5).poisson(1.0, (120, 4)) * idf
    pts = _points(spark, x)
    got = dbscan(pts, fit_projection(pts, k=3), eps, 3, steps=idf.tolist()).collect()
    assert [r.cluster for r in sorted(got, key=lambda r: r.tweet_id)] == _by_first(_brute_dbscan(x, eps, 3))


def _by_first(labels):
    """Clusters renumbered in order of their first point."""
    new = {-1: -1}
    return [new.setdefault(int(label), len(new) - 1) for label in labels]


def test_texts_are_counted_once_for_fit_and_weights(spark):
    from postlens.operators.features import fit_tfidf

    fit = fit_tfidf(spark.createDataFrame([(1, "a b"), (2, "a")], "tweet_id long, doc string"))
    assert "InMemoryRelation" in fit.vectors._jdf.queryExecution().withCachedData().toString()


def test_kmeans_keeps_no_second_copy_of_persisted_features(spark):
    from postlens.operators.kmeans import fit_kmeans

    rows = spark.createDataFrame([(i, [float(i // 5), 1.0]) for i in range(10)], "tweet_id long, features array<double>")
    alone, kept = fit_kmeans(rows, k=2), fit_kmeans(rows.persist(), k=2)
    assert kept.rows is None and alone.rows is not None
    got = [sorted((r["tweet_id"], r["cluster"]) for r in fit.assigned.collect()) for fit in (alone, kept)]
    assert got[0] == got[1] == [(i, i // 5) for i in range(10)]
    rows.unpersist()
