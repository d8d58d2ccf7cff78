"""CLUBS+ clustering and the agreement of labellings against planted groups and counting by hand."""

import numpy as np
import pytest

from postlens.operators.clubs import Ranges, best_cut, clubs, merge_clusters


def points(spark, xs):
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(xs)], "tweet_id long, features array<double>")


def labels_of(df):
    return {r["tweet_id"]: r["cluster"] for r in df.collect()}


@pytest.mark.parametrize("dimensions", [2, 30])
def test_finds_planted_clusters_and_outliers(spark, dimensions):
    random = np.random.default_rng(7)
    centers = random.uniform(-30, 30, (5, dimensions))
    sizes = [300, 40, 120, 200, 80]
    xs = np.concatenate([random.normal(c, 1.0, (n, dimensions)) for c, n in zip(centers, sizes)])
    far = [centers[0] + 12.0, centers[2] - 12.0]
    found = labels_of(clubs(points(spark, [*xs, *far])))
    assert len(found) == len(xs) + 2 and found[len(xs)] == found[len(xs) + 1] == -1
    planted = np.repeat(np.arange(5), sizes)
    # Clusters are numbered by their least key, as the planted ones are here.
    wrong = sum(found[i] != planted[i] for i in range(len(xs)))
    assert wrong == sum(found[i] == -1 for i in range(len(xs))) < 0.03 * len(xs)


def test_cut_is_the_best_of_all_cuts():
    random = np.random.default_rng(2)
    x = random.normal(0, 1, (60, 3)) + (random.random((60, 1)) < 0.4) * [0, 5, 1]
    at = Ranges(x.mean(axis=0), x.std(axis=0))(x)
    profile = np.zeros((2, 3, 128))
    for row, value in zip(at, x):
        for j in range(3):
            profile[:, j, row[j]] += 1, value[j]

    def error(v):
        return ((v - v.mean()) ** 2).sum() if len(v) else 0.0

    drops = {(j, b): error(x[:, j]) - error(x[at[:, j] > b, j]) - error(x[at[:, j] <= b, j]) for j in range(3) for b in range(128)}
    drop, dimension, last = best_cut(profile)
    assert drop == pytest.approx(max(drops.values())) == pytest.approx(drops[dimension, last])


def test_merging_joins_the_parts_of_a_cluster():
    centers = np.array([[0.0, 0], [0.5, 0], [10, 10], [10, 10.5], [-20, 3]])
    group = merge_clusters(np.array([50.0, 40, 30, 30, 60]), centers, error=200.0)
    assert group[0] == group[1] and group[2] == group[3] and len(set(group)) == 3


def test_equal_rows_and_no_rows(spark):
    assert labels_of(clubs(points(spark, [[1.1, 2.2]] * 9))) == dict.fromkeys(range(9), 0)
    assert labels_of(clubs(points(spark, []))) == {}
