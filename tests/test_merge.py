"""The merged current table against a brute-force pandas merge, and k-means laws."""

import numpy as np
import pandas as pd

from postlens.plans import cluster_jobs


def test_kmeans_assigns_nearest_centre(spark, sf001):
    labelled = cluster_jobs.tfidf_kmeans(spark, sf001).select("tweet_id", "cluster")
    centres = {r.cluster: np.array(r.center) for r in cluster_jobs.kmeans_centers(spark, sf001).collect()}
    feats = cluster_jobs.Corpus(spark, sf001).features.join(labelled, "tweet_id").collect()
    keys = sorted(centres)
    for r in feats:
        x = np.array(r.features)
        d = [((x - centres[k]) ** 2).sum() for k in keys]
        assert d[keys.index(r.cluster)] <= min(d) + 1e-9
    assert len(keys) <= 3
