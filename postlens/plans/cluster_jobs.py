"""Clustering jobs over the TF-IDF corpus: k-means, density, Ward, exemplar and mixture methods."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.features import fit_projection
from postlens.operators.kmeans import cluster_costs, costs_by_k, fit_kmeans
from postlens.plans.corpus import Corpus
from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read

KMEANS_K = 3
KMEANS_ITERATIONS = 10
KMEANS_SEED = 42


def kmeans_fit(corpus: Corpus, seed: int = KMEANS_SEED):
    return fit_kmeans(corpus.features, k=KMEANS_K, max_iter=KMEANS_ITERATIONS, seed=seed)


def tfidf_kmeans(spark: SparkSession, data_dir: str, seed: int = KMEANS_SEED) -> DataFrame:
    """k-means (k = 3, random start, 10 rounds) on TF-IDF documents, with the 2-D projection."""
    corpus = Corpus(spark, data_dir)
    fit = kmeans_fit(corpus, seed)
    return corpus.with_projection(fit.assigned.select("tweet_id", "cluster")).select("tweet_id", "pc1", "pc2", "cluster")


def kmeans_centers(spark: SparkSession, data_dir: str, seed: int = KMEANS_SEED) -> DataFrame:
    """The fitted k-means model as a table: centre, size and cost per cluster."""
    fit = kmeans_fit(Corpus(spark, data_dir), seed)
    return cluster_costs(fit)


def kmeans_cost_curve(spark: SparkSession, data_dir: str, ks=range(2, 11), seed: int = KMEANS_SEED) -> DataFrame:
    """k-means cost for each k (elbow curve)."""
    rows = costs_by_k(Corpus(spark, data_dir).features, ks, max_iter=KMEANS_ITERATIONS, seed=seed)
    return spark.createDataFrame(rows, "k int, clusters int, cost double")


def kmeans_with_sentiment(spark: SparkSession, data_dir: str, seed: int = KMEANS_SEED,
                          sentiment_weight: float = 1.0) -> DataFrame:
    """k-means on TF-IDF plus the sentiment score as feature 101, with that space's projection."""
    feats = Corpus(spark, data_dir, with_scores=True).sentiment_features(sentiment_weight).persist(StorageLevel.MEMORY_AND_DISK)
    fit = fit_kmeans(feats, k=KMEANS_K, max_iter=KMEANS_ITERATIONS, seed=seed)
    return (
        feats.select("tweet_id", "score", *fit_projection(feats).columns())
        .join(fit.assigned.select("tweet_id", "cluster"), "tweet_id")
        .select("tweet_id", "score", "pc1", "pc2", "cluster")
    )


MIXTURE_K = 3
MIXTURE_SEED = 42
DBSCAN_EPS = 0.5
DBSCAN_MIN_SAMPLES = 2
EPS_SWEEP = (0.25, 0.5, 1.0, 2.0)
# Principal axes used by DBSCAN: the first form the neighbour grid, all eight bound distances.
DBSCAN_BOUND_DIMS = 8


def mixture_labels(corpus: Corpus, k: int = MIXTURE_K, seed: int = MIXTURE_SEED) -> DataFrame:
    """``(tweet_id, probs, cluster)`` of the Gaussian mixture fitted on the corpus."""
    from postlens.operators.mixture import fit_mixture, mixture_posteriors, order_components

    fit = fit_mixture(corpus.features, k=k, seed=seed)
    return order_components(mixture_posteriors(corpus.features, fit), k)


def gaussian_mixture(spark: SparkSession, data_dir: str, seed: int = MIXTURE_SEED) -> DataFrame:
    """Three full-covariance Gaussian components: posterior probabilities and likeliest component."""
    return mixture_labels(Corpus(spark, data_dir), seed=seed)


def dbscan_labels(corpus: Corpus, eps: float = DBSCAN_EPS, min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    from postlens.operators.dbscan import dbscan as run_dbscan

    grid = fit_projection(corpus.features, k=DBSCAN_BOUND_DIMS)
    return run_dbscan(corpus.features, grid, eps=eps, min_samples=min_samples, steps=corpus.tfidf.idf)


def dbscan(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS,
           min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    """Density clustering (eps 0.5, min_samples 2), noise -1, with the 2-D projection."""
    corpus = Corpus(spark, data_dir)
    labels = dbscan_labels(corpus, eps, min_samples)
    return corpus.with_projection(labels).select("tweet_id", "pc1", "pc2", "cluster")


def dbscan_eps_sweep(spark: SparkSession, data_dir: str, eps_values=EPS_SWEEP) -> DataFrame:
    """Clusters, noise and largest cluster of DBSCAN for several radii."""
    corpus = Corpus(spark, data_dir)
    grid = fit_projection(corpus.features, k=DBSCAN_BOUND_DIMS)
    from postlens.operators.dbscan import dbscan as run_dbscan

    rows = []
    for eps in eps_values:
        labels = run_dbscan(corpus.features, grid, eps=eps, min_samples=DBSCAN_MIN_SAMPLES,
                            steps=corpus.tfidf.idf)
        sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()
        clusters = [r["n"] for r in sizes if r["cluster"] != -1]
        noise = sum(r["n"] for r in sizes if r["cluster"] == -1)
        rows.append((float(eps), len(clusters), int(noise), int(max(clusters) if clusters else 0)))
    return spark.createDataFrame(rows, "eps double, clusters bigint, noise bigint, largest bigint")


def _labelling(corpus: Corpus, method: str) -> DataFrame:
    """``(tweet_id, cluster)`` of a named labelling of the corpus."""
    if method == "dbscan":
        return dbscan_labels(corpus)
    if method == "kmeans":
        return kmeans_fit(corpus).assigned.select("tweet_id", "cluster")
    if method == "gaussian_mixture":
        return mixture_labels(corpus).select("tweet_id", "cluster")
    raise ValueError(f"unknown labelling {method!r}")


def cluster_profile(spark: SparkSession, data_dir: str, labelling: str = "dbscan") -> DataFrame:
    """Size, share, RMS radius and mean document length of each cluster of a labelling."""
    from postlens.operators.reports import cluster_profile as profile

    corpus = Corpus(spark, data_dir)
    return profile(_labelling(corpus, labelling), corpus.features, corpus.docs)


def cluster_labels(spark: SparkSession, data_dir: str, labelling: str = "dbscan") -> DataFrame:
    """Sorted distinct labels of a labelling (noise included) with member counts."""
    from postlens.operators.reports import cluster_labels as labels_of

    return labels_of(_labelling(Corpus(spark, data_dir), labelling))


def cluster_members(spark: SparkSession, data_dir: str, labelling: str = "dbscan", label: int = 0) -> DataFrame:
    """Members of one cluster with their document and projection."""
    from postlens.operators.reports import cluster_members as members

    corpus = Corpus(spark, data_dir)
    return members(_labelling(corpus, labelling), corpus.docs, corpus.projected(), label)


def cluster_top_buckets(spark: SparkSession, data_dir: str, labelling: str = "dbscan") -> DataFrame:
    """Five heaviest hash buckets per cluster with their commonest tokens."""
    from postlens.operators.reports import cluster_top_buckets as top_buckets
    from postlens.plans.feature_jobs import bucket_vocabulary

    corpus = Corpus(spark, data_dir)
    return top_buckets(_labelling(corpus, labelling), corpus.features, bucket_vocabulary(spark, data_dir))


def cluster_daily_share(spark: SparkSession, data_dir: str, labelling: str = "dbscan") -> DataFrame:
    """Each day's share of posts in each cluster."""
    from postlens.operators.reports import cluster_daily_share as daily_share
    from postlens.plans.common import current_posts
    from postlens.sources.tables import utc_day

    corpus = Corpus(spark, data_dir)
    days = current_posts(spark, data_dir, ["created_at"]).select("tweet_id", utc_day("created_at").alias("day"))
    return daily_share(_labelling(corpus, labelling), days)


def sentiment_by_cluster(spark: SparkSession, data_dir: str, seed: int = KMEANS_SEED) -> DataFrame:
    """Score statistics per k-means cluster, without ('tfidf') and with ('with_sentiment') the score feature."""
    from postlens.operators.reports import score_stats

    corpus = Corpus(spark, data_dir, with_scores=True)
    plain = kmeans_fit(corpus, seed).assigned.select("tweet_id", "cluster")
    with_s = fit_kmeans(corpus.sentiment_features(), k=KMEANS_K, max_iter=KMEANS_ITERATIONS,
                        seed=seed).assigned.select("tweet_id", "cluster")
    scores = corpus.scores
    return score_stats(plain, scores).withColumn("variant", F.lit("tfidf")).unionByName(
        score_stats(with_s, scores).withColumn("variant", F.lit("with_sentiment"))
    ).select("variant", "cluster", "posts", "mean_score", "stddev_score", "positive_share", "negative_share")


WARD_K = 3


def ward_labels(corpus: Corpus, k: int = WARD_K):
    from postlens.operators.ward import ward

    return ward(corpus.features, k)


def agglomerative(spark: SparkSession, data_dir: str, k: int = WARD_K) -> DataFrame:
    """Exact bottom-up Ward clustering cut at three clusters, with the 2-D projection."""
    corpus = Corpus(spark, data_dir)
    labels, _ = ward_labels(corpus, k)
    return corpus.with_projection(labels).select("tweet_id", "pc1", "pc2", "cluster")


def ward_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merge of the Ward hierarchy: step (by cost), the two merged clusters (leaf ids), cost, size.

    Leaves are groups of identical documents named by their least tweet_id; a merged cluster
    keeps the smaller id of the two.
    """
    from postlens.operators.dbscan import collapse_identical
    from postlens.operators.ward import ward_tree

    corpus = Corpus(spark, data_dir)
    points, _ = collapse_identical(corpus.features)
    return ward_tree(points)


def approx_agglomerative(spark: SparkSession, data_dir: str, k: int = WARD_K, micro: int = 500) -> DataFrame:
    """Ward clustering for large corpora: Ward on weighted k-means micro-clusters, cut at three."""
    from postlens.operators.ward import ward_on_microclusters

    corpus = Corpus(spark, data_dir)
    labels, _ = ward_on_microclusters(corpus.features, k, micro)
    return corpus.with_projection(labels).select("tweet_id", "pc1", "pc2", "cluster")


def affinity_labels(corpus: Corpus) -> DataFrame:
    from postlens.operators.affinity import affinity_propagation

    return affinity_propagation(corpus.features)


def approx_affinity_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exemplar clustering in bounded groups, then of the exemplars, then assignment of every document."""
    return affinity_labels(Corpus(spark, data_dir))


def cluster_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-means scatter plot as counts of posts per tile and cluster, at nine zoom levels."""
    from postlens.operators.map_tiles import tile_pyramid

    # Both passes over the points must see the same ones.
    return tile_pyramid(write_and_read(spark, tfidf_kmeans(spark, data_dir), fresh_output_dir(spark, "cluster-map")))


def clubs_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLUBS+: as many clusters as the documents show, outliers apart (-1), with the 2-D projection."""
    from postlens.operators.clubs import clubs

    corpus = Corpus(spark, data_dir)
    return corpus.with_projection(clubs(corpus.features)).select("tweet_id", "pc1", "pc2", "cluster")


def hybrid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """On non-empty documents (TF-IDF refitted): mixture label, exemplar label, and the mixture label as cluster.

    A mixture label is never -1, so the exemplar label never replaces it; both are returned.
    """
    corpus = Corpus(spark, data_dir, non_empty=True)
    mixture = mixture_labels(corpus).select("tweet_id", F.col("cluster").alias("mixture_label"))
    exemplar = affinity_labels(corpus).select("tweet_id", F.col("cluster").alias("exemplar_label"))
    labels = mixture.join(exemplar, "tweet_id").withColumn(
        "cluster", F.when(F.col("mixture_label") != -1, F.col("mixture_label")).otherwise(F.col("exemplar_label")))
    return corpus.with_projection(labels).select("tweet_id", "pc1", "pc2", "cluster", "mixture_label",
                                                 "exemplar_label")


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster count, noise share, within-cluster sum of squares and silhouette for every method."""
    from postlens.operators.reports import labelling_quality

    corpus = Corpus(spark, data_dir, with_scores=True)
    feats = corpus.features
    sent = corpus.sentiment_features().persist(StorageLevel.MEMORY_AND_DISK)
    sent_fit = fit_kmeans(sent, k=KMEANS_K, max_iter=KMEANS_ITERATIONS,
                          seed=KMEANS_SEED)
    hybrid_corpus = Corpus(spark, data_dir, non_empty=True)
    runs = [
        ("kmeans", kmeans_fit(corpus).assigned.select("tweet_id", "cluster"), feats),
        ("kmeans_sentiment", sent_fit.assigned.select("tweet_id", "cluster"), sent.select("tweet_id", "features")),
        ("dbscan", dbscan_labels(corpus), feats),
        ("agglomerative", ward_labels(corpus)[0], feats),
        ("affinity_propagation", affinity_labels(corpus).select("tweet_id", "cluster"), feats),
        ("gaussian_mixture", mixture_labels(corpus).select("tweet_id", "cluster"), feats),
        ("hybrid", mixture_labels(hybrid_corpus).select("tweet_id", "cluster"), hybrid_corpus.features),
    ]
    rows = []
    for name, labels, features in runs:
        q = labelling_quality(labels, features)
        rows.append((name, q["documents"], q["clusters"], q["noise_share"], q["wss"], q["silhouette"]))
    return spark.createDataFrame(rows, "method string, documents bigint, clusters bigint, noise_share double, "
                                       "wss double, silhouette double")


def clustering_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every two of five clusterings group the posts alike, as adjusted Rand index.

    The hybrid labelling leaves out empty documents; each pair is compared on the posts that both label.
    """
    from postlens.operators.reports import labelling_agreement

    corpus = Corpus(spark, data_dir, with_scores=True)
    sentiment = fit_kmeans(corpus.sentiment_features(), k=KMEANS_K,
                           max_iter=KMEANS_ITERATIONS, seed=KMEANS_SEED)
    return labelling_agreement({
        "tfidf_kmeans": kmeans_fit(corpus).assigned,
        "kmeans_with_sentiment": sentiment.assigned,
        "dbscan": dbscan_labels(corpus),
        "agglomerative": ward_labels(corpus)[0],
        "hybrid_clusters": mixture_labels(Corpus(spark, data_dir, non_empty=True)),
    })
