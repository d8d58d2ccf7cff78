"""Cases where a result once depended on the size of a table, its partitions or a stray line end."""

import numpy as np
from pyspark.sql import functions as F
from postlens.operators.kmeans import cluster_costs, fit_kmeans
from postlens.operators.labels import dense_index
from postlens.operators.text_ops import Cleaner


def test_both_ways_to_expand_contractions_agree(spark):
    posts = spark.createDataFrame([(1, "It isn't so"), (1, "It isn't so"), (2, None), (3, ""), (1, "we’re gonna")], "id long, tweet string")
    table = spark.createDataFrame([("isn't", "is not"), ("we're", "we are"), ("gonna", "going to")], "form string, expansion string")
    small, large = Cleaner(table), Cleaner(table)
    large.pairs = None
    cleaned = [cleaner.clean(posts, "id").select("id", "tweet", "tweet_clean").collect() for cleaner in (small, large)]
    assert sorted(map(tuple, cleaned[0]), key=str) == sorted(map(tuple, cleaned[1]), key=str)


def test_dense_index_with_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = dense_index(spark.range(0, 9000, 3), "id", partitions=2000).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {row["id"]: row["index"] for row in rows} == {3 * i: i for i in range(3000)}


def test_kmeans_ignores_partitions_and_fits_few_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=3) + 4 * (i % 3)).tolist()) for i in range(300)]
    points = spark.createDataFrame(rows, "tweet_id long, features array<double>")
    labels = [{r["tweet_id"]: r["cluster"] for r in fit_kmeans(points.repartition(n)).assigned.collect()} for n in (1, 7)]
    assert labels[0] == labels[1]
    two = points.withColumn("features", F.when(F.col("tweet_id") % 2 == 0, F.array(F.lit(0.0), F.lit(1.0))).otherwise(F.array(F.lit(7.0), F.lit(2.0))))
    for k in (2, 5):
        assert cluster_costs(fit_kmeans(two, k=k)).agg(F.sum("cost")).first()[0] == 0
