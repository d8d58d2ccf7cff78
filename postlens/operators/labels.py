"""Cluster-label utilities: stable numbering, distances to centres, and per-label statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOISE = -1


def sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def literal_vectors(vectors) -> Column:
    """An array-of-arrays literal (for a handful of model centres)."""
    return F.array(*[F.array(*[F.lit(float(x)) for x in v]) for v in vectors])


def dense_index(df: DataFrame, order: str, out: str = "index", partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = 0-based position of each row in ``order`` (unique values expected).

    Scales past one task: rows are range-partitioned and numbered within partitions, and the
    partitions' counts give the offsets.
    """
    from postlens.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled, so the partitioning is stored once and both passes read it.
    ranged = df.repartitionByRange(n_parts, order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    # One row for each partition.
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", F.coalesce(before, F.lit(0)).alias("_before"))
    w = Window.partitionBy("_pid").orderBy(order)
    numbered = ranged.withColumn("_at", F.row_number().over(w)).join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.col("_before") + F.col("_at") - 1).cast("int").alias(out))


def renumber(labels: DataFrame, key: str = "tweet_id", label: str = "cluster", noise: int | None = NOISE) -> DataFrame:
    """Renumber labels 0, 1, ... in order of each label's least key; ``noise`` keeps its value."""
    firsts = labels.where(F.col(label) != noise) if noise is not None else labels
    firsts = firsts.groupBy(label).agg(F.min(key).alias("_first"))
    numbered = dense_index(firsts, "_first", "_new").select(F.col(label).alias("_old"), "_new")
    out = labels.join(F.broadcast(numbered) if _few(numbered) else numbered,
                      labels[label] == numbered["_old"], "left")
    new = F.col("_new") if noise is None else F.when(F.col(label) == noise, F.lit(noise)).otherwise(F.col("_new"))
    return out.withColumn(label, new.cast("int")).drop("_old", "_new")


def _few(df: DataFrame, limit: int = 1_000_000) -> bool:
    return df.limit(limit + 1).count() <= limit


def small_renumber(labels: DataFrame, key: str = "tweet_id", label: str = "cluster") -> tuple[DataFrame, dict]:
    """Renumber model labels (k-means, mixtures; at most a few thousand) by least key.

    Returns the relabelled rows and the old-to-new map; the map is joined as a broadcast table
    whose size is the model's cluster count.
    """
    firsts = sorted((r["_first"], r[label]) for r in labels.groupBy(label).agg(F.min(key).alias("_first")).collect())
    mapping = {int(old): new for new, (_, old) in enumerate(firsts)}
    spark = labels.sparkSession
    table = spark.createDataFrame([(o, n) for o, n in mapping.items()], "_old int, _new int")
    out = labels.join(F.broadcast(table), F.col(label).cast("int") == F.col("_old"), "left")
    return out.withColumn(label, F.col("_new")).drop("_old", "_new"), mapping
