"""k-means on feature arrays, plus assignment to frozen centres."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from postlens.operators.blas import single_threaded
from postlens.operators.labels import literal_vectors, small_renumber, sq_distance
from postlens.session import ship_package


@dataclass
class KMeansFit:
    centers: np.ndarray          # (k, d) in the order of the start
    assigned: DataFrame          # key, features, cluster (renumbered by least key)
    order: dict                  # index of a centre -> renumbered cluster
    rows: DataFrame | None       # the rows that the fit persisted, if its caller hadn't

    def centers_by_cluster(self) -> dict[int, np.ndarray]:
        return {new: self.centers[old] for old, new in self.order.items()}

    def release(self) -> None:
        """Free the memory of the rows, once ``assigned`` has been used."""
        if self.rows is not None:
            self.rows.unpersist()


def nearest_center(features: Column, centers: np.ndarray) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest centre, ties to the lower index."""
    lit = literal_vectors(centers)
    dists = F.transform(lit, lambda c: sq_distance(features, c))
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def matrix_of(batch: pa.RecordBatch, col: str) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix."""
    return batch.column(col).flatten().to_numpy().reshape(batch.num_rows, -1)


# Rows are compared with all centres so many at a time, which keeps the distances in the processor's cache.
_ROWS = 500


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    squares, turned = (centers * centers).sum(axis=1), -2.0 * centers.T
    found = np.empty(len(x), np.int64)
    for i in range(0, len(x), _ROWS):
        distance = x[i:i + _ROWS] @ turned
        distance += squares
        found[i:i + _ROWS] = distance.argmin(axis=1)
    return found


def _sums(x: np.ndarray, nearest: np.ndarray, k: int) -> np.ndarray:
    """For each of ``k`` centres the sum of the rows nearest to it, followed by their number."""
    order = nearest.argsort(kind="stable")
    used, first = np.unique(nearest[order], return_index=True)
    sums = np.zeros((k, x.shape[1] + 1))
    sums[used, :-1] = np.add.reduceat(x[order], first)
    sums[:, -1] = np.bincount(nearest, minlength=k)
    return sums


def _move_centers(rows: DataFrame, col: str, models: list[np.ndarray]) -> list[np.ndarray]:
    """Of each model, every centre's mean of the rows nearest to it; a centre without rows stays."""
    def add_up(batches):
        single_threaded()
        sums = [np.zeros((len(centers), centers.shape[1] + 1)) for centers in models]
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch, col)
                for total, centers in zip(sums, models):
                    total += _sums(x, _nearest(x, centers), len(centers))
        every = np.concatenate(sums)
        yield pa.RecordBatch.from_pydict({"center": pa.array(range(len(every)), pa.int32()), "sums": every.tolist()})

    parts = rows.select(col).mapInArrow(add_up, "center int, sums array<double>")
    moved = np.concatenate(models)
    for row in parts.groupBy("center").agg(Summarizer.sum(array_to_vector(F.col("sums"))).alias("s")).collect():
        total = row["s"].toArray()
        if total[-1]:
            moved[row["center"]] = total[:-1] / total[-1]
    return np.split(moved, np.cumsum([len(centers) for centers in models])[:-1])


def _start(rows: DataFrame, col: str, k: int, seed: int | None) -> np.ndarray:
    """``k`` distinct rows, or all if there are fewer; those for a smaller ``k`` come first."""
    salt = F.lit(int(np.random.default_rng(seed).integers(1 << 62)))
    hashed = rows.select(col, F.xxhash64(salt, F.col(col)).alias("_hash"))
    # Only vectors with one of the k least hashes can be chosen; the others need not be compared.
    least = [row[0] for row in hashed.select("_hash").distinct().orderBy("_hash").limit(k).collect()]
    few = hashed.where(F.col("_hash") <= F.lit(least[-1] if least else 0)).distinct()
    return np.array([row[0] for row in few.orderBy("_hash", col).select(col).limit(k).collect()], float)


def _settle(rows: DataFrame, col: str, models: list[np.ndarray], max_iter: int, tol: float) -> list[np.ndarray]:
    """The models after at most ``max_iter`` rounds. Each round reads the rows once for all that still move."""
    models = list(models)
    moving = [i for i, centers in enumerate(models) if len(centers)]
    for _ in range(max_iter):
        if not moving:
            break
        before = {i: models[i] for i in moving}
        for i, centers in zip(moving, _move_centers(rows, col, [models[i] for i in moving])):
            models[i] = centers
        moving = [i for i in moving if ((models[i] - before[i]) ** 2).sum(axis=1).max() > tol * tol]
    return models


def costs_by_k(features: DataFrame, ks: Iterable[int], max_iter: int = 10, seed: int | None = 1, tol: float = 1e-4,
               col: str = "features") -> list[tuple[int, int, float]]:
    """``(k, clusters, cost)`` of the k-means model that :func:`fit_kmeans` finds for each of ``ks``.

    All models are fitted together, so the rows are read once a round, not once a round and model.
    """
    ship_package(features.sparkSession)
    ks = [int(k) for k in ks]
    start = _start(features, col, max(ks), seed)
    models = _settle(features, col, [start[:k] for k in ks], max_iter, tol)

    def measure(batches):
        single_threaded()
        for batch in batches:
            x = matrix_of(batch, col) if batch.num_rows else np.empty((0, 0))
            for i, centers in enumerate(models if len(x) else []):
                nearest = _nearest(x, centers)
                cost = np.bincount(nearest, ((x - centers[nearest]) ** 2).sum(axis=1))
                used = np.unique(nearest)
                yield pa.RecordBatch.from_pydict({"model": pa.array([i] * len(used), pa.int32()),
                                                  "cluster": pa.array(used, pa.int32()), "cost": cost[used]})

    parts = features.select(col).mapInArrow(measure, "model int, cluster int, cost double")
    found = {row["model"]: row for row in parts.groupBy("model").agg(
        F.count_distinct("cluster").alias("clusters"), F.sum("cost").alias("cost")).collect()}
    return [(k, found[i]["clusters"], found[i]["cost"]) if i in found else (k, 0, 0.0) for i, k in enumerate(ks)]


def fit_kmeans(features: DataFrame, key: str = "tweet_id", k: int = 3, max_iter: int = 10,
               seed: int | None = 1, tol: float = 1e-4, col: str = "features",
               start: np.ndarray | None = None) -> KMeansFit:
    """Lloyd's k-means with Euclidean distance, started from distinct rows or the centres ``start``.

    The start is chosen by a seeded hash of the vectors, so labels don't depend on how the rows are
    partitioned; without a seed it differs each time. Clusters are renumbered 0, 1, ... by their least
    key. Only the k centres reach the driver.
    """
    ship_package(features.sparkSession)
    rows, kept = features.select(key, col), features.storageLevel.useMemory
    if not kept:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    first = _start(rows, col, k, seed) if start is None else np.array(start, float)
    centers = _settle(rows, col, [first], max_iter, tol)[0]

    def assign(batches):
        single_threaded()
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cluster", pa.array(_nearest(matrix_of(batch, col), centers), pa.int32()))

    schema = StructType([*rows.schema.fields, StructField("cluster", IntegerType())])
    renumbered, mapping = small_renumber(rows.mapInArrow(assign, schema), key, "cluster")
    return KMeansFit(centers, renumbered, mapping, None if kept else rows)


def cluster_costs(fit: KMeansFit, key: str = "tweet_id", col: str = "features") -> DataFrame:
    """``(cluster, size, cost, center)`` for every non-empty cluster."""
    by_new = fit.centers_by_cluster()
    ordered = [by_new[i] for i in sorted(by_new)]
    lit = literal_vectors(ordered)
    center = F.element_at(lit, F.col("cluster") + 1)
    return fit.assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(sq_distance(F.col(col), center)).alias("cost"),
    ).withColumn("center", center).select("cluster", "size", "cost", "center")
