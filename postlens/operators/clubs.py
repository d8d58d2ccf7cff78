"""CLUBS+ clustering (Mazzeo, Masciari and Zaniolo, 2017) on Spark: split top-down, merge bottom-up, refine.

The number of clusters isn't given. One cluster of all rows is split again and again, each time where a cut
across one dimension lowers the squared error most. Then the clusters closest to each other merge, down to the
number with the best Calinski-Harabasz index. At last every row joins its nearest cluster, and rows much further
out than a cluster's others are set apart.

A cut is chosen from how many rows a cluster has in each of ``BINS`` ranges of every dimension. Each split takes
one pass over the rows, in which tasks add up these profiles. Only profiles and centres reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.blas import single_threaded
from postlens.operators.labels import NOISE, small_renumber
from postlens.operators.ward import finish_locally
from postlens.session import ship_package

BINS = 128


class Ranges(NamedTuple):
    """Ranges of values, narrow around the mean of each dimension and wide far from it."""

    mean: np.ndarray
    spread: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The range of every value. Ranges follow each other like the values in them."""
        return np.clip((np.arcsinh((x - self.mean) / self.spread * 4) + 8) * (BINS / 16), 0, BINS - 1).astype(np.int64)


class Cut(NamedTuple):
    """Rows of ``cluster`` whose value in ``dimension`` lies beyond the range ``last`` form a new cluster."""

    cluster: int
    dimension: int
    last: int


def _clusters(ranges: np.ndarray, cuts: list[Cut]) -> np.ndarray:
    found = np.zeros(len(ranges), int)
    for new, cut in enumerate(cuts, 1):
        found[(found == cut.cluster) & (ranges[:, cut.dimension] > cut.last)] = new
    return found


def _added_up(rows: DataFrame, col: str, add: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the arrays that ``add`` makes of the rows' features. Each task sends one array."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        single_threaded()
        total = np.zeros(shape)
        for pdf in batches:
            if len(pdf):
                total += add(np.stack(pdf[col].to_numpy()))
        flat = total.reshape(-1, shape[-1])
        yield pd.DataFrame({"slot": range(len(flat)), "sums": list(flat)})

    parts = rows.select(col).mapInPandas(run, "slot int, sums array<double>")
    whole = np.zeros((int(np.prod(shape[:-1])), shape[-1]))
    for row in parts.groupBy("slot").agg(Summarizer.sum(array_to_vector(F.col("sums"))).alias("s")).collect():
        whole[row["slot"]] = row["s"].toArray()
    return whole.reshape(shape)


def best_cut(profile: np.ndarray) -> tuple[float, int, int]:
    """How far the best cut of a cluster lowers its squared error, and the cut's dimension and last range.

    ``profile`` holds the number of rows and the sum of their values, by dimension and range.
    """
    n, total = profile.cumsum(axis=2)
    rows, sums = n[:, -1:], total[:, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        drop = np.nan_to_num((total - n * sums / rows) ** 2 * rows / (n * (rows - n)), nan=0.0, posinf=0.0)
    dimension, last = np.unravel_index(drop.argmax(), drop.shape)
    return float(drop[dimension, last]), int(dimension), int(last)


def merge_clusters(sizes: np.ndarray, centers: np.ndarray, error: float) -> np.ndarray:
    """The merged cluster of each cluster; ``error`` is the squared error of all of them.

    The pair whose merge raises the squared error least goes first. Of all numbers of clusters from two on, the one
    with the best ratio of variance between and within clusters is kept.
    """
    merges = sorted(finish_locally(np.arange(len(sizes)), sizes, centers), key=lambda merge: merge[2])
    n, costs = sizes.sum(), np.array([cost for _, _, cost, _ in merges])
    between = costs.sum()
    best, kept = -np.inf, 0
    for done in range(len(merges)):
        k, raised = len(sizes) - done, costs[:done].sum()
        index = (between - raised) / (k - 1) * max(n - k, 1) / max(error + raised, 1e-12 * (error + between))
        if index >= best:
            best, kept = index, done
    group = np.arange(len(sizes))
    for left, right, _, _ in merges[:kept]:
        group[group == group[right]] = group[left]
    return group


def clubs(features: DataFrame, key: str = "tweet_id", col: str = "features", max_splits: int = 15, least_drop: float = 0.002,
          outlier_radius: float = 3.0, refinements: int = 3) -> DataFrame:
    """``(key, cluster)`` of every row: clusters are numbered by their least key, -1 marks outliers.

    A split must lower the squared error by ``least_drop`` of that of all rows; there are ``max_splits`` at most. An
    outlier lies more than ``outlier_radius`` times as far from the nearest centre as the cluster's rows do in
    the root mean square. Rows that are all equal form one cluster.
    """
    ship_package(features.sparkSession)
    rows = features.select(key, col).persist(StorageLevel.MEMORY_AND_DISK)
    first = rows.first()
    if first is None:
        return rows.select(key, F.lit(0).alias("cluster"))
    d = len(first[col])
    n, total, squares = _added_up(rows, col, lambda x: np.array([np.full(d, len(x)), x.sum(axis=0), (x * x).sum(axis=0)]), (3, d))
    mean = total / n
    variance = np.maximum(squares / n - mean * mean, 0.0)
    ranges, error = Ranges(mean, np.sqrt(variance) + 1e-12 * (1 + np.abs(mean))), float((variance * n).sum())

    def profile(cluster: int, cuts: list[Cut]) -> np.ndarray:
        def add(x: np.ndarray) -> np.ndarray:
            at = ranges(x)
            mine = _clusters(at, cuts) == cluster
            slot = (at[mine] + np.arange(d) * BINS).ravel()
            return np.array([np.bincount(slot, weights, d * BINS).reshape(d, BINS) for weights in (None, x[mine].ravel())])
        return _added_up(rows, col, add, (2, d, BINS))

    cuts: list[Cut] = []
    profiles = [profile(0, cuts)]
    while len(cuts) < max_splits:
        (drop, dimension, last), cluster = max((best_cut(p), i) for i, p in enumerate(profiles))
        if drop <= least_drop * error:
            break
        cuts.append(Cut(cluster, dimension, last))
        profiles.append(profile(len(cuts), cuts))
        profiles[cluster] = profiles[cluster] - profiles[-1]

    sizes = np.array([p[0, 0].sum() for p in profiles])
    centers = np.array([p[1].sum(axis=1) for p in profiles]) / sizes[:, None]
    within = error - float((sizes * ((centers - mean) ** 2).sum(axis=1)).sum())
    group = merge_clusters(sizes, centers, max(within, 0.0))
    centers = np.array([np.average(centers[group == g], axis=0, weights=sizes[group == g]) for g in np.unique(group)])

    def nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = ((x * x).sum(axis=1)[:, None] + (centers * centers).sum(axis=1) - 2.0 * (x @ centers.T)).clip(0.0)
        found = distance.argmin(axis=1)
        return found, distance[np.arange(len(x)), found]

    limits = np.full(len(centers), np.inf)
    for _ in range(refinements):
        def add(x: np.ndarray, centers=centers, limits=limits) -> np.ndarray:
            found, distance = nearest(x, centers)
            inside = distance <= limits[found]
            member = np.eye(len(centers))[found[inside]]
            return member.T @ np.column_stack([x, distance, np.ones(len(x))])[inside]

        sums = _added_up(rows, col, add, (len(centers), d + 2))
        used = sums[sums[:, -1] > 0]
        centers = used[:, :d] / used[:, -1:]
        # Rounding must not make outliers of rows that equal their centre.
        limits = outlier_radius ** 2 * used[:, d] / used[:, -1] + 1e-9 * (1 + (centers * centers).sum(axis=1))

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        single_threaded()
        for pdf in batches:
            if len(pdf):
                found, distance = nearest(np.stack(pdf[col].to_numpy()), centers)
                yield pd.DataFrame({key: pdf[key], "cluster": np.where(distance <= limits[found], found, NOISE).astype("int32")})

    labels = rows.mapInPandas(label, f"`{key}` {rows.schema[key].dataType.simpleString()}, cluster int")
    _, order = small_renumber(labels.where(F.col("cluster") != NOISE), key)
    new = F.create_map(*[F.lit(int(v)) for pair in order.items() for v in pair]) if order else F.lit(None)
    return labels.withColumn("cluster", F.when(F.col("cluster") == NOISE, NOISE).otherwise(new[F.col("cluster")]))
