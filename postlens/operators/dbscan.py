"""Exact DBSCAN on Spark for feature arrays (Euclidean distance).

1. Identical vectors collapse into one weighted point (reposts and empty documents would
   otherwise produce quadratically many zero-distance pairs).
2. Candidate neighbours come from a grid of cell width ``eps`` over a few orthonormal
   directions (principal axes): a projection never lengthens a distance, so two points within
   ``eps`` always lie in the same or adjacent cells. Coordinates that are multiples of a step
   greater than ``eps`` must even be equal, which prunes weighted counts far better than the grid.
   Each point probes the neighbouring cells through an equi-join; a lower bound and then the full
   distance filter the candidates.
3. A point is core when its own weight plus its neighbours' weights reach ``min_samples``.
   Clusters are the connected components of core points (min-label propagation with pointer
   jumping, lineage cut by checkpoints); a non-core point within ``eps`` of a core point joins
   the cluster of its core neighbour with the least key; the rest is noise (-1).

Crowded cells make the candidate join heavy, as in any exact DBSCAN; adaptive query execution
splits skewed join partitions.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.features import Projection
from postlens.operators.labels import NOISE, renumber, sq_distance
from postlens.session import ensure_checkpoint_dir


def collapse_identical(features: DataFrame, key: str = "tweet_id", col: str = "features") -> tuple[DataFrame, DataFrame]:
    """``points (pid, features, w)`` with pid the least key of each group of identical vectors,
    and ``members (key, pid)``."""
    points = features.groupBy(col).agg(F.min(key).alias("pid"), F.count(F.lit(1)).alias("w"))
    members = features.join(points.select(col, "pid"), col).select(key, "pid")
    return points.select("pid", col, "w"), members


def neighbour_pairs(points: DataFrame, projection: Projection, eps: float, col: str = "features",
                    grid_dims: int = 3, steps: Sequence[float] = ()) -> DataFrame:
    """``(a, b, wa, wb)`` for all pairs of distinct points with distance <= eps (a < b).

    ``steps`` gives for each coordinate the least difference between unequal values, as the IDF of a
    weighted count does. Points within eps are equal wherever the step is greater than eps, so only such
    points are compared, and one grid direction is enough.

    The first ``grid_dims`` projected coordinates define the grid; all projected coordinates
    give a lower bound of the distance (an orthonormal projection never lengthens it), which
    discards most candidates with plain arithmetic before the full distance is computed.
    """
    coords = projection.columns(col)
    names = [f"_c{j}" for j in range(len(coords))]
    equal = [F.get(F.col(col), i) for i, step in enumerate(steps) if step > eps]
    grid_dims = 1 if equal else grid_dims
    cells = points.select(
        "pid", col, "w", F.xxhash64(F.array(*equal)).alias("block") if equal else F.lit(0).alias("block"),
        *[c.alias(nm) for c, nm in zip(coords, names)],
    ).select(
        "*",
        F.array(*[F.floor(F.col(nm) / F.lit(eps)).cast("long") for nm in names[:grid_dims]]).alias("cell"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=min(grid_dims, len(names)))]
    offs = F.array(*[F.array(*[F.lit(x).cast("long") for x in o]) for o in offsets])
    probes = cells.select(
        F.col("pid").alias("a"), F.col(col).alias("fa"), F.col("w").alias("wa"), "block",
        *[F.col(nm).alias(nm + "a") for nm in names],
        F.explode(F.transform(offs, lambda o: F.zip_with(F.col("cell"), o, lambda c, d: c + d))).alias("cell"),
    )
    targets = cells.select(F.col("pid").alias("b"), F.col(col).alias("fb"), F.col("w").alias("wb"),
                           *[F.col(nm).alias(nm + "b") for nm in names], "block", "cell")
    lower = sum(((F.col(nm + "a") - F.col(nm + "b")) * (F.col(nm + "a") - F.col(nm + "b")) for nm in names),
                F.lit(0.0))
    cand = probes.join(targets, ["block", "cell"]).where((F.col("a") < F.col("b")) & (lower <= eps * eps))
    return cand.where(sq_distance(F.col("fa"), F.col("fb")) <= eps * eps).select("a", "b", "wa", "wb")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: label = least node id of its component (nodes ``node``, edges ``a, b``).

    Rounds go on until no label changes; each one also adopts the label of the node that a label
    names, so long chains shorten by half.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.persist(StorageLevel.MEMORY_AND_DISK)
    labels = nodes.select("node", F.col("node").alias("label"))
    changed = True
    while changed:
        nearest = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("m"))
        step = labels.join(nearest.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("m", "label")).alias("label"))
        named = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = step.join(named, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("next", "label")).alias("label")).checkpoint()
        changed = not moved.where(F.col("label") != F.col("old")).isEmpty()
        labels = moved.select("node", "label")
    both.unpersist()
    return labels


def dbscan(features: DataFrame, projection: Projection, eps: float = 0.5, min_samples: int = 2,
           key: str = "tweet_id", col: str = "features", steps: Sequence[float] = ()) -> DataFrame:
    """``(key, cluster)`` with clusters numbered by least key and -1 for noise; ``steps`` as in
    :func:`neighbour_pairs`."""
    points, members = collapse_identical(features, key, col)
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    pairs = neighbour_pairs(points, projection, eps, col, steps=steps).persist(StorageLevel.MEMORY_AND_DISK)
    nbr_weight = (pairs.select(F.col("a").alias("pid"), F.col("wb").alias("x"))
                  .unionByName(pairs.select(F.col("b").alias("pid"), F.col("wa").alias("x")))
                  .groupBy("pid").agg(F.sum("x").alias("nw")))
    status = points.select("pid", "w").join(nbr_weight, "pid", "left").select(
        "pid", ((F.col("w") + F.coalesce("nw", F.lit(0))) >= min_samples).alias("core"))
    status = status.persist(StorageLevel.MEMORY_AND_DISK)
    core = status.where("core").select(F.col("pid").alias("node"))
    core_edges = (pairs.join(core.withColumnRenamed("node", "a"), "a", "left_semi")
                  .join(core.withColumnRenamed("node", "b"), "b", "left_semi"))
    comp = connected_components(core, core_edges)
    # border points: non-core with a core neighbour take the component of the least core neighbour
    core_lab = comp.select(F.col("node").alias("c"), F.col("label").alias("cl"))
    links = (pairs.select(F.col("a").alias("p"), F.col("b").alias("c"))
             .unionByName(pairs.select(F.col("b").alias("p"), F.col("a").alias("c"))))
    border = (links.join(status.where(~F.col("core")).select(F.col("pid").alias("p")), "p", "left_semi")
              .join(core_lab, "c").groupBy("p").agg(F.min_by("cl", "c").alias("label")))
    point_labels = comp.select(F.col("node").alias("pid"), "label").unionByName(
        border.select(F.col("p").alias("pid"), "label"))
    labelled = members.join(point_labels, "pid", "left").select(
        key, F.coalesce(F.col("label"), F.lit(NOISE)).cast("long").alias("cluster"))
    return renumber(labelled, key, "cluster", NOISE)
