"""Maps of clustered posts for corpora too large to draw point by point: counts in a pyramid of tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tile_pyramid(points: DataFrame, levels: int = 9, x: str = "pc1", y: str = "pc2", label: str = "cluster") -> DataFrame:
    """``(level, x, y, <x>_lo, <x>_hi, <y>_lo, <y>_hi, posts, clusters)`` for every tile that holds points.

    Level z cuts both sides of the map into 2^z equal parts, numbered from the low end. A part holds its lower edge,
    the last one its upper edge too. ``clusters`` counts the points of each cluster. Only the finest level is
    counted from the points, each other one from the tiles of that level. Points without a place are left out.
    """
    points = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    bounds = points.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    finest = levels - 1
    sides = {"x": (x, bounds[0] or 0.0, (bounds[1] or 0.0) - (bounds[0] or 0.0)),
             "y": (y, bounds[2] or 0.0, (bounds[3] or 0.0) - (bounds[2] or 0.0))}

    def part(name: str, low: float, side: float) -> Column:
        if not side:
            return F.lit(0)
        return F.least(F.floor((F.col(name) - low) / side * (1 << finest)), F.lit((1 << finest) - 1)).cast("int")

    counted = points.select(*[part(*side).alias(axis) for axis, side in sides.items()], F.col(label).alias("cluster")) \
        .groupBy("x", "y", "cluster").agg(F.count("*").alias("posts"))
    tiles = counted.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(finest)))).selectExpr(
        "level", f"shiftright(x, {finest} - level) x", f"shiftright(y, {finest} - level) y", "cluster", "posts")
    tiles = tiles.groupBy("level", "x", "y", "cluster").agg(F.sum("posts").alias("posts")).groupBy("level", "x", "y").agg(
        F.sum("posts").alias("posts"), F.sort_array(F.collect_list(F.struct("cluster", "posts"))).alias("clusters"))

    def edge(axis: str, past: int) -> Column:
        _, low, side = sides[axis]
        return F.lit(float(low)) + (F.col(axis) + past) * F.lit(float(side)) / F.pow(F.lit(2.0), F.col("level"))

    return tiles.select("level", "x", "y", edge("x", 0).alias(f"{x}_lo"), edge("x", 1).alias(f"{x}_hi"),
                        edge("y", 0).alias(f"{y}_lo"), edge("y", 1).alias(f"{y}_hi"), "posts", "clusters")
