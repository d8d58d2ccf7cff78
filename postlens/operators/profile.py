"""Length statistics and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def length_stats(df: DataFrame, length: str) -> DataFrame:
    """One row: count, sum, mean, population standard deviation, max and min of ``length``.

    NULL lengths are skipped. With no value: count 0, sum 0, the rest NULL. One pass.
    """
    L = F.col(length)
    return df.agg(
        F.count(L).alias("texts"),
        F.coalesce(F.sum(L), F.lit(0)).cast("bigint").alias("total_length"),
        F.avg(L).alias("mean_length"),
        F.stddev_pop(L).alias("stddev_length"),
        F.max(L).cast("bigint").alias("max_length"),
        F.min(L).cast("bigint").alias("min_length"),
    )


def equal_width_bins(value: str, lo: float, hi: float, bins: int) -> "F.Column":
    """Bin index of ``value`` against edges ``lo + i * ((hi - lo) / bins)`` computed in doubles.

    Bins are half-open except the last, which includes ``hi``. The estimate from one division
    is corrected against the actual edges, so the result agrees with comparing edges.
    """
    width = (hi - lo) / bins
    v = F.col(value).cast("double")

    def edge(i):
        return F.lit(lo) + i.cast("double") * F.lit(width)

    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(0)), F.lit(bins - 1))
    lowered = F.when((guess > 0) & (v < edge(guess)), guess - 1).otherwise(guess)
    return F.when((lowered < bins - 1) & (v >= edge(lowered + 1)), lowered + 1).otherwise(lowered)


def histogram(spark: SparkSession, df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """``(bin, bin_lo, bin_hi, count)`` for ``bins`` equal-width bins between the least and greatest value.

    Values are first counted per distinct value (map-side combined), so only that small table is
    binned. Constant input is widened by 0.5 on each side; empty bins are kept; no values give no rows.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n")).cache()
    bounds = counts.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        counts.unpersist()
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, count bigint")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = counts.select(equal_width_bins(value, lo, hi, bins).alias("bin"), "_n").groupBy("bin").agg(
        F.sum("_n").alias("count")
    )
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select(
        "bin",
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(width)).alias("bin_hi"),
    )
    return frame.join(binned, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    ).orderBy("bin")
