"""Storing result tables as Parquet and reading them back."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``; Parquet keeps strings byte for byte, outer spaces included."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` and return the stored table, which also cuts the lineage of iterative work."""
    write_table(df, path, partition_by=partition_by)
    stored = spark.read.parquet(path)
    return stored.select(*df.columns)


# ---------------------------------------------------------------------------------------------
# Batches committed through a ledger: outputs are written under ``batch_id=<id>`` partitions and
# only batches listed in the ledger are visible, so a run that stops before committing leaves
# nothing behind, and a rerun of a committed batch adds nothing.

LEDGER = "_ledger"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """``(batch_id, item)`` rows of committed batches (empty when nothing was committed)."""
    path = f"{store}/{LEDGER}"
    if not _exists(spark, path):
        return spark.createDataFrame([], "batch_id string, item string")
    return spark.read.parquet(path)


def write_batch(df: DataFrame, store: str, table: str, batch_id: str) -> None:
    """Write one batch of ``table``; invisible until :func:`commit_batch`."""
    df.write.mode("overwrite").parquet(f"{store}/{table}/batch_id={batch_id}")


def commit_batch(spark: SparkSession, store: str, batch_id: str, items: DataFrame) -> None:
    """Record ``items`` (one string column) as processed by ``batch_id``."""
    rows = items.select(F.lit(batch_id).alias("batch_id"), F.col(items.columns[0]).cast("string").alias("item"))
    # One file, so that a batch is committed as a whole or not at all.
    rows.coalesce(1).write.mode("append").parquet(f"{store}/{LEDGER}")


def read_committed(spark: SparkSession, store: str, table: str, schema: str | None = None) -> DataFrame:
    """All committed batches of ``table``."""
    path = f"{store}/{table}"
    if not _exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    batches = read_ledger(spark, store).select("batch_id").distinct()
    data = spark.read.parquet(path)
    return data.join(F.broadcast(batches), "batch_id", "left_semi").drop("batch_id")


#: Keys are ids ordered by time; so many low bits of them, about 25 days, share one part of a keyed table.
PART_BITS = 53


def _current_parts(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder that holds each part of the keyed table at ``store``; there are 2,048 parts at most."""
    latest = read_ledger(spark, store).groupBy("item").agg(F.max("batch_id").alias("batch_id"))
    return {int(r["item"]): f"{store}/rows/{r['batch_id']}/part={r['item']}" for r in latest.collect()}


def upsert_rows(spark: SparkSession, store: str, updates: DataFrame, key: str, order: list, batch_id: str) -> None:
    """Merge ``updates`` into the keyed table at ``store``: per key the row first in ``order`` wins.

    Only parts that hold an updated key are written anew, and they count once the batch is committed.
    A batch already committed is skipped, so replays after a restart change nothing. Later batches need
    greater names.
    """
    if not read_ledger(spark, store).where(F.col("batch_id") == batch_id).isEmpty():
        return
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    part = F.shiftright(F.col(key), PART_BITS)
    touched = updates.select(part.cast("string").alias("item")).distinct().persist()
    current = _current_parts(spark, store)
    stored = [current[int(r["item"])] for r in touched.collect() if int(r["item"]) in current]
    rows = updates
    if stored:
        rows = spark.read.parquet(*stored).select(*updates.columns).unionByName(updates)
    first = Window.partitionBy(key).orderBy(*order)
    latest = rows.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")
    (latest.withColumn("part", part).hint("rebalance", "part")
     .write.mode("overwrite").partitionBy("part").parquet(f"{store}/rows/{batch_id}"))
    commit_batch(spark, store, batch_id, touched)
    updates.unpersist()
    touched.unpersist()


def touched_parts(rows: DataFrame, key: str) -> set[int]:
    """The parts of a keyed table that hold the keys of ``rows``."""
    return {r[0] for r in rows.select(F.shiftright(F.col(key), PART_BITS)).distinct().collect()}


def read_rows(spark: SparkSession, store: str, schema: str, parts: set[int] | None = None) -> DataFrame:
    """The keyed table that :func:`upsert_rows` keeps at ``store``; empty before the first batch.

    With ``parts`` only these are read.
    """
    folders = [folder for part, folder in _current_parts(spark, store).items() if parts is None or part in parts]
    return spark.read.parquet(*folders) if folders else spark.createDataFrame([], schema)


def last_batch(spark: SparkSession, store: str) -> str | None:
    """The last batch committed at ``store``, if any."""
    return read_ledger(spark, store).agg(F.max("batch_id")).first()[0]


def next_batch(spark: SparkSession, store: str) -> str:
    """A name for the batch after those committed at ``store``."""
    return f"{int(last_batch(spark, store) or 0) + 1:012d}"
