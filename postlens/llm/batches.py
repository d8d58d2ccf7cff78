"""Columns computed on executors from Arrow batches, and samples of a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.session import ship_package


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], columns: str,
                slices: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [batch]) -> DataFrame:
    """``df`` with ``columns`` (a DDL string) appended; ``compute`` gives their arrays for a batch.

    ``slices`` can cut batches into smaller ones, so that less of a large result is in memory at a time.
    Columns of ``df`` that have one of the new names are replaced, as ``withColumn`` would do.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(columns)
    kept = df.drop(*new.names)
    names = kept.columns + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *new.fields]))


def as_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a string column; null is the empty text."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` by a hash of ``key``, the same ones each time; all rows if there are fewer.

    Rows of one key are in the sample together, so only distinct keys bound its size.
    """
    total, steps = df.count(), 1 << 40
    return df if total <= rows else df.where(F.pmod(F.xxhash64(key), F.lit(steps)) < steps * rows // total)
