"""CSV files that keep every text as it is, for tools that don't read Parquet.

An empty field is a missing value and ``""`` an empty text. Quotes in texts are doubled; backslashes mean nothing.
Lines end in a line feed. The first line of each file names the columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORMAT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_exact_csv(df: DataFrame, path: str, max_rows: int = 1_000_000) -> None:
    """Write all columns as text into files of at most ``max_rows`` rows, as one task reads a file whole."""
    columns = [F.col(f"`{name}`").cast("string").alias(name) for name in df.columns]
    df.select(*columns).write.options(**FORMAT, maxRecordsPerFile=max_rows).csv(path)


def read_exact_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of :func:`write_exact_csv`, every column as text."""
    # Spark takes one text for a missing value. A random one can't be in the files.
    reader = spark.read.options(**FORMAT, multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.schema(", ".join(f"`{name}` string" for name in columns)).csv(path)
