"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def among_own_columns(df: DataFrame, work: Callable[[DataFrame, Callable[[str], str]], DataFrame]) -> DataFrame:
    """The rows that ``work`` returns, with the columns of ``df`` alone.

    ``work`` gets ``df`` under names that clash with none it may add, and a function that tells the new name of a
    column.
    """
    names = {name: f"_column_{i}" for i, name in enumerate(df.columns)}
    done = work(df.toDF(*names.values()), names.__getitem__)
    return done.select(*[F.col(new).alias(name) for name, new in names.items()])


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once a row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
