"""Reading calendar days out of free-form date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading yyyy-MM-dd followed by the end, a space or 'T'.
DAY_PREFIX = r"^(\d{4}-\d{2}-\d{2})(?:\z|[ T])"


def to_day(c) -> Column:
    """The calendar day written at the start of a date text, or NULL.

    Outer spaces are removed first; a time or zone offset after the day is ignored, so no
    time-zone shift applies. Invalid calendar dates, other layouts and NULL give NULL, never
    an error.
    """
    col = F.col(c) if isinstance(c, str) else c
    prefix = F.regexp_extract(F.trim(col), DAY_PREFIX, 1)
    return F.when(prefix == "", F.lit(None).cast("date")).otherwise(
        F.try_to_date(prefix, "yyyy-MM-dd")
    )
