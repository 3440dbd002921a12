"""Flags over text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_int_flag(value: str | Column) -> Column:
    """1 where the text spells a positive integer, else 0.

    Accepted: ASCII digits only, at least one of them non-zero, leading zeros
    allowed (``'007'`` is 1).  Signs, blanks, decimal points, the empty string and
    NULL give 0.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col.cast("string").rlike(r"\A0*[1-9][0-9]*\z"), F.lit(1)).otherwise(F.lit(0))
