"""Strict integer parsing.

Spark's cast trims whitespace and accepts forms such as ``' 12'``; the jobs here need exact textual
rules, so a pattern check guards every cast.  Values that do not fit in 64 bits give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign (plus or minus) followed by ASCII digits.
SIGNED_INT = r"\A[+-]?[0-9]+\z"
# An optional minus sign followed by ASCII digits.
MINUS_INT = r"\A-?[0-9]+\z"
# ASCII digits only.
DIGITS = r"\A[0-9]+\z"


def parse_int64(text: Column, pattern: str = SIGNED_INT) -> Column:
    """``text`` as a bigint when it matches ``pattern`` and fits in 64 bits, else NULL."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))
