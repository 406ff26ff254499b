"""Bounded, repeatable training samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_class_sample(rows: DataFrame, label: str, wanted: int) -> DataFrame:
    """About ``wanted`` rows of each value of ``label``, drawn by a hash of ``doc_id`` (all rows of a small
    class).  The number of distinct labels must be small, as for any classifier."""
    sizes = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    share = reduce(lambda otherwise, kind: F.when(F.col(label) == kind, min(1.0, wanted / sizes[kind])).otherwise(
        otherwise), sorted(sizes), F.lit(0.0))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
