"""Grouped statistics and single-value summaries.

All of these are built-in aggregates, computed partially in every input partition and merged after a
shuffle of one row per group and partition.  Spark's variance and deviation aggregates merge central
moments, so they stay accurate when the mean is large compared with the spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_and_pop_variance(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """``keys, mean, variance`` with the population variance (divisor n; 0 for one row)."""
    values = df.where(F.col(col).isNotNull())
    return values.groupBy(*keys).agg(F.avg(col).alias("mean"), F.var_pop(col).alias("variance"))


def mean_and_sample_stddev(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """``keys, mean, stddev`` with the sample deviation (divisor n - 1), defined as 0 for one row."""
    values = df.where(F.col(col).isNotNull())
    return values.groupBy(*keys).agg(
        F.avg(col).alias("mean"),
        F.coalesce(F.stddev_samp(col), F.lit(0.0)).alias("stddev"))


def max_value(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row: the greatest non-null value of ``col`` (NULL when there is none)."""
    return df.agg(F.max(col).alias(name))


def second_largest(df: DataFrame, col: str, name: str = "value") -> DataFrame:
    """One row: the greatest value strictly below the maximum; every copy of the maximum is removed.

    The maximum is a scalar subquery over the same column, so both passes read only that column.
    """
    top = df.agg(F.max(col)).scalar()
    return df.where(F.col(col) < top).agg(F.max(col).alias(name))


def count_in_range(df: DataFrame, col: str, lo, hi, name: str = "n") -> DataFrame:
    """One row: the number of rows with ``lo <= col <= hi`` (NULL values not counted)."""
    return df.agg(F.count_if(F.col(col).between(lo, hi)).cast("bigint").alias(name))
