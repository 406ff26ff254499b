"""Reproducible sampling, resampling with replacement and bootstrap estimates.

Random draws come from a 64-bit hash of ``(seed, stream, [replicate,] key)`` rather than from a
per-partition generator, so a sample depends only on the seed and the data: repartitioning, retrying a
lost task or rerunning the job gives the same rows, and copies of a key always get the same draw.
Different streams (the base sample, the resamples) and different replicates give independent draws.

A bootstrap over ``R`` replicates expands each base row into ``R`` rows, draws a Poisson(1) weight
for each, and aggregates per ``(group, replicate)`` and then per group.  Both aggregations are
combined map-side, so a group holding most of the rows still shuffles only one row per replicate and
partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def uniform(seed: int, stream: str, *parts: Column | str) -> Column:
    """A draw in [0, 1) determined by the seed, a stream label and the given key columns."""
    bits = F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(stream), *parts)
    return F.shiftrightunsigned(bits, 11).cast("double") / F.lit(_UNIT)


def poisson_thresholds() -> list[float]:
    """Cumulative Poisson(1) probabilities ``P(X <= k)`` for k = 0, 1, ... until they reach 1 in doubles."""
    thresholds, term, total, k = [], math.exp(-1.0), 0.0, 0
    while True:
        total += term
        if total >= 1.0 - 2.0 ** -53:
            break
        thresholds.append(total)
        k += 1
        term /= k
    return thresholds


def poisson_count(u: Column) -> Column:
    """Inverse-CDF Poisson(1) draw: the number of cumulative thresholds at or below ``u``."""
    count = F.lit(0)
    for threshold in poisson_thresholds():
        count = count + F.when(u >= F.lit(threshold), 1).otherwise(0)
    return count.cast("int")


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int,
                     stream: str = "sample") -> DataFrame:
    """Rows whose key is kept with probability ``fraction``, independently per key."""
    return df.where(uniform(seed, stream, F.col(key)) < F.lit(float(fraction)))


def _repeat(df: DataFrame, count: Column) -> DataFrame:
    """Each row repeated ``count`` times (rows with count 0 disappear)."""
    counted = df.withColumn("_copies", count).where(F.col("_copies") > 0)
    repeated = counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies"))))
    return repeated.drop("_copies", "_copy")


def poisson_resample(df: DataFrame, key: str, seed: int, stream: str = "resample") -> DataFrame:
    """A resample with replacement at full size: each row repeated a Poisson(1) number of times."""
    return _repeat(df, poisson_count(uniform(seed, stream, F.col(key))))


def replicate_resamples(df: DataFrame, key: str, replicates: int, seed: int,
                        stream: str = "resample") -> DataFrame:
    """``replicates`` independent Poisson(1) resamples of ``df``, labelled by column ``rep`` (1-based)."""
    reps = df.withColumn("rep", F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))))
    return _repeat(reps, poisson_count(uniform(seed, stream, F.col("rep"), F.col(key))))


def bootstrap(df: DataFrame, key: str, group: str, value: str, replicates: int, seed: int,
              spread: Callable[[Column, Column], Column], spread_name: str) -> DataFrame:
    """Bootstrap estimates per group from ``replicates`` resamples of ``df``.

    Per replicate and group: the mean of the drawn values and their ``spread``, a function of their number and of the
    sum of their squared differences from the mean.  A row drawn several times counts with that weight and is not
    repeated.  Per group: the sums over the replicates containing the group divided by ``replicates`` (a replicate
    missing the group adds 0), and ``n_replicates``, the number of replicates containing it.
    """
    drawn = df.select(key, group, F.col(value).cast("double").alias("_value")).withColumn(
        "rep", F.explode(F.sequence(F.lit(1), F.lit(int(replicates))))).withColumn(
        "_n", poisson_count(uniform(seed, "resample", F.col("rep"), F.col(key)))).where("_n > 0")
    # Sums of squares stay exact to the last digits when values are taken from a point amid them.
    middle = df.agg(F.avg(value)).scalar()
    gap = F.col("_value") - middle
    sums = drawn.groupBy(group, "rep").agg(
        F.sum("_n").alias("n"), F.sum(F.col("_n") * gap).alias("s1"), F.sum(F.col("_n") * gap * gap).alias("s2"),
        F.min("_value").alias("least"), F.max("_value").alias("most"))
    square = F.when(F.col("least") == F.col("most"), 0.0).otherwise(
        F.greatest(F.lit(0.0), F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")))
    per_rep = sums.select(group, (middle + F.col("s1") / F.col("n")).alias("m"), spread(F.col("n"), square).alias("s"))
    r = F.lit(float(replicates))
    return per_rep.groupBy(group).agg(
        (F.sum("m") / r).alias("mean"), (F.sum("s") / r).alias(spread_name),
        F.count(F.lit(1)).cast("int").alias("n_replicates"))


def population_variance(n: Column, square: Column) -> Column:
    return square / n


def sample_deviation(n: Column, square: Column) -> Column:
    """Deviation with divisor n - 1, defined as 0 for one value."""
    return F.when(n > 1, F.sqrt(square / (n - 1))).otherwise(0.0)


def sample_stddev_or_zero(col: str) -> Column:
    return F.coalesce(F.stddev_samp(col), F.lit(0.0))


def stage_report(stages: Sequence[tuple[str, DataFrame]], columns: Sequence[str]) -> DataFrame:
    """Union of result tables, each tagged with its ``stage`` name."""
    tagged = [frame.select(F.lit(name).alias("stage"), *columns) for name, frame in stages]
    report = tagged[0]
    for frame in tagged[1:]:
        report = report.unionByName(frame)
    return report
