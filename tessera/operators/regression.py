"""Least squares over categories and numbers, from one row of sums for each combination of categories.

The rows with one combination of categories enter as their mean, and what they differ from it as the scatter of all
combinations together.  Both fit in a matrix of a few rows with the same solution as the whole table.  It is solved by
singular values, so categories that determine each other, or numbers that don't vary, leave the fitted values exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_expected(rows: DataFrame, categories: Sequence[str], numbers: Sequence[str], target: str,
                  name: str = "expected") -> DataFrame:
    """``rows`` with the value of ``target`` that a linear model expects.

    The model has a constant, an amount for each value of each category, and a factor for each number.  No value may be
    null, NaN or infinite.  The combinations of categories must be few: one row for each is collected and sent back.
    """
    measures = [*numbers, target]
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    groups = rows.groupBy(*categories).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(m).alias(f"_mean_{i}") for i, m in enumerate(measures)],
        *[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_cov_{i}") for i, (a, b) in enumerate(pairs)]
    ).collect()
    if not groups:
        return rows.withColumn(name, F.lit(None).cast("double"))
    count = np.array([g["_n"] for g in groups], float)
    means = np.array([[g[f"_mean_{i}"] for i in range(len(measures))] for g in groups])
    centre = count @ means / count.sum()
    means = means - centre
    scatter = np.zeros((len(measures),) * 2)
    for i, (a, b) in enumerate(pairs):
        at = measures.index(a), measures.index(b)
        scatter[at] = scatter[at[::-1]] = sum(g["_n"] * g[f"_cov_{i}"] for g in groups)
    columns = [np.ones(len(groups))]
    for category in categories:
        values = [g[category] for g in groups]
        columns += [np.array([v == value for v in values], float) for value in sorted(set(values))]
    design = np.column_stack(columns)
    # Scaled to a spread of 1, so that rank is judged alike for all columns.
    spread = np.sqrt(np.diag(scatter) + count @ means ** 2)
    spread[spread == 0] = 1
    size, turn = np.linalg.eigh(scatter / np.outer(spread, spread))
    within = np.sqrt(np.maximum(size, 0))[:, None] * turn.T
    scaled = means / spread
    matrix = np.block([[design * np.sqrt(count)[:, None], scaled[:, :-1] * np.sqrt(count)[:, None]],
                       [np.zeros((len(measures), design.shape[1])), within[:, :-1]]])
    wanted = np.concatenate((scaled[:, -1] * np.sqrt(count), within[:, -1]))
    solution = np.linalg.lstsq(matrix, wanted, rcond=1e-10)[0] * spread[-1]
    factors = solution[design.shape[1]:] / spread[:-1]
    base = design @ solution[:design.shape[1]] + centre[-1] - factors @ centre[:-1]
    amounts = rows.sparkSession.createDataFrame(
        [(*[g[c] for c in categories], float(amount)) for g, amount in zip(groups, base)],
        ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in categories) + ", _base double")
    expected = reduce(lambda sofar, part: sofar + part, [F.col(n) * float(f) for n, f in zip(numbers, factors)], F.col("_base"))
    return rows.join(F.broadcast(amounts), list(categories)).withColumn(name, expected).drop("_base")
