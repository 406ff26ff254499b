"""Integer matrices held as text: parsing with quarantine, sparse and dense products.

Sparse matrices are coordinate entries ``(i, j, v)``.  Their product is an equi-join on the inner
index followed by a grouped sum; partial aggregation bounds the shuffle by the number of distinct
output cells per partition, and an inner index with very many entries is split over several tasks.  Repeated coordinates do not need to be added up before the join: by distributivity the
product of the summed entries equals the sum of the products of the raw ones.

The dense product multiplies a tall left matrix by a right matrix with a fixed number of rows.  The right
rows, one per inner index at most, are sent to all tasks, and each left row becomes one row of sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import MINUS_INT

# The left matrix's rows have one value per inner index; the right matrix's rows one per output column.
DENSE_INNER = 40
DENSE_WIDTH = 16

# Entries of one inner index on one side that a task takes whole.
HOT_ENTRIES = 100_000

# Cell numbers are generated in blocks of this many.
RANGE_BLOCK = 4096


def _integer_fields(line: Column) -> Column:
    """Comma-separated fields of ``line`` with surrounding spaces removed."""
    return F.transform(F.split(line, ",", -1), lambda piece: F.trim(piece))


def _all_int64(fields: Column) -> Column:
    return F.forall(fields, lambda piece: piece.rlike(MINUS_INT) & piece.try_cast("bigint").isNotNull())


def _valid_triple(fields: Column) -> Column:
    return F.coalesce((F.size(fields) == 3) & _all_int64(fields), F.lit(False))


def parse_coordinates(entries: DataFrame) -> DataFrame:
    """Valid ``i,j,v`` lines as typed entries: ``entry_id, matrix, i, j, v``.

    A line is valid when it has exactly three comma-separated fields that are each an optional minus
    sign followed by digits (surrounding spaces removed) and fit in 64 bits.  Repeated coordinates
    stay separate rows.
    """
    fielded = entries.select("entry_id", "matrix", _integer_fields(F.col("line")).alias("f"))
    valid = fielded.where(_valid_triple(F.col("f")))
    return valid.select("entry_id", "matrix",
                        *(F.get("f", n).try_cast("bigint").alias(name) for n, name in enumerate("ijv")))


def reject_coordinates(entries: DataFrame) -> DataFrame:
    """Lines that are not three integers: ``entry_id, matrix, line`` as stored."""
    return entries.where(~_valid_triple(_integer_fields(F.col("line")))).select(
        "entry_id", "matrix", "line")


def _terms(a: DataFrame, b: DataFrame, share: int = HOT_ENTRIES) -> DataFrame:
    """One ``i, j, v`` for each pair of entries that meet at an inner index.

    The entries of an inner index with over ``share`` of them on one side are dealt into as many parts as it takes, and
    those of the other side go to each part, so that no task holds all terms of a busy index.
    """
    left = a.select("i", F.col("j").alias("k"), F.col("v").alias("a"))
    right = b.select(F.col("i").alias("k"), "j", F.col("v").alias("b"))
    sides = left.select("k", F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select("k", F.lit(0).alias("l"), F.lit(1).alias("r"))).groupBy("k").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    hot = sides.where((F.greatest("l", "r") > share) & (F.least("l", "r") > 0)).select(
        "k", *[F.ceil(F.col(side) / share).alias(side) for side in "lr"])
    parts = {side: F.coalesce(F.col(side), F.lit(1).cast("bigint")) for side in "lr"}

    def dealt(rows: DataFrame, own: str, other: str, *entry: str) -> DataFrame:
        """``rows`` with the part of their own side, once for each part of the other."""
        return rows.join(hot, "k", "left").withColumn(f"in_{own}", F.pmod(F.xxhash64(*entry), parts[own])).withColumn(
            f"in_{other}", F.explode(F.sequence(F.lit(0).cast("bigint"), parts[other] - 1))).drop("l", "r")

    keys = ["k", "in_l", "in_r"]
    return dealt(left, "l", "r", "i", "a").join(dealt(right, "r", "l", "j", "b"), keys).select(
        "i", "j", (F.col("a") * F.col("b")).alias("v"))


def matched_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """``C = A x B`` over the cells reached by at least one term: ``i, j, v`` (terms may cancel to 0)."""
    return _terms(a, b).groupBy("i", "j").agg(F.sum("v").alias("v"))


def _with_range(df: DataFrame, name: str, last: Column) -> DataFrame:
    """Each row of ``df`` with every number from 1 to ``last`` as column ``name``; none when ``last`` is below 1.

    The numbers come in blocks, so that no row holds an array as long as the matrix.
    """
    start = F.when(last >= 1, F.sequence(F.lit(1).cast("bigint"), last, F.lit(RANGE_BLOCK).cast("bigint")))
    return df.select("*", F.explode(start).alias("_start")).select(
        *df.columns, F.explode(F.sequence("_start", F.least(F.col("_start") + (RANGE_BLOCK - 1), last))).alias(name))


def touched_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """``C = A x B`` on every cell whose row of A or column of B holds an entry, zeros included.

    The shape is ``m x p`` with ``m`` the largest row index of A and ``p`` the largest column index
    of B.  Every touched cell gets a zero term from its row or column, and the zeros are added up together
    with the terms of the product, so no cell has to be looked up.
    """
    m = a.agg(F.max("i").cast("bigint")).scalar()
    p = b.agg(F.max("j").cast("bigint")).scalar()
    row_cells = _with_range(a.select("i").where(F.col("i") >= 1).distinct(), "j", p)
    col_cells = _with_range(b.select("j").where(F.col("j") >= 1).distinct(), "i", m)
    zero = F.lit(0).cast("bigint").alias("v")
    cells = _terms(a, b).where((F.col("i") >= 1) & (F.col("j") >= 1)).unionByName(
        row_cells.select("i", "j", zero)).unionByName(col_cells.select("i", "j", zero))
    return cells.groupBy("i", "j").agg(F.sum("v").alias("v"))


def _dense_fields(lines: DataFrame) -> DataFrame:
    return lines.select("row_no", "line", _integer_fields(F.col("line")).alias("f"))


def _valid_row(fields: Column, width: int) -> Column:
    return F.coalesce((F.size(fields) == width) & _all_int64(fields), F.lit(False))


def parse_dense(lines: DataFrame, width: int, name: str) -> DataFrame:
    """Entries of valid dense rows: ``matrix, i, j, v`` with 1-based ``j`` and ``i = row_no``."""
    fielded = _dense_fields(lines).where(_valid_row(F.col("f"), width))
    return fielded.select(F.lit(name).alias("matrix"), F.col("row_no").alias("i"),
                          F.posexplode("f").alias("pos", "text")).select(
        "matrix", "i", (F.col("pos") + 1).cast("bigint").alias("j"),
        F.col("text").try_cast("bigint").alias("v"))


def reject_dense(lines: DataFrame, width: int, name: str) -> DataFrame:
    """Rows with the wrong number of values or a non-integer value: ``matrix, row_no, line``."""
    fielded = _dense_fields(lines).where(~_valid_row(F.col("f"), width))
    return fielded.select(F.lit(name).alias("matrix"), "row_no", "line")


def dense_values(lines: DataFrame, width: int) -> DataFrame:
    """Valid dense rows as ``row_no, vals array<bigint>``."""
    fielded = _dense_fields(lines).where(_valid_row(F.col("f"), width))
    return fielded.select("row_no", F.transform("f", lambda t: t.try_cast("bigint")).alias("vals"))


def dense_product(left: DataFrame, right: DataFrame, inner: int, width: int) -> DataFrame:
    """``L x R`` for every valid left row and every column ``1..width``: ``i, j, v``.

    Left row numbers are unique.  Missing or invalid right rows are zeros, and a repeated right row number is
    an error, so at most ``inner`` right rows are broadcast.
    """
    factors = dense_values(right, width).where(F.col("row_no").between(1, inner)).groupBy(
        F.col("row_no").alias("k")).agg(F.count(F.lit(1)).alias("copies"), F.first("vals").alias("r")).select(
        "k", F.when(F.col("copies") == 1, F.col("r")).otherwise(
            F.raise_error(F.lit("right matrix repeats a row number"))).alias("r"))
    values = dense_values(left, inner).select(F.col("row_no").alias("i"), F.posexplode("vals").alias("pos", "l"))
    sums = values.join(F.broadcast(factors), F.col("pos") + 1 == F.col("k"), "left").groupBy("i").agg(
        *(F.sum(F.col("l") * F.coalesce(F.get("r", F.lit(j)), F.lit(0))).alias(f"c{j}") for j in range(width)))
    cells = sums.select("i", F.posexplode(F.array(*(f"c{j}" for j in range(width)))).alias("pos", "v"))
    return cells.select("i", (F.col("pos") + 1).cast("bigint").alias("j"), "v")
