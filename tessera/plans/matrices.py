"""Matrix queries over ``matrix_entries`` (sparse A and B) and ``dense_left`` / ``dense_right``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import matrix as mx
from tessera.sources.tables import read_table


def _sparse(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    entries = mx.parse_coordinates(read_table(spark, folder, "matrix_entries"))
    a = entries.where(F.col("matrix") == "A").select("i", "j", "v")
    b = entries.where(F.col("matrix") == "B").select("i", "j", "v")
    return a, b


def sparse_matrix_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed coordinate entries of every valid line."""
    return mx.parse_coordinates(read_table(spark, folder, "matrix_entries"))


def sparse_matrix_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate lines that are not three integers."""
    return mx.reject_coordinates(read_table(spark, folder, "matrix_entries"))


def sparse_matmul(spark: SparkSession, folder: str) -> DataFrame:
    """A x B on every cell whose row of A or column of B has an entry."""
    return mx.touched_product(*_sparse(spark, folder))


def sparse_matmul_matched(spark: SparkSession, folder: str) -> DataFrame:
    """A x B on the cells reached by at least one matching term."""
    return mx.matched_product(*_sparse(spark, folder))


def dense_matrix_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate entries of the valid rows of both dense matrices."""
    left = mx.parse_dense(read_table(spark, folder, "dense_left"), mx.DENSE_INNER, "L")
    right = mx.parse_dense(read_table(spark, folder, "dense_right"), mx.DENSE_WIDTH, "R")
    return left.unionByName(right)


def dense_matrix_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rows with a wrong value count or a non-integer value."""
    left = mx.reject_dense(read_table(spark, folder, "dense_left"), mx.DENSE_INNER, "L")
    right = mx.reject_dense(read_table(spark, folder, "dense_right"), mx.DENSE_WIDTH, "R")
    return left.unionByName(right)


def dense_matmul(spark: SparkSession, folder: str) -> DataFrame:
    """L x R for every valid row of L and every column of R, zeros included."""
    return mx.dense_product(read_table(spark, folder, "dense_left"), read_table(spark, folder, "dense_right"),
                            mx.DENSE_INNER, mx.DENSE_WIDTH)


# Valid coordinate entries, in DuckDB.
_ENTRIES_CTE = """
fielded AS (
  SELECT entry_id, matrix, list_transform(string_split(line, ','), lambda x: trim(x)) AS f
  FROM matrix_entries),
entries AS (
  SELECT entry_id, matrix, f[1]::BIGINT AS i, f[2]::BIGINT AS j, f[3]::BIGINT AS v
  FROM fielded
  WHERE len(f) = 3
    AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '-?[0-9]+')
                                                  AND try_cast(x AS BIGINT) IS NOT NULL))),
a AS (SELECT i, j, sum(v) AS v FROM entries WHERE matrix = 'A' GROUP BY i, j),
b AS (SELECT i, j, sum(v) AS v FROM entries WHERE matrix = 'B' GROUP BY i, j),
matched AS (
  SELECT a.i, b.j, sum(a.v * b.v)::BIGINT AS v FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j)"""

COORDINATE_ENTRIES_SQL = "WITH " + _ENTRIES_CTE + """
SELECT entry_id, matrix, i, j, v FROM entries"""

REJECTED_COORDINATE_LINES_SQL = "WITH " + _ENTRIES_CTE + """
SELECT entry_id, matrix, line FROM matrix_entries
WHERE entry_id NOT IN (SELECT entry_id FROM entries)"""

MATCHED_PRODUCT_SQL = "WITH " + _ENTRIES_CTE + """
SELECT i, j, v FROM matched"""

TOUCHED_PRODUCT_SQL = "WITH " + _ENTRIES_CTE + """,
shape AS (SELECT (SELECT max(i) FROM a) AS m, (SELECT max(j) FROM b) AS p),
cells AS (
  SELECT r.i, c.j
  FROM range(1, (SELECT m FROM shape) + 1) r(i), range(1, (SELECT p FROM shape) + 1) c(j)
  WHERE r.i IN (SELECT i FROM a) OR c.j IN (SELECT j FROM b))
SELECT cells.i::BIGINT AS i, cells.j::BIGINT AS j, coalesce(matched.v, 0)::BIGINT AS v
FROM cells LEFT JOIN matched ON matched.i = cells.i AND matched.j = cells.j"""

# Valid dense rows as entries, in DuckDB.
_DENSE_CTE = """
lf AS (SELECT row_no, line, list_transform(string_split(line, ','), lambda x: trim(x)) AS f
       FROM dense_left),
rf AS (SELECT row_no, line, list_transform(string_split(line, ','), lambda x: trim(x)) AS f
       FROM dense_right),
lvalid AS (SELECT * FROM lf WHERE len(f) = 40 AND list_bool_and(list_transform(f,
             lambda x: regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL))),
rvalid AS (SELECT * FROM rf WHERE len(f) = 16 AND list_bool_and(list_transform(f,
             lambda x: regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL))),
l AS (SELECT row_no AS i, unnest(f)::BIGINT AS v, generate_subscripts(f, 1) AS k FROM lvalid),
r AS (SELECT row_no AS k, unnest(f)::BIGINT AS v, generate_subscripts(f, 1) AS j FROM rvalid)"""

DENSE_ENTRIES_SQL = "WITH " + _DENSE_CTE + """
SELECT 'L' AS matrix, i, k::BIGINT AS j, v FROM l
UNION ALL
SELECT 'R' AS matrix, k AS i, j::BIGINT AS j, v FROM r"""

REJECTED_DENSE_ROWS_SQL = "WITH " + _DENSE_CTE + """
SELECT 'L' AS matrix, row_no, line FROM dense_left WHERE row_no NOT IN (SELECT row_no FROM lvalid)
UNION ALL
SELECT 'R' AS matrix, row_no, line FROM dense_right WHERE row_no NOT IN (SELECT row_no FROM rvalid)"""

DENSE_PRODUCT_SQL = "WITH " + _DENSE_CTE + """,
prod AS (SELECT l.i, r.j, sum(l.v * r.v) AS v FROM l JOIN r ON l.k = r.k GROUP BY l.i, r.j),
cells AS (SELECT lvalid.row_no AS i, c.j FROM lvalid, range(1, 17) c(j))
SELECT cells.i, cells.j::BIGINT AS j, coalesce(prod.v, 0)::BIGINT AS v
FROM cells LEFT JOIN prod ON prod.i = cells.i AND prod.j = cells.j"""
