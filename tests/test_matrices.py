"""Matrix parsing and products against numpy over small matrices built here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tessera.operators import matrix as mx

# Made-up coordinate lines: repeated coordinates to add, an explicit zero, negatives, spaces around
# fields and malformed lines.
ENTRIES = [
    (1, "A", "1,1,2"), (2, "A", " 1 , 2 , 3 "), (3, "A", "1,2,4"), (4, "A", "3,1,-1"),
    (5, "A", "2,3,0"), (6, "A", "1,2"), (7, "A", "1;2;3"), (8, "A", "1,2,n/a"), (9, "A", ""),
    (10, "B", "1,1,5"), (11, "B", "2,2,-2"), (12, "B", "2,4,1"), (13, "B", "3,3,9"),
    (14, "B", "+1,1,1"), (15, "B", "99999999999999999999,1,1"),
]


@pytest.fixture()
def entries(spark):
    return spark.createDataFrame(ENTRIES, "entry_id bigint, matrix string, line string")


def dense_of(rows, shape):
    out = np.zeros(shape, dtype=np.int64)
    for i, j, v in rows:
        out[i - 1, j - 1] += v
    return out


def test_parse_and_reject(entries):
    valid = {r.entry_id for r in mx.parse_coordinates(entries).collect()}
    rejected = {r.entry_id for r in mx.reject_coordinates(entries).collect()}
    assert rejected == {6, 7, 8, 9, 14, 15}
    assert valid == {r[0] for r in ENTRIES} - rejected


def test_products_match_numpy(entries):
    parsed = mx.parse_coordinates(entries)
    a_rows = [(r.i, r.j, r.v) for r in parsed.where("matrix = 'A'").collect()]
    b_rows = [(r.i, r.j, r.v) for r in parsed.where("matrix = 'B'").collect()]
    inner = max(max(j for _, j, _ in a_rows), max(i for i, _, _ in b_rows))
    m, p = max(i for i, _, _ in a_rows), max(j for _, j, _ in b_rows)
    c = dense_of(a_rows, (m, inner)) @ dense_of(b_rows, (inner, p))
    a = parsed.where("matrix = 'A'").select("i", "j", "v")
    b = parsed.where("matrix = 'B'").select("i", "j", "v")

    rows_a = {i for i, _, _ in a_rows}
    cols_b = {j for _, j, _ in b_rows}
    want = {(i, j): int(c[i - 1, j - 1]) for i in range(1, m + 1) for j in range(1, p + 1)
            if i in rows_a or j in cols_b}
    got = {(r.i, r.j): r.v for r in mx.touched_product(a, b).collect()}
    assert got == want

    reached = {(i, j2) for i, k, _ in a_rows for k2, j2, _ in b_rows if k == k2}
    matched = {(r.i, r.j): r.v for r in mx.matched_product(a, b).collect()}
    assert matched == {cell: int(c[cell[0] - 1, cell[1] - 1]) for cell in reached}


def test_dense_product_matches_numpy(spark):
    rng = np.random.default_rng(3)
    left = rng.integers(-5, 6, size=(12, 40)) * (rng.random((12, 40)) < 0.4)
    right = rng.integers(-3, 4, size=(40, 16))
    right[7, :] = 0
    right[:, 2] = 0
    left_rows = [(i + 1, ", ".join(str(x) for x in row) + " ") for i, row in enumerate(left)]
    # Made-up bad rows: 39 values, an empty field.
    left_rows += [(13, ",".join(["1"] * 39)), (14, ",".join(["1"] * 20 + [""] + ["1"] * 19))]
    left_df = spark.createDataFrame(left_rows, "row_no bigint, line string")
    right_df = spark.createDataFrame([(k + 1, ",".join(str(x) for x in row))
                                      for k, row in enumerate(right)], "row_no bigint, line string")
    got = {(r.i, r.j): r.v for r in mx.dense_product(left_df, right_df, 40, 16).collect()}
    want = left @ right
    assert got == {(i + 1, j + 1): int(want[i, j]) for i in range(12) for j in range(16)}
    rejected = {r.row_no for r in mx.reject_dense(left_df, 40, "L").collect()}
    assert rejected == {13, 14}


def test_dense_product_without_right_rows_is_zero(spark):
    left_df = spark.createDataFrame([(1, ",".join(["2"] * 40))], "row_no bigint, line string")
    right_df = spark.createDataFrame([(1, "no matrix row")], "row_no bigint, line string")
    assert [tuple(r) for r in mx.dense_product(left_df, right_df, 40, 16).orderBy("j").collect()] == [
        (1, j, 0) for j in range(1, 17)]


def test_touched_cells_reach_over_several_blocks(spark):
    a = spark.createDataFrame([(2, 1, 3)], "i bigint, j bigint, v bigint")
    b = spark.createDataFrame([(1, mx.RANGE_BLOCK + 2, 5)], "i bigint, j bigint, v bigint")
    got = {(r.i, r.j): r.v for r in mx.touched_product(a, b).collect()}
    last = mx.RANGE_BLOCK + 2
    assert got == {(2, j): 15 if j == last else 0 for j in range(1, last + 1)} | {(1, last): 0}


def test_dense_product_refuses_repeated_right_rows(spark):
    rows = [(k, ",".join(["1"] * 16)) for k in range(1, 41)] + [(3, ",".join(["2"] * 16))]
    right_df = spark.createDataFrame(rows, "row_no bigint, line string")
    left_df = spark.createDataFrame([(1, ",".join(["1"] * 40))], "row_no bigint, line string")
    with pytest.raises(Exception, match="repeats a row number"):
        mx.dense_product(left_df, right_df, 40, 16).collect()


def test_dense_parse_gives_one_based_entries(spark):
    df = spark.createDataFrame([(2, "0, 7,-1")], "row_no bigint, line string")
    got = sorted(tuple(r) for r in mx.parse_dense(df, 3, "R").select("i", "j", "v").collect())
    assert got == [(2, 1, 0), (2, 2, 7), (2, 3, -1)]
    assert mx.parse_dense(df, 4, "R").count() == 0


def test_random_sparse_products_match_numpy(spark):
    rng = np.random.default_rng(21)
    rows, entry_id = [], 0
    for name, (r, c) in (("A", (9, 7)), ("B", (7, 5))):
        for _ in range(40):
            i, j, v = int(rng.integers(1, r + 1)), int(rng.integers(1, c + 1)), int(rng.integers(-4, 5))
            entry_id += 1
            rows.append((entry_id, name, f"{i},{j},{v}"))
    parsed = mx.parse_coordinates(spark.createDataFrame(rows, "entry_id bigint, matrix string, line string"))
    a_rows = [tuple(map(int, line.split(","))) for _, m, line in rows if m == "A"]
    b_rows = [tuple(map(int, line.split(","))) for _, m, line in rows if m == "B"]
    m, p = max(i for i, _, _ in a_rows), max(j for _, j, _ in b_rows)
    inner = max(max(j for _, j, _ in a_rows), max(i for i, _, _ in b_rows))
    c = dense_of(a_rows, (m, inner)) @ dense_of(b_rows, (inner, p))
    rows_a, cols_b = {i for i, _, _ in a_rows}, {j for _, j, _ in b_rows}
    a = parsed.where("matrix = 'A'").select("i", "j", "v")
    b = parsed.where("matrix = 'B'").select("i", "j", "v")
    got = {(r.i, r.j): r.v for r in mx.touched_product(a, b).collect()}
    assert got == {(i, j): int(c[i - 1, j - 1]) for i in range(1, m + 1) for j in range(1, p + 1)
                   if i in rows_a or j in cols_b}


def test_busy_inner_index_is_split(spark):
    rng = random.Random(4)
    a, b = ([(rng.randrange(40), rng.choice([1, 1, 1, 2, 3]), rng.randrange(-5, 6)) for _ in range(300)] for _ in range(2))
    left, right = (spark.createDataFrame(rows, "i bigint, j bigint, v bigint") for rows in (
        a, [(k, j, v) for j, k, v in b]))
    want = Counter((i, j) for i, k, _ in a for j, l, _ in b if k == l)
    terms = mx._terms(left, right, share=20)
    assert Counter((r.i, r.j) for r in terms.collect()) == want
    sums = Counter()
    for i, k, v in a:
        for j, l, w in b:
            if k == l:
                sums[i, j] += v * w
    got = {(r.i, r.j): r.v for r in terms.groupBy("i", "j").sum("v").toDF("i", "j", "v").collect()}
    assert got == {cell: sums[cell] for cell in want}
