"""Frequent item sets, suggestions, visits and expected salaries against plain versions over small rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tessera.operators import cooccurrence as co
from tessera.operators import itemsets, regression, suggestions, visits
from tessera.plans import cooccurrence, logs, stats
from tessera.session import fresh_work_dir

from .conftest import assert_same_rows


def sequences(spark, lines):
    return co.parse_sequences(spark.createDataFrame([(i, i % 7, line) for i, line in enumerate(lines)],
                                                    "history_id bigint, customer_id bigint, line string"))


def test_itemsets_equal_brute_force(spark):
    rng = random.Random(3)
    lines = ["", "  ", "a a a", *[" ".join(rng.choices("abcdefgh*", [9, 8, 7, 5, 4, 3, 2, 1, 1], k=rng.randrange(1, 12)))
                                  for _ in range(150)], *["a b c d e f g h"] * 20]
    baskets = [set(line.split(" ")) - {""} for line in lines]
    baskets = [basket for basket in baskets if basket]
    counts = Counter(found for basket in baskets for size in range(1, 9) for found in itertools.combinations(sorted(basket), size))
    want = {found: n for found, n in counts.items() if 100 * n >= 8 * len(baskets)}
    rows = itemsets.frequent_itemsets(itemsets.baskets_of(sequences(spark, lines)), 8, fresh_work_dir(spark, "sets")).collect()
    assert {tuple(r["items"]): r.n for r in rows} == want and len(rows) == len(want) and max(map(len, want)) == 8
    assert all(r.support == r.n / len(baskets) for r in rows)


def test_itemsets_of_nothing(spark):
    assert itemsets.frequent_itemsets(itemsets.baskets_of(sequences(spark, [" "])), 2, fresh_work_dir(spark, "sets")).count() == 0


def test_itemsets_write_no_rows_for_sets_of_each_basket(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "BLOCK_BITS", 7 * 500)
    monkeypatch.setattr(itemsets, "CANDIDATES", 10)
    folder = fresh_work_dir(spark, "sets")
    rows = itemsets.frequent_itemsets(itemsets.baskets_of(sequences(spark, ["a b c d e f g"] * 3001)), 50, folder).collect()
    assert len(rows) == 127 and {r.n for r in rows} == {3001}
    assert sum(spark.read.parquet(str(table)).count() for table in Path(folder.removeprefix("file:")).iterdir()) < 1000


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_suggestions_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same_rows(cooccurrence.customer_next_items(spark, folder), folder, cooccurrence.CUSTOMER_NEXT_ITEMS_SQL)


def test_suggestions_in_blocks_are_the_same(spark, data_root, monkeypatch):
    seqs = cooccurrence._sequences(spark, f"{data_root}/sf0.001")
    owned, shares = suggestions.owned_items(seqs), co.relative_freq_pairs(seqs).cache()
    whole = suggestions.suggest_items(owned, shares).collect()
    monkeypatch.setattr(suggestions, "BLOCK_SHARES", shares.count() // 3)
    assert sorted(suggestions.suggest_items(owned, shares).collect()) == sorted(whole) and whole


def test_suggestions_are_the_same_with_shares_listed_or_in_full(spark, data_root, monkeypatch):
    seqs = cooccurrence._sequences(spark, f"{data_root}/sf0.001")
    owned, shares = suggestions.owned_items(seqs), co.relative_freq_pairs(seqs).cache()
    found = []
    for size in (0, 12, 10**9):  # no item, some items and all items in full
        monkeypatch.setattr(suggestions, "SHARE_BYTES", size)
        found.append(sorted(suggestions.suggest_items(owned, shares).collect()))
    assert found[0] == found[1] == found[2] != []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_visits_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same_rows(logs.host_visits(spark, folder), folder, logs.HOST_VISITS_SQL)


def test_visits_across_stretches_offsets_and_bad_times(spark):
    def line(host, clock, zone="+0000]"):
        return f'{host} - - [{clock} {zone} "GET / HTTP/1.1" 200 5'

    rows = [line("a", "01/Mar/2026:05:45:00"), line("a", "01/Mar/2026:07:15:00", "+0100]"), line("a", "01/Mar/2026:06:45:00"),
            line("a", "01/Mar/2026:07:15:01"), line("A", "01/Mar/2026:06:00:00"), line("b", "31/Feb/2026:06:00:00"),
            line("b", "01/Mar/2026:06:00:00", "0100]"), "", line("b", "1/Mar/2026:06:00:00")]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(rows)] + [(0, rows[0])], "log_id bigint, line string")
    found = visits.host_visits(visits.timed_requests(table)).collect()
    assert sorted((r.host, r.started_at.minute, r.ended_at.minute, r.requests) for r in found) == [
        ("A", 0, 0, 1), ("a", 15, 15, 1), ("a", 45, 45, 3)]
    assert sorted(r.log_id for r in visits.reject_untimed(table).collect()) == [5, 6, 7, 8]


def test_expected_values_with_dependent_columns(spark):
    rng = np.random.default_rng(5)
    rows = [("x" if i % 3 else "y", "p" if i % 3 else "q", int(i % 11), 7, float(rng.normal(1e5, 1e4))) for i in range(90)]
    table = spark.createDataFrame(rows, "one string, two string, years int, same int, pay double").coalesce(1)
    design = np.array([[1, r[0] == "x", r[0] == "y", r[2], 7] for r in rows], float)
    pay = np.array([r[-1] for r in rows])
    want = design @ np.linalg.lstsq(design, pay, rcond=None)[0]
    got = regression.with_expected(table, ["one", "two"], ["years", "same"], "pay").collect()
    assert np.allclose(sorted(r.expected for r in got), sorted(want), rtol=1e-10)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_expected_salaries_add_up(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = stats.salary_expected(spark, folder).join(stats.faculty_clean(spark, folder).drop("salary"), "faculty_id").collect()
    assert len(rows) > 10 and len({r.faculty_id for r in rows}) == len(rows)
    for key in ("rank", "discipline", "sex"):
        for value in {r[key] for r in rows}:
            own = [r for r in rows if r[key] == value]
            assert sum(r.salary for r in own) == pytest.approx(sum(r.expected for r in own), rel=1e-10)
