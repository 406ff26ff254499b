"""Co-occurrence operators against a plain-Python count over small histories built here."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import cooccurrence as co

# Made-up purchase histories with the awkward cases: empty and all-space lines, double, leading and
# trailing spaces, a tab inside an item, '*' as an item, repeated items and a repeated line.
LINES = [
    (1, 10, "A10 B20 C30"),
    (2, 10, "A10 B20 A10 C30 B20"),
    (3, 11, ""),
    (4, 11, "   "),
    (5, 12, "  D40  E50 D40 "),
    (6, 12, "x\ty * x\ty *"),
    (7, 13, "A10 B20 C30"),
    (8, 13, "Z99"),
    (9, 14, "A10 A10 A10"),
    (10, 14, None),
]


def brute_pairs(line):
    items = [p for p in (line or "").split(" ") if p != ""]
    counts = Counter()
    for u in set(items):
        first = items.index(u)
        for v in items[first + 1:]:
            if v != u:
                counts[(u, v)] += 1
    return counts


@pytest.fixture()
def seqs(spark):
    df = spark.createDataFrame(LINES, "history_id bigint, customer_id bigint, line string")
    return co.parse_sequences(df)


def test_pairs_per_history(seqs):
    got = {(r.history_id, r.item, r.neighbor): r.n for r in co.pair_counts_by_sequence(seqs).collect()}
    want = {(h, u, v): n for h, _, line in LINES for (u, v), n in brute_pairs(line).items()}
    assert got == want


def test_window_definition_matches_first_occurrence(seqs):
    # Each occurrence of u looks forward until u recurs: the same counts as "after the first u".
    def window_pairs(line):
        items = [p for p in (line or "").split(" ") if p != ""]
        counts = Counter()
        for i, u in enumerate(items):
            for v in items[i + 1:]:
                if v == u:
                    break
                counts[(u, v)] += 1
        return counts
    for _, _, line in LINES:
        assert window_pairs(line) == brute_pairs(line)


def test_totals_marginals_and_frequencies(seqs):
    total = Counter()
    for _, _, line in LINES:
        total.update(brute_pairs(line))
    got = {(r.item, r.neighbor): r.n for r in co.pair_counts(seqs).collect()}
    assert got == dict(total)

    marg = defaultdict(int)
    for (u, _), n in total.items():
        marg[u] += n
    assert {r.item: r.total for r in co.item_marginals(seqs).collect()} == dict(marg)

    freqs = {(r.item, r.neighbor): r.freq for r in co.relative_freq_pairs(seqs).collect()}
    assert set(freqs) == set(total)
    for (u, v), f in freqs.items():
        assert f == pytest.approx(total[(u, v)] / marg[u])
        assert 0 < f <= 1
    sums = defaultdict(float)
    for (u, _), f in freqs.items():
        sums[u] += f
    assert all(s == pytest.approx(1.0) for s in sums.values())


def test_stripes_and_hybrid_agree_with_pairs(seqs):
    pairs = {(r.item, r.neighbor): r.n for r in co.pair_counts(seqs).collect()}
    stripes = co.neighbor_stripes(seqs)
    exploded = {(r.item, r.neighbor): r.n
                for r in stripes.select("item", F.explode("stripe").alias("neighbor", "n")).collect()}
    assert exploded == pairs
    def as_dict(df):
        return {(r.item, r.neighbor): r.freq for r in df.collect()}
    by_pairs = as_dict(co.relative_freq_pairs(seqs))
    assert as_dict(co.relative_freq_stripes(seqs)) == pytest.approx(by_pairs)
    assert as_dict(co.relative_freq_hybrid(seqs)) == pytest.approx(by_pairs)


def test_merging_split_stripes_equals_whole(spark, seqs):
    first = co.neighbor_stripes(seqs.where(F.col("history_id") <= 5))
    second = co.neighbor_stripes(seqs.where(F.col("history_id") > 5))
    merged = co.merge_stripes(first.unionByName(second))
    whole = co.neighbor_stripes(seqs)
    assert sorted(merged.collect()) == sorted(whole.collect())


def test_customer_counts_add_histories(seqs):
    want = defaultdict(int)
    for _, c, line in LINES:
        for (u, v), n in brute_pairs(line).items():
            want[(c, u, v)] += n
    got = {(r.customer_id, r.item, r.neighbor): r.n
           for r in co.grouped_pair_counts(seqs, "customer_id").collect()}
    assert got == dict(want)


def test_pairs_and_totals_are_formed_in_compiled_code(spark, capsys):
    items = [["a", "b", None, "a", "c", "b"], ["b", None], [None], [], None]
    seqs = spark.createDataFrame(list(enumerate(items)), "history_id bigint, items array<string>")
    pairs, totals = co.neighbor_pairs(seqs), co.item_marginals(seqs)
    pairs.explain()
    totals.explain()
    assert "lambda" not in capsys.readouterr().out
    assert Counter((r.item, r.neighbor) for r in pairs.collect()) == {
        ("a", "b"): 2, ("a", "c"): 1, ("b", "a"): 1, ("b", "c"): 1, ("c", "b"): 1}
    assert {r.item: r.total for r in totals.collect()} == {"a": 4, "b": 4, "c": 1}


def test_customer_counts_form_pairs_after_their_shuffle(seqs, capsys):
    co.grouped_pair_counts(seqs, "customer_id").explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_customers_divided_by_item_keep_their_counts(spark, monkeypatch):
    # Made-up histories: one customer and the rows without a customer hold most of them, and one row comes twice.
    rows = [(i, (7, None, i)[i % 3], " ".join(f"P{(i * k) % 11}" for k in range(1, 9))) for i in range(60)]
    rows += [rows[0], (60, 7, None), (61, None, ""), (None, 7, "P1 P2")]
    want = Counter()
    for _, customer, line in rows:
        for (item, neighbor), n in brute_pairs(line).items():
            want[customer, item, neighbor] += n
    monkeypatch.setattr(co, "TASK_PAIRS", 100)
    seqs = co.parse_sequences(spark.createDataFrame(rows, "history_id bigint, customer_id bigint, line string"))
    counts = co.grouped_pair_counts(seqs, "customer_id")
    assert Counter(map(tuple, counts.collect())) == Counter((*key, n) for key, n in want.items())
    assert co.grouped_pair_counts(seqs.limit(0), "customer_id").isEmpty()


def test_item_counts_and_top_neighbors(seqs):
    occ = Counter(p for _, _, line in LINES for p in (line or "").split(" ") if p)
    got = {r.item: r.n for r in co.item_counts(seqs).collect()}
    assert got == dict(occ)
    top = co.top_neighbors(co.relative_freq_pairs(seqs), 1).collect()
    by_item = {r.item: r.neighbor for r in top}
    # A10 is followed by B20 (3), C30 (3): the tie is broken by neighbour name.
    assert by_item["A10"] == "B20"
    assert all(r.rank == 1 for r in top)


def test_repartitioning_does_not_change_counts(seqs):
    once = sorted(co.pair_counts(seqs).collect())
    assert sorted(co.pair_counts(seqs.repartition(5)).collect()) == once


def test_random_histories_match_brute_force(spark):
    import random

    rng = random.Random(17)
    alphabet = ["A01", "B02", "C03", "*", "x\ty", "D04"]
    rows = []
    for h in range(300):
        items = [rng.choice(alphabet) for _ in range(rng.randint(0, 25))]
        spaces = [" " * rng.choice([1, 1, 1, 2]) for _ in items]
        line = "".join(s + it for s, it in zip(spaces, items)) + " " * rng.randint(0, 2)
        rows.append((h, h % 7, line))
    df = co.parse_sequences(spark.createDataFrame(rows, "history_id bigint, customer_id bigint, line string"))
    got = {(r.history_id, r.item, r.neighbor): r.n for r in co.pair_counts_by_sequence(df).collect()}
    want = {(h, u, v): n for h, _, line in rows for (u, v), n in brute_pairs(line).items()}
    assert got == want
    marg = {}
    for (_, u, _), n in want.items():
        marg[u] = marg.get(u, 0) + n
    assert {r.item: r.total for r in co.item_marginals(df).collect()} == marg
