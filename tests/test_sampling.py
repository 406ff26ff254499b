"""Sampling, resampling and bootstrap: reproducibility, statistical bounds and exact aggregation."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import sampling as sm
from tessera.plans import stats
from tessera.sources.tables import read_table


def _ids(df):
    return sorted(r[0] for r in df.select("faculty_id").collect())


def test_faculty_sample_is_reproducible_and_within_bounds(spark, sf001):
    members = read_table(spark, sf001, "faculty").select("faculty_id").distinct().count()
    first = stats.faculty_sample(spark, sf001, seed=7)
    ids = _ids(first)
    assert ids == _ids(stats.faculty_sample(spark, sf001, seed=7))
    assert ids != _ids(stats.faculty_sample(spark, sf001, seed=8))
    assert len(ids) == len(set(ids))
    assert abs(len(ids) - 0.25 * members) <= 6 * math.sqrt(0.1875 * members) + 1
    stored = {tuple(r) for r in read_table(spark, sf001, "faculty").collect()}
    assert all(tuple(r) in stored for r in first.collect())


def test_sample_does_not_depend_on_partitioning(spark, sf001):
    faculty = read_table(spark, sf001, "faculty")
    once = sm.bernoulli_sample(faculty, "faculty_id", 0.25, 3)
    again = sm.bernoulli_sample(faculty.repartition(7, "salary"), "faculty_id", 0.25, 3)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_faculty_resample_bounds(spark, sf001):
    members = read_table(spark, sf001, "faculty").select("faculty_id").distinct().count()
    rows = stats.faculty_resample(spark, sf001, seed=11).collect()
    copies = Counter(r.faculty_id for r in rows)
    assert abs(len(rows) - members) <= 6 * math.sqrt(members) + 1
    assert abs(len(copies) - 0.632 * members) <= 6 * math.sqrt(0.233 * members) + 1
    assert max(copies.values()) <= 12
    assert sorted(rows) == sorted(stats.faculty_resample(spark, sf001, seed=11).collect())


def test_poisson_draws_have_mean_one(spark):
    keys = spark.range(200_000).withColumnRenamed("id", "k")
    draws = keys.select(sm.poisson_count(sm.uniform(5, "t", F.col("k"))).alias("c"))
    stats_row = draws.agg(F.avg("c").alias("m"), F.var_samp("c").alias("v"),
                          F.avg((F.col("c") == 0).cast("double")).alias("p0")).first()
    assert stats_row.m == pytest.approx(1.0, abs=0.01)
    assert stats_row.v == pytest.approx(1.0, abs=0.02)
    assert stats_row.p0 == pytest.approx(math.exp(-1), abs=0.01)


def test_bootstrap_aggregates_the_resamples_exactly(spark):
    # Made-up groups and values; the bootstrap must equal a pandas computation over the same draws.
    base = spark.createDataFrame([(i, "g%d" % (i % 3), float(i * 7 % 13)) for i in range(60)],
                                 "id bigint, g string, x double")
    reps = sm.replicate_resamples(base, "id", 20, seed=9).toPandas()
    per_rep = reps.groupby(["g", "rep"])["x"].agg(m="mean", s=lambda x: x.var(ddof=0)).reset_index()
    want = per_rep.groupby("g").agg(mean=("m", "sum"), var=("s", "sum"), n=("m", "size"))
    got = sm.bootstrap(base, "id", "g", "x", 20, 9, sm.population_variance, "variance").toPandas()
    got = got.set_index("g").sort_index()
    assert list(got.index) == list(want.index)
    assert got["mean"].tolist() == pytest.approx((want["mean"] / 20).tolist())
    assert got["variance"].tolist() == pytest.approx((want["var"] / 20).tolist())
    assert got["n_replicates"].tolist() == want["n"].tolist()


def test_salary_bootstrap_bounds(spark, sf001):
    faculty = read_table(spark, sf001, "faculty").toPandas().drop_duplicates("faculty_id")
    faculty = faculty[faculty.salary.notna()]
    faculty["rank"] = faculty["rank"].str.strip()
    boot = stats.salary_bootstrap(spark, sf001, seed=42).toPandas().set_index("rank")
    for rank, group in faculty.groupby("rank"):
        if rank not in boot.index or boot.loc[rank, "n_replicates"] < 100 or len(group) < 40:
            continue
        n, mu, sigma2 = len(group), group.salary.mean(), group.salary.var(ddof=0)
        assert abs(boot.loc[rank, "mean"] - mu) <= 16 * math.sqrt(sigma2) / math.sqrt(n)
        assert abs(boot.loc[rank, "variance"] / sigma2 - 1) <= 24 / math.sqrt(n)


def test_salary_report_reuses_one_base_sample(spark, sf001):
    report = stats.salary_bootstrap_report(spark, sf001, seed=5).toPandas()
    pop = stats.salary_by_rank_stats(spark, sf001).toPandas().set_index("rank")
    sample = stats.salary_sample_stats(spark, sf001, seed=5).toPandas().set_index("rank")
    boot = stats.salary_bootstrap(spark, sf001, seed=5).toPandas().set_index("rank")
    for stage, expected in [("population", pop), ("sample", sample), ("bootstrap", boot)]:
        part = report[report.stage == stage].set_index("rank").sort_index()
        exp = expected.sort_index()
        assert list(part.index) == list(exp.index)
        assert part["mean"].tolist() == pytest.approx(exp["mean"].tolist())
        assert part["variance"].tolist() == pytest.approx(exp["variance"].tolist())


def test_quake_report_stages(spark, sf001):
    report = stats.quake_bootstrap_report(spark, sf001, seed=5).toPandas()
    pop = stats.quake_mag_by_stations(spark, sf001).toPandas().set_index("station")
    boot = stats.quake_bootstrap(spark, sf001, seed=5).toPandas().set_index("station")
    part = report[report.stage == "population"].set_index("station").sort_index()
    assert part["mean"].tolist() == pytest.approx(pop.sort_index()["mean"].tolist())
    part = report[report.stage == "bootstrap"].set_index("station").sort_index()
    assert part["stddev"].tolist() == pytest.approx(boot.sort_index()["stddev"].tolist())
    assert set(report.stage) == {"population", "sample", "bootstrap"}


def test_quake_sample_stats_match_pandas_on_the_sample(spark, sf001):
    quakes = read_table(spark, sf001, "quakes")
    known = quakes.where(F.col("mag").isNotNull() & F.col("stations").isNotNull())
    base = sm.bernoulli_sample(known, "quake_id", 0.25, 42, stats.BASE_STREAM).toPandas()
    base["station"] = base["stations"].astype(str)
    want = base.groupby("station")["mag"].agg(["size", "mean", "std"]).fillna(0.0).sort_index()
    got = stats.quake_sample_stats(spark, sf001, seed=42).toPandas().set_index("station").sort_index()
    assert list(got.index) == list(want.index)
    assert got["n"].tolist() == want["size"].tolist()
    assert got["mean"].tolist() == pytest.approx(want["mean"].tolist())
    assert got["stddev"].tolist() == pytest.approx(want["std"].tolist())
