"""Statistics, sampling and bootstrap queries over the ``faculty`` and ``quakes`` tables.

Salary statistics use the population variance per academic rank; magnitude statistics use the sample
standard deviation per number of reporting stations (0 for a one-row group).  Samples and resamples
are drawn by hashing the member or quake id with the seed, so every query here is reproducible and
does not depend on partitioning.  The reports reuse one base sample for the sample and bootstrap
stages: the base sample is a deterministic function of the seed and the data, so both stages see
exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regression
from tessera.operators import sampling as sm
from tessera.operators import stats as st
from tessera.sources.blocks import salary_records
from tessera.sources.tables import read_table

DEFAULT_SEED = 42
SAMPLE_FRACTION = 0.25
SALARY_REPLICATES = 100
QUAKE_REPLICATES = 10
# Stream labels keep the base-sample draw independent of the resample draws.
BASE_STREAM = "base-sample"
RESAMPLE_STREAM = "resample"

FACULTY_COLUMNS = ("faculty_id", "rank", "discipline", "yrs_since_phd", "yrs_service", "sex", "salary")


def clean_faculty(faculty: DataFrame) -> DataFrame:
    """One row per faculty_id, with rank, discipline and sex trimmed of surrounding spaces.

    Rows sharing a faculty_id are exact copies, so a ``distinct`` (a hash aggregation combined
    map-side) leaves one row per member."""
    trimmed = faculty.select(
        "faculty_id", F.trim("rank").alias("rank"), F.trim("discipline").alias("discipline"),
        "yrs_since_phd", "yrs_service", F.trim("sex").alias("sex"), "salary")
    return trimmed.distinct()


def _salaries(faculty: DataFrame) -> DataFrame:
    """Members with a known salary: ``faculty_id, rank, salary`` (rank trimmed, copies once)."""
    known = faculty.where(F.col("salary").isNotNull())
    return known.select("faculty_id", F.trim("rank").alias("rank"), "salary").distinct()


def _salary_base_sample(faculty: DataFrame, seed: int) -> DataFrame:
    """The 25% base sample of members with a salary.  Sampling by id before removing copies keeps
    the copies' shuffle four times smaller and gives the same rows."""
    known = faculty.where(F.col("salary").isNotNull())
    sampled = sm.bernoulli_sample(known, "faculty_id", SAMPLE_FRACTION, seed, BASE_STREAM)
    return _salaries(sampled)


def _magnitudes(quakes: DataFrame) -> DataFrame:
    """Quakes with magnitude and station count: ``quake_id, station, mag`` (station as text)."""
    known = quakes.where(F.col("mag").isNotNull() & F.col("stations").isNotNull())
    return known.select("quake_id", F.col("stations").cast("string").alias("station"), "mag")


def _quake_base_sample(quakes: DataFrame, seed: int) -> DataFrame:
    """The 25% base sample of quakes."""
    return sm.bernoulli_sample(_magnitudes(quakes), "quake_id", SAMPLE_FRACTION, seed,
                                           BASE_STREAM)


def faculty_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The faculty table with typed columns, trimmed text and one row per member."""
    return clean_faculty(read_table(spark, folder, "faculty"))


def faculty_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed salary records from the CSV exports; records exported twice appear once."""
    records = salary_records(read_table(spark, folder, "faculty_csv"))
    return records.where("readable").select(*FACULTY_COLUMNS).distinct()


def faculty_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the CSV exports that cannot be read, as delivered: ``file, line_no, line``."""
    records = salary_records(read_table(spark, folder, "faculty_csv"))
    return records.where("not readable").select("file", "line_no", "line")


def faculty_sample(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible 25% sample of faculty members without replacement, rows as stored."""
    faculty = read_table(spark, folder, "faculty")
    sampled = sm.bernoulli_sample(faculty, "faculty_id", SAMPLE_FRACTION, seed, BASE_STREAM)
    return sampled.select(*FACULTY_COLUMNS).distinct()


def faculty_resample(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A full-size resample with replacement: each member repeated a Poisson(1) number of times."""
    members = read_table(spark, folder, "faculty").distinct()
    return sm.poisson_resample(members, "faculty_id", seed, RESAMPLE_STREAM).select(*FACULTY_COLUMNS)


def salary_by_rank_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population variance of salary per rank."""
    return st.mean_and_pop_variance(_salaries(read_table(spark, folder, "faculty")), ["rank"], "salary")


def salary_sample_stats(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Salary count, mean and population variance per rank on the 25% base sample."""
    base = _salary_base_sample(read_table(spark, folder, "faculty"), seed)
    return base.groupBy("rank").agg(F.count(F.lit(1)).alias("n"), F.avg("salary").alias("mean"),
                                    F.var_pop("salary").alias("variance"))


def salary_bootstrap(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                     replicates: int = SALARY_REPLICATES) -> DataFrame:
    """Bootstrap mean and population variance of salary per rank over resamples of one base sample."""
    base = _salary_base_sample(read_table(spark, folder, "faculty"), seed)
    return sm.bootstrap(base, "faculty_id", "rank", "salary", replicates, seed,
                        sm.population_variance, "variance")


def salary_bootstrap_report(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                            replicates: int = SALARY_REPLICATES) -> DataFrame:
    """Population, 25% sample and bootstrap estimates of salary mean and variance per rank."""
    faculty = read_table(spark, folder, "faculty")
    base = _salary_base_sample(faculty, seed)
    population = st.mean_and_pop_variance(_salaries(faculty), ["rank"], "salary")
    sample = st.mean_and_pop_variance(base, ["rank"], "salary")
    boot = sm.bootstrap(base, "faculty_id", "rank", "salary", replicates, seed,
                        sm.population_variance, "variance")
    report = sm.stage_report([("population", population), ("sample", sample), ("bootstrap", boot)],
                             ["rank", "mean", "variance"])
    return report.orderBy("stage", "rank")


def quake_mag_by_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Mean magnitude and sample standard deviation per station, ordered by station as text."""
    grouped = st.mean_and_sample_stddev(_magnitudes(read_table(spark, folder, "quakes")),
                                        ["station"], "mag")
    return grouped.orderBy("station")


def quake_sample_stats(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Count, mean magnitude and sample deviation per station on the 25% base sample."""
    base = _quake_base_sample(read_table(spark, folder, "quakes"), seed)
    grouped = base.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mag").alias("mean"),
        sm.sample_stddev_or_zero("mag").alias("stddev"))
    return grouped.orderBy("station")


def quake_bootstrap(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                    replicates: int = QUAKE_REPLICATES) -> DataFrame:
    """Bootstrap mean magnitude and sample deviation per station over resamples of one base sample."""
    base = _quake_base_sample(read_table(spark, folder, "quakes"), seed)
    boot = sm.bootstrap(base, "quake_id", "station", "mag", replicates, seed,
                        sm.sample_deviation, "stddev")
    return boot.orderBy("station")


def quake_bootstrap_report(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                           replicates: int = QUAKE_REPLICATES) -> DataFrame:
    """Population, 25% sample and bootstrap estimates of magnitude mean and deviation per station."""
    quakes = read_table(spark, folder, "quakes")
    base = _quake_base_sample(quakes, seed)
    population = st.mean_and_sample_stddev(_magnitudes(quakes), ["station"], "mag")
    sample = st.mean_and_sample_stddev(base, ["station"], "mag")
    boot = sm.bootstrap(base, "quake_id", "station", "mag", replicates, seed,
                        sm.sample_deviation, "stddev")
    report = sm.stage_report([("population", population), ("sample", sample), ("bootstrap", boot)],
                             ["station", "mean", "stddev"])
    return report.orderBy("stage", "station")


def salary_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's salary beside what rank, discipline, sex and years lead one to expect: ``faculty_id, salary, expected``.

    Members with an unknown value are left out.
    """
    members = clean_faculty(read_table(spark, folder, "faculty")).dropna()
    finite = members.where(~F.isnan("salary") & (F.abs("salary") < float("inf")))
    return regression.with_expected(finite, ["rank", "discipline", "sex"], ["yrs_since_phd", "yrs_service"], "salary").select(
        "faculty_id", "salary", "expected")


def salary_max(spark: SparkSession, folder: str) -> DataFrame:
    """The largest salary."""
    return st.max_value(read_table(spark, folder, "faculty"), "salary", "max_salary")


def salary_second_largest(spark: SparkSession, folder: str) -> DataFrame:
    """The largest salary strictly below the maximum."""
    return st.second_largest(read_table(spark, folder, "faculty"), "salary", "value")


FACULTY_CLEAN_SQL = """
SELECT DISTINCT faculty_id, trim(rank) AS rank, trim(discipline) AS discipline, yrs_since_phd,
       yrs_service, trim(sex) AS sex, salary
FROM faculty"""

SALARY_MEAN_VARIANCE_BY_RANK_SQL = """
WITH members AS (SELECT DISTINCT faculty_id, trim(rank) AS rank, salary FROM faculty
                 WHERE salary IS NOT NULL)
SELECT rank, avg(salary) AS mean, var_pop(salary) AS variance FROM members GROUP BY rank"""

MAGNITUDE_MEAN_STDDEV_BY_STATION_SQL = """
SELECT stations::VARCHAR AS station, avg(mag) AS mean, coalesce(stddev_samp(mag), 0) AS stddev
FROM quakes WHERE mag IS NOT NULL AND stations IS NOT NULL
GROUP BY stations::VARCHAR"""

MAX_SALARY_SQL = "SELECT max(salary) AS max_salary FROM faculty"

SECOND_LARGEST_SALARY_SQL = """
SELECT max(salary) AS value FROM faculty WHERE salary < (SELECT max(salary) FROM faculty)"""
