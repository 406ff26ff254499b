"""Relational queries over the ``car_models`` road-test table.

These are single DataFrame or SQL calls: projections, a numeric filter, a derived column, grouped
counts and means, a repeatable preview and a SQL query over a named view.  Catalyst pushes the
filters and column selections into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import stats as st
from tessera.sources.tables import read_table

# Query constants: tons per weight unit (wt is in 1000 lb), the low-economy bound in miles per gallon,
# the least gear count of the high-gear list, the preview length and the carburettor-count range.
TONS_PER_WEIGHT_UNIT = 0.45
LOW_MPG = 18.0
HIGH_GEAR = 5
PREVIEW_ROWS = 5
CARB_RANGE = (4, 7)


def _cars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_models")


def car_mean_wt_by_cyl(spark: SparkSession, folder: str) -> DataFrame:
    """Average weight per cylinder count (NULL when no weight is known)."""
    return _cars(spark, folder).groupBy("cyl").agg(F.avg("wt").alias("avg_wt"))


def car_count_by_cyl(spark: SparkSession, folder: str) -> DataFrame:
    """Models with a known weight per cylinder count, largest count first."""
    counts = _cars(spark, folder).groupBy("cyl").agg(F.count("wt").alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("cyl"))


def car_low_mpg(spark: SparkSession, folder: str, below: float = LOW_MPG) -> DataFrame:
    """Models whose fuel economy is below ``below`` miles per gallon, all columns."""
    return _cars(spark, folder).where(F.col("mpg") < F.lit(below))


def car_weight_tons(spark: SparkSession, folder: str) -> DataFrame:
    """Model, weight and the weight in tons."""
    cars = _cars(spark, folder)
    return cars.select("model", "wt", (F.col("wt") * F.lit(TONS_PER_WEIGHT_UNIT)).alias("wt_ton"))


def car_high_gear(spark: SparkSession, folder: str, view: str = "car_models") -> DataFrame:
    """SQL over a named view: models with five or more forward gears."""
    _cars(spark, folder).createOrReplaceTempView(view)
    return spark.sql(f"SELECT model, gear FROM {view} WHERE gear >= {HIGH_GEAR}")


def car_mpg_preview(spark: SparkSession, folder: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` models in model order with their mpg; the same rows on every run."""
    return _cars(spark, folder).select("model", "mpg").orderBy("model").limit(rows)


def car_carb_in_range(spark: SparkSession, folder: str, lo: int = CARB_RANGE[0],
                      hi: int = CARB_RANGE[1]) -> DataFrame:
    """Number of models whose carburettor count lies in ``[lo, hi]``."""
    return st.count_in_range(_cars(spark, folder), "carb", lo, hi, "n")


CAR_MEAN_WEIGHT_BY_CYL_SQL = "SELECT cyl, avg(wt) AS avg_wt FROM car_models GROUP BY cyl"

CAR_WEIGHED_COUNT_BY_CYL_SQL = "SELECT cyl, count(wt) AS n FROM car_models GROUP BY cyl"

CAR_LOW_MPG_SQL = "SELECT * FROM car_models WHERE mpg < 18"

CAR_WEIGHT_TONS_SQL = "SELECT model, wt, wt * 0.45 AS wt_ton FROM car_models"

CAR_HIGH_GEAR_SQL = "SELECT model, gear FROM car_models WHERE gear >= 5"

CAR_MPG_PREVIEW_SQL = "SELECT model, mpg FROM car_models ORDER BY model LIMIT 5"

CAR_CARB_IN_RANGE_SQL = "SELECT count(*) FILTER (WHERE carb BETWEEN 4 AND 7) AS n FROM car_models"
