"""A Parquet table kept unique on a key, into which arriving rows are merged.

New keys are appended; known keys leave the table unchanged, so re-delivered rows and reruns of the
same merge add nothing.  Only new rows are written: the existing table is never rewritten.  The key
range of the arriving rows is pushed down to the scan of the existing keys, so when keys increase with
arrival (as log ids do) the anti-join reads only the recent part of the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_keyed_table(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def merge_new_keys(spark: SparkSession, arriving: DataFrame, path: str, key: str) -> None:
    """Append the rows of ``arriving`` whose ``key`` is not yet in the table at ``path``.

    Copies within ``arriving`` are reduced to one row per key first.  A failed write leaves no
    partial files behind (Spark commits the job's files only when every task has succeeded), so the
    merge can simply be run again.
    """
    batch = arriving.dropDuplicates([key])
    existing = read_keyed_table(spark, path, arriving.schema)
    if existing is not None:
        bounds = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return
        known = existing.select(key).where(F.col(key).between(bounds["lo"], bounds["hi"]))
        batch = batch.join(known, key, "left_anti")
    batch.sortWithinPartitions(key).write.mode("append").parquet(path)
