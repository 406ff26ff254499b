"""Writers for job outputs: sorted key/value text, tuple text and Parquet tables.

Text exports are globally sorted: Spark range-partitions the rows on the sort key, so each part file
holds one key range and the part files read in name order give the whole sorted output.  Jobs either
refuse to write into an existing folder (``mode='errorifexists'``) or replace it (``'overwrite'``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REFUSE = "errorifexists"
REPLACE = "overwrite"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise before any work when one of the output folders already exists."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")


def write_sorted_text(df: DataFrame, line: Column, order: Sequence[str | Column], path: str,
                      mode: str = REFUSE) -> None:
    """Write one text line per row, globally sorted by ``order``."""
    df.orderBy(*order).select(line.alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = REFUSE,
                partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, optionally in one folder per value of ``partition_by``.

    Rows of a folder are brought together first, so the number of files follows the folders and not the tasks;
    Spark splits folders that are very large.
    """
    if partition_by:
        df.hint("rebalance", *map(F.col, partition_by)).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
