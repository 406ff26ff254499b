"""Result tables that a stream keeps current by writing only what changed.

Each micro-batch adds a folder with the keys whose values changed, and then a version that names it.  Readers take the
newest values up to the newest version, so they see whole batches only, however long one takes to write.  Now and then
a batch writes the complete result, and readers start from there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.keyed import read_keyed_table

FULL_EVERY = 50


def read_result(spark: SparkSession, output: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The result at ``output`` as of its newest version, one row for each key; empty before the first."""
    versions = read_keyed_table(spark, f"{output}/versions", "is_full boolean, batch bigint")
    newest = versions.agg(F.max("batch"), F.max(F.when(F.col("is_full"), F.col("batch"))), F.count("batch")).first() \
        if versions else None
    if newest is None or newest[0] is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(f"{output}/changes").where(
        F.col("batch").between(newest[1] or 0, newest[0]))
    if newest[2] == 1:  # the only batch so far has one row for each key
        return rows.drop("batch")
    values = [name for name in rows.columns if name not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*keys, "latest.*")


def write_changes(output: str, schema: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A writer for ``foreachBatch``.  A batch that is delivered again after a failure changes nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = read_keyed_table(spark, f"{output}/versions", "is_full boolean, batch bigint")
        if versions is not None and not versions.where(F.col("batch") == batch_id).isEmpty():
            return
        is_full = batch_id % FULL_EVERY == FULL_EVERY - 1
        changed = batch.persist()
        if is_full:
            batch = changed.unionByName(read_result(spark, output, schema, keys).join(changed, list(keys), "left_anti"))
        batch.write.mode("overwrite").parquet(f"{output}/changes/batch={batch_id}")
        changed.unpersist()
        spark.range(1).select(F.lit(is_full).alias("is_full")).write.mode("overwrite").parquet(f"{output}/versions/batch={batch_id}")
    return write
