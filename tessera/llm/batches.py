"""Helpers shared by the corpus operators: document selection, bounded Arrow slices and work folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 4 << 20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """The table ``table`` below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                   max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` per slice (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def returning_memory(run: BatchFunction) -> BatchFunction:
    """``run`` for ``mapInArrow``, after which Arrow gives the memory it no longer uses back to the system.

    Spark keeps the Python workers of finished tasks for later ones.  Arrow would keep the space of a task's
    batches there, and the idle workers of an executor would hold it beside those at work.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
    return task


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder, for the tables one run writes between steps.

    The location comes from ``spark.checkpoint.dir`` (or the checkpoint folder set on the context), so
    every executor can read what another one wrote and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; this operator writes tables between its steps")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts the lineage at a durable table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
