"""Line-level operators for text held as one row per line: byte offsets and file selection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines per block of the two-level prefix sum in ``line_offsets``.
DEFAULT_BLOCK_LINES = 1 << 16


def line_offsets(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Byte offset of every line within its file, as the key a line-oriented text reader assigns.

    ``offset`` is the sum, over lines of the same file with a smaller ``line_no``, of the UTF-8 length
    of the line plus one for its LF terminator; a NULL line counts as empty.

    A running sum over a whole file would put the file in one task, so the sum is taken in two levels:
    lines are grouped into blocks of ``block_lines`` consecutive line numbers, each block computes its
    own running sum, and a running sum over the (much smaller) table of block totals gives each block's
    starting offset.  No task holds more than one block of lines.
    """
    sized = lines.select(
        "line_id", "file", "line_no",
        (F.octet_length(F.coalesce(F.col("line"), F.lit(""))) + 1).cast("bigint").alias("size"),
        F.expr(f"(line_no - 1) div {int(block_lines)}").alias("block"))
    earlier = (Window.partitionBy("file", "block").orderBy("line_no")
               .rangeBetween(Window.unboundedPreceding, -1))
    within = sized.withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    block_totals = sized.groupBy("file", "block").agg(F.sum("size").alias("block_size"))
    earlier_blocks = (Window.partitionBy("file").orderBy("block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    starts = block_totals.select(
        "file", "block", F.coalesce(F.sum("block_size").over(earlier_blocks), F.lit(0)).alias("start"))
    joined = within.join(starts, ["file", "block"])
    return joined.select("line_id", "file", "line_no",
                         (F.col("start") + F.col("within")).cast("bigint").alias("offset"))


def lines_of_files(lines: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rows whose ``file`` equals one of ``names`` exactly; the filter reaches the Parquet scan."""
    wanted = sorted(set(names))
    return lines.where(F.col("file").isin(wanted))
