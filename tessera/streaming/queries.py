"""Running totals kept current while rows arrive as a stream.

Each job reads a table folder as a file stream, removes re-delivered rows by their id, feeds the rows
through the same operators as the batch queries and keeps the aggregate in Spark's state store.
After every micro-batch the keys whose values changed are added to the output folder, which ``read_result`` reads
as one table; means and shares are taken from the sums when they are read.  The checkpoint folder holds the source offsets, the de-duplication state and
the aggregate state, so stopping and restarting the job neither loses nor double-counts rows.

Re-delivered rows are recognised by their id with exact state, whatever order files arrive in.  That state
grows with the number of ids; on a cluster, use the RocksDB state store provider, which keeps it on local disks.

The ``*_stream`` functions with ``(spark, folder)`` run a stream over the table as it is now
(``availableNow``) and return the final result; ``start_*`` functions start a long-running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import accesslog as al
from tessera.operators import cooccurrence as co
from tessera.operators import wordcount as wc
from tessera.session import fresh_work_dir
from tessera.sources.tables import read_table_stream
from tessera.streaming.results import read_result, write_changes


# Schema and keys of each kept result.
WORD_COUNTS = ("word string, n bigint", ("word",))
PAIR_COUNTS = ("item string, neighbor string, n bigint", ("item", "neighbor"))
HOST_SUMS = ("host string, total decimal(38,0), n bigint", ("host",))


def _start(aggregate: DataFrame, output: str, checkpoint: str, available_now: bool, kept: tuple[str, tuple[str, ...]],
           processing_time: str | None = None) -> StreamingQuery:
    writer = (aggregate.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes(output, *kept)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def word_counts_of_stream(lines: DataFrame) -> DataFrame:
    """Streaming word counts: each line_id counts once."""
    unique = lines.dropDuplicates(["line_id"])
    return wc.word_count(unique)


def pair_counts_of_stream(histories: DataFrame) -> DataFrame:
    """Streaming pair counts: each history_id counts once."""
    unique = histories.dropDuplicates(["history_id"])
    return co.pair_counts(co.parse_sequences(unique, "history_id", ()))


def host_sums_of_stream(logs: DataFrame) -> DataFrame:
    """Streaming per-host (total, n) of last-field sizes: each log_id counts once."""
    unique = logs.dropDuplicates(["log_id"])
    sizes = al.last_field_sizes_of_unique(unique)
    return sizes.groupBy("host").agg(F.sum(F.col("size").cast("decimal(38,0)")).alias("total"), F.count(F.lit(1)).alias("n"))


def _averages(sums: DataFrame) -> DataFrame:
    return sums.select("host", F.expr("total div n").alias("avg_bytes"))


def start_word_count_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                            available_now: bool = False, max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep ``word, n`` for the ``corpus_lines`` files arriving under ``folder`` at ``output``."""
    lines = read_table_stream(spark, folder, "corpus_lines", max_files_per_trigger)
    return _start(word_counts_of_stream(lines), output, checkpoint, available_now, WORD_COUNTS, processing_time)


def start_pair_counts_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                             available_now: bool = False, max_files_per_trigger: int | None = None,
                             processing_time: str | None = None) -> StreamingQuery:
    """Keep ``item, neighbor, n`` for the ``histories`` files arriving under ``folder``."""
    histories = read_table_stream(spark, folder, "histories", max_files_per_trigger)
    return _start(pair_counts_of_stream(histories), output, checkpoint, available_now, PAIR_COUNTS, processing_time)


def start_host_avg_bytes_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                                available_now: bool = False, max_files_per_trigger: int | None = None,
                                processing_time: str | None = None) -> StreamingQuery:
    """Keep ``host, total, n`` for the ``access_log`` files arriving under ``folder``."""
    logs = read_table_stream(spark, folder, "access_log", max_files_per_trigger)
    return _start(host_sums_of_stream(logs), output, checkpoint, available_now, HOST_SUMS, processing_time)


def _run_to_end(spark: SparkSession, name: str, starter, folder: str, work_dir: str | None,
                kept: tuple[str, tuple[str, ...]], **options) -> DataFrame:
    work = work_dir or fresh_work_dir(spark, name)
    starter(spark, folder, f"{work}/result", f"{work}/checkpoint", available_now=True, **options).awaitTermination()
    return read_result(spark, f"{work}/result", *kept)


def word_count_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts maintained by a stream over ``corpus_lines``, after every row has arrived."""
    return _run_to_end(spark, "word_count_stream", start_word_count_stream, folder, work_dir, WORD_COUNTS,
                       max_files_per_trigger=max_files_per_trigger)


def pair_counts_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Pair counts maintained by a stream over ``histories``, after every row has arrived."""
    return _run_to_end(spark, "pair_counts_stream", start_pair_counts_stream, folder, work_dir, PAIR_COUNTS,
                       max_files_per_trigger=max_files_per_trigger)


def relative_freq_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Relative frequencies from the pair counts that a stream over ``histories`` maintains."""
    return co.relative_frequencies(pair_counts_stream(spark, folder, work_dir, max_files_per_trigger))


def host_avg_bytes_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-host mean size from the sums that a stream over ``access_log`` maintains."""
    return _averages(_run_to_end(spark, "host_avg_bytes_stream", start_host_avg_bytes_stream, folder, work_dir, HOST_SUMS,
                                 max_files_per_trigger=max_files_per_trigger))
