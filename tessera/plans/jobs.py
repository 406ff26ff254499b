"""Command-line jobs: run a query over a folder of input tables and write its exports.

Usage::

    python -m tessera JOB --input FOLDER --output FOLDER [--master local[8]]
    spark-submit --py-files tessera.zip tessera/__main__.py JOB --input FOLDER --output FOLDER

Text exports are key/value lines globally sorted on their key (see ``tessera.sources.sinks``).  Jobs
that must not clobber earlier results check every output folder before any work starts and refuse to
run when one exists; the matrix jobs replace their earlier output instead.  Jobs that quarantine input
write the rejected rows next to the main export, under ``rejects``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tessera.functions.formats import cell_key, pair_key, sequence_pair_key, tab_line, tuple_line
from tessera.operators import accesslog as al
from tessera.operators import cooccurrence as co
from tessera.operators import matrix as mx
from tessera.operators import wordcount as wc
from tessera.plans import cooccurrence, logs, matrices, stats, text
from tessera.session import build_session
from tessera.sources.sinks import REFUSE, REPLACE, refuse_existing, write_sorted_text, write_table
from tessera.sources.tables import read_table


def _sub(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}"


def word_count_job(spark: SparkSession, folder: str, output: str) -> None:
    """``word TAB n`` sorted by word."""
    refuse_existing(spark, output)
    counts = text.word_count(spark, folder)
    write_sorted_text(counts, tab_line(F.col("word"), F.col("n")), ["word"], output, REFUSE)


def word_count_by_file_job(spark: SparkSession, folder: str, output: str) -> None:
    """The per-file partial count table, one folder per file."""
    write_table(text.word_count_by_file(spark, folder), output, REFUSE, partition_by=["file"])


def word_count_merged_job(spark: SparkSession, folder: str, output: str) -> None:
    """Per-file partial counts under ``partials``, then their totals as ``word TAB n`` under ``counts``."""
    partials_path, counts_path = _sub(output, "partials"), _sub(output, "counts")
    refuse_existing(spark, output)
    write_table(text.word_count_by_file(spark, folder), partials_path, REFUSE, partition_by=["file"])
    partials = spark.read.parquet(partials_path)
    totals = wc.merge_word_counts(partials)
    write_sorted_text(totals, tab_line(F.col("word"), F.col("n")), ["word"], counts_path, REFUSE)


def word_count_folded_job(spark: SparkSession, folder: str, output: str) -> None:
    """``(word,n)`` lines ascending by word, no header."""
    refuse_existing(spark, output)
    counts = text.word_count_folded(spark, folder)
    write_sorted_text(counts, tuple_line(F.col("word"), F.col("n")), ["word"], output, REFUSE)


def pair_counts_by_sequence_job(spark: SparkSession, folder: str, output: str) -> None:
    """``[customerId=H, item=(u, v)] TAB n`` sorted by history, item and neighbour."""
    refuse_existing(spark, output)
    counts = cooccurrence.pair_counts_by_sequence(spark, folder)
    line = tab_line(sequence_pair_key(F.col("history_id"), F.col("item"), F.col("neighbor")), F.col("n"))
    write_sorted_text(counts, line, ["history_id", "item", "neighbor"], output, REFUSE)


def _relative_freq_job(compute: Callable) -> Callable[[SparkSession, str, str], None]:
    def job(spark: SparkSession, folder: str, output: str) -> None:
        refuse_existing(spark, output)
        freqs = compute(spark, folder)
        line = tab_line(pair_key(F.col("item"), F.col("neighbor")), F.col("freq"))
        write_sorted_text(freqs, line, ["item", "neighbor"], output, REFUSE)
    job.__doc__ = "``item=(u, v) TAB freq`` sorted by item and neighbour."
    return job


relative_freq_pairs_job = _relative_freq_job(cooccurrence.relative_freq_pairs)
relative_freq_stripes_job = _relative_freq_job(cooccurrence.relative_freq_stripes)
relative_freq_hybrid_job = _relative_freq_job(cooccurrence.relative_freq_hybrid)


def host_avg_bytes_job(spark: SparkSession, folder: str, output: str) -> None:
    """``host TAB avg_bytes`` under ``averages``; lines without a readable last field under ``rejects``."""
    averages_path, rejects_path = _sub(output, "averages"), _sub(output, "rejects")
    refuse_existing(spark, output)
    logs_df = read_table(spark, folder, "access_log")
    write_table(al.reject_last_field(logs_df), rejects_path, REFUSE)
    averages = al.average_by_host(al.last_field_sizes(logs_df))
    write_sorted_text(averages, tab_line(F.col("host"), F.col("avg_bytes")), ["host"],
                      averages_path, REFUSE)


def host_byte_partials_job(spark: SparkSession, folder: str, output: str) -> None:
    """The per-file ``(total, n)`` partial summary table, one folder per source file."""
    write_table(logs.host_byte_partials(spark, folder), output, REFUSE, partition_by=["source_file"])


def host_avg_bytes_merged_job(spark: SparkSession, folder: str, output: str) -> None:
    """Per-file partials under ``partials``, merged into ``host TAB avg_bytes`` under ``averages``."""
    partials_path, averages_path = _sub(output, "partials"), _sub(output, "averages")
    refuse_existing(spark, output)
    write_table(logs.host_byte_partials(spark, folder), partials_path, REFUSE,
                partition_by=["source_file"])
    averages = al.merge_byte_partials(spark.read.parquet(partials_path))
    write_sorted_text(averages, tab_line(F.col("host"), F.col("avg_bytes")), ["host"],
                      averages_path, REFUSE)


def top_hosts_by_name_job(spark: SparkSession, folder: str, output: str) -> None:
    """``(host,avg_bytes)`` lines in descending host order."""
    refuse_existing(spark, output)
    rows = logs.top_hosts_by_name(spark, folder)
    write_sorted_text(rows, tuple_line(F.col("host"), F.col("avg_bytes")), [F.desc("host")],
                      output, REFUSE)


def access_log_parse_job(spark: SparkSession, folder: str, output: str) -> None:
    """Parsed requests under ``requests`` and quarantined lines with their reason under ``rejects``."""
    requests_path, rejects_path = _sub(output, "requests"), _sub(output, "rejects")
    refuse_existing(spark, output)
    write_table(logs.access_log_parse(spark, folder), requests_path, REFUSE)
    write_table(logs.log_rejects(spark, folder), rejects_path, REFUSE)


def access_log_merge_job(spark: SparkSession, folder: str, output: str) -> None:
    """Merge the access_log rows into the table at ``output``, keyed by log_id; reruns add nothing."""
    logs.access_log_merge(spark, folder, target=output)


def sparse_matmul_job(spark: SparkSession, folder: str, output: str) -> None:
    """``i,j TAB v`` under ``product`` and rejected lines under ``rejects``; reruns replace both."""
    entries = read_table(spark, folder, "matrix_entries")
    write_table(mx.reject_coordinates(entries), _sub(output, "rejects"), REPLACE)
    product = matrices.sparse_matmul(spark, folder)
    write_sorted_text(product, tab_line(cell_key(F.col("i"), F.col("j")), F.col("v")), ["i", "j"],
                      _sub(output, "product"), REPLACE)


def dense_matmul_job(spark: SparkSession, folder: str, output: str) -> None:
    """``i,j TAB v`` under ``product`` and invalid rows under ``rejects``; reruns replace both."""
    write_table(matrices.dense_matrix_rejects(spark, folder), _sub(output, "rejects"), REPLACE)
    product = matrices.dense_matmul(spark, folder)
    write_sorted_text(product, tab_line(cell_key(F.col("i"), F.col("j")), F.col("v")), ["i", "j"],
                      _sub(output, "product"), REPLACE)


def faculty_clean_job(spark: SparkSession, folder: str, output: str) -> None:
    """The cleaned faculty table."""
    write_table(stats.faculty_clean(spark, folder), output, REFUSE)


def salary_bootstrap_report_job(spark: SparkSession, folder: str, output: str) -> None:
    """The salary report table (population, sample and bootstrap rows per rank)."""
    write_table(stats.salary_bootstrap_report(spark, folder), output, REFUSE)


def quake_bootstrap_report_job(spark: SparkSession, folder: str, output: str) -> None:
    """The magnitude report table (population, sample and bootstrap rows per station)."""
    write_table(stats.quake_bootstrap_report(spark, folder), output, REFUSE)


def neighbor_stripes_job(spark: SparkSession, folder: str, output: str) -> None:
    """The per-item neighbour maps as a table."""
    write_table(co.neighbor_stripes(co.parse_sequences(read_table(spark, folder, "histories"))),
                output, REFUSE)


JOBS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "word_count": word_count_job,
    "word_count_by_file": word_count_by_file_job,
    "word_count_merged": word_count_merged_job,
    "word_count_folded": word_count_folded_job,
    "pair_counts_by_sequence": pair_counts_by_sequence_job,
    "relative_freq_pairs": relative_freq_pairs_job,
    "relative_freq_stripes": relative_freq_stripes_job,
    "relative_freq_hybrid": relative_freq_hybrid_job,
    "neighbor_stripes": neighbor_stripes_job,
    "host_avg_bytes": host_avg_bytes_job,
    "host_byte_partials": host_byte_partials_job,
    "host_avg_bytes_merged": host_avg_bytes_merged_job,
    "top_hosts_by_name": top_hosts_by_name_job,
    "access_log_parse": access_log_parse_job,
    "access_log_merge": access_log_merge_job,
    "sparse_matmul": sparse_matmul_job,
    "dense_matmul": dense_matmul_job,
    "faculty_clean": faculty_clean_job,
    "salary_bootstrap_report": salary_bootstrap_report_job,
    "quake_bootstrap_report": quake_bootstrap_report_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="folder to write the results to")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"tessera-{args.job}")
    JOBS[args.job](spark, args.input, args.output)


if __name__ == "__main__":
    main()
