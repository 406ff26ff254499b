"""Web access-log parsing, quarantine and per-host / per-path statistics.

Lines look like ``host ident user [time zone] "method path protocol" status size`` but arrive dirty:
cut lines, paths with spaces, sizes such as ``-``, ``12K`` or ``-1``.  Parsing is positional: trailing
spaces are removed and the line is split at every single space, so a path holding a space shifts the
later fields and positions are still taken literally.

Rows that share a ``log_id`` are re-delivered copies and count once.  Copies are identical, so the few
columns a statistic projects from them are identical too: every statistic projects ``log_id`` and what
it needs, removes copies with a ``distinct`` on that projection (a hash aggregation, combined map-side,
whose one shuffle is evenly spread because a log_id has only a handful of copies), and only then
aggregates by host or path.  Host and path
aggregates are combined map-side, so a host holding a large share of all rows does not concentrate in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.logs import field, loose_fields, positional_fields
from tessera.functions.numbers import DIGITS, SIGNED_INT, parse_int64

# Minimum number of positional fields of a complete log line (host .. size).
FULL_LINE_FIELDS = 10
# Position of host, path and size in a complete line.
HOST_FIELD, PATH_FIELD, SIZE_FIELD = 0, 6, 9
# Sizes that mean "no known non-zero body" in the field-9 statistics.
NO_BODY_SIZES = ("-", "", "0")


def unique_requests(logs: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per ``log_id`` with the given columns (copies of a log_id are identical, and so are
    the columns derived from them)."""
    return logs.select("log_id", *cols).distinct()


def with_fields(logs: DataFrame) -> DataFrame:
    """Adds ``fields``: the positional fields of ``line``."""
    return logs.withColumn("fields", positional_fields(F.col("line")))


def _readable_size(text: Column) -> Column:
    """``-`` reads as no size; otherwise an optional sign and digits that fit in 64 bits."""
    return (text == F.lit("-")) | parse_int64(text, SIGNED_INT).isNotNull()


def parse_access_log(logs: DataFrame) -> DataFrame:
    """Parsed requests with at least 10 fields: ``log_id, host, path, size_raw, bytes``.

    ``bytes`` is the size read as a 64-bit integer when it is an optional sign followed by digits,
    else NULL (so ``-`` gives NULL).  Shorter lines are left to ``reject_access_log``.
    """
    parsed = with_fields(logs).where(F.size("fields") >= FULL_LINE_FIELDS).select(
        "log_id",
        field(F.col("fields"), HOST_FIELD).alias("host"),
        field(F.col("fields"), PATH_FIELD).alias("path"),
        field(F.col("fields"), SIZE_FIELD).alias("size_raw"))
    parsed = parsed.withColumn("bytes", parse_int64(F.col("size_raw")))
    return parsed.distinct()


def reject_access_log(logs: DataFrame) -> DataFrame:
    """Quarantine of unreadable lines: ``log_id, line, reason``.

    The reason is the first that applies: ``empty`` (nothing left after removing trailing spaces),
    ``short`` (fewer than 10 fields) or ``bad_size`` (field 9 neither ``-`` nor a signed integer).
    """
    fields = F.col("fields")
    size9 = field(fields, SIZE_FIELD)
    reason = (F.when(F.rtrim(F.col("line")) == F.lit(""), F.lit("empty"))
              .when(F.size(fields) < FULL_LINE_FIELDS, F.lit("short"))
              .when(~_readable_size(size9), F.lit("bad_size")))
    tagged = with_fields(logs).select("log_id", "line", reason.alias("reason"))
    return tagged.where(F.col("reason").isNotNull()).distinct()


def valid_log_records(logs: DataFrame) -> DataFrame:
    """Records with at least 10 whitespace-separated fields and an all-digit size other than ``0``.

    Fields here are maximal runs of non-whitespace characters.  Output: ``log_id, host, size_raw``.
    """
    fields = loose_fields(F.col("line"))
    picked = logs.select("log_id", fields.alias("f")).where(F.size("f") >= FULL_LINE_FIELDS)
    picked = picked.select("log_id", field(F.col("f"), HOST_FIELD).alias("host"),
                           field(F.col("f"), SIZE_FIELD).alias("size_raw"))
    kept = picked.where(F.col("size_raw").rlike(DIGITS) & (F.col("size_raw") != F.lit("0")))
    return kept.distinct()


def last_field_sizes_of_unique(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counted requests by their last field, for rows already unique by log_id.

    A last field ``-`` counts as size 0, an optional sign and digits as its 64-bit value; any other
    line (empty, cut after the protocol, ``12K`` ...) is not counted.  Output:
    ``log_id, *keep, host, size``.
    """
    fields = positional_fields(F.col("line"))
    last = F.element_at(fields, -1)
    size = F.when(last == F.lit("-"), F.lit(0).cast("bigint")).otherwise(parse_int64(last))
    sized = logs.select("log_id", *keep, field(fields, HOST_FIELD).alias("host"), size.alias("size"))
    return sized.where(F.col("size").isNotNull())


def last_field_sizes(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counted requests by their last field, one row per log_id: ``log_id, *keep, host, size``."""
    return last_field_sizes_of_unique(logs, keep).distinct()


def reject_last_field(logs: DataFrame) -> DataFrame:
    """Quarantine of lines whose last field is not a readable size: ``log_id, line, reason``."""
    fields = positional_fields(F.col("line"))
    last = F.element_at(fields, -1)
    readable = _readable_size(last)
    reason = F.when(F.rtrim(F.col("line")) == F.lit(""), F.lit("empty")).otherwise(F.lit("bad_size"))
    rejected = logs.where(~readable).select("log_id", "line", reason.alias("reason"))
    return rejected.distinct()


def average_by_host(sizes: DataFrame) -> DataFrame:
    """``host, avg_bytes``: sum of sizes divided by counted requests, truncated toward zero."""
    total = F.sum(F.col("size").cast("decimal(38,0)"))  # sizes may add up to more than 64 bits hold
    sums = sizes.groupBy("host").agg(total.alias("total"), F.count(F.lit(1)).alias("n"))
    return sums.select("host", F.expr("total div n").alias("avg_bytes"))


def byte_partials(sizes: DataFrame, part_col: str = "source_file") -> DataFrame:
    """Mergeable summaries per ``part_col`` and host: ``part_col, host, total decimal(38,0), n``."""
    return sizes.groupBy(part_col, "host").agg(F.sum(F.col("size").cast("decimal(38,0)")).alias("total"),
                                               F.count(F.lit(1)).alias("n"))


def merge_byte_partials(partials: DataFrame) -> DataFrame:
    """Merge ``(total, n)`` partials per host, then divide; never an average of averages."""
    total = F.sum(F.col("total").cast("decimal(38,0)"))
    sums = partials.groupBy("host").agg(total.alias("total"), F.sum("n").alias("n"))
    return sums.select("host", F.expr("total div n").alias("avg_bytes"))


def field9_sizes(logs: DataFrame) -> DataFrame:
    """Requests with a known non-zero size in field 9: ``log_id, host, size``.

    A line with fewer than 10 fields has size ``0``; sizes ``-``, empty and ``0`` are dropped, and so
    are sizes that are not an optional sign followed by digits (the quarantine of ``reject_access_log`` holds them).
    """
    fields = positional_fields(F.col("line"))
    size_raw = F.coalesce(field(fields, SIZE_FIELD), F.lit("0"))
    picked = logs.select("log_id", field(fields, HOST_FIELD).alias("host"), size_raw.alias("size_raw"))
    kept = picked.where(~F.col("size_raw").isin(*NO_BODY_SIZES))
    sized = kept.select("log_id", "host", parse_int64(F.col("size_raw")).alias("size"))
    return sized.where(F.col("size").isNotNull()).distinct()


def host_traffic(sizes: DataFrame) -> DataFrame:
    """``host, n, total``: kept requests and their byte total per host."""
    return sizes.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"))


def top_by_average(averages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the greatest ``avg_bytes``, ties by host: ``rank, host, avg_bytes``."""
    order = [F.desc("avg_bytes"), F.asc("host")]
    top = averages.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "host", "avg_bytes")


def last_by_host(averages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows whose host is greatest in byte order, in descending host order."""
    return averages.orderBy(F.desc("host")).limit(k).select("host", "avg_bytes")


def path_requests(logs: DataFrame) -> DataFrame:
    """Requests per path (field 6 as written, query string included): ``path, n``."""
    fields = positional_fields(F.col("line"))
    picked = logs.select("log_id", field(fields, PATH_FIELD).alias("path"))
    unique = picked.where(F.col("path").isNotNull()).distinct()
    return unique.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
