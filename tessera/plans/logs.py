"""Access-log queries over the ``access_log`` table.

Two size readings exist side by side.  The *last-field* reading (``host_avg_bytes`` and its partial
and merged forms) takes the last field of the line, counts ``-`` as 0 and leaves out lines whose last
field is not an integer.  The *field-9* reading (``host_traffic`` and the reports built on it) takes
field 9, treats short lines as size ``0`` and keeps only known non-zero sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import accesslog as al
from tessera.operators import visits
from tessera.session import fresh_work_dir
from tessera.sources.keyed import merge_new_keys
from tessera.sources.tables import SCHEMAS, read_table


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    """The access log."""
    return read_table(spark, folder, "access_log")


def access_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and size of every readable request, one row per log_id."""
    return al.parse_access_log(_logs(spark, folder))


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines with the reason they could not be parsed."""
    return al.reject_access_log(_logs(spark, folder))


def valid_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with ten or more whitespace fields and an all-digit, non-zero size."""
    return al.valid_log_records(_logs(spark, folder))


def host_avg_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean last-field size per host, ``-`` counting as 0."""
    return al.average_by_host(al.last_field_sizes(_logs(spark, folder)))


def _partials(spark: SparkSession, folder: str) -> DataFrame:
    return al.byte_partials(al.last_field_sizes(_logs(spark, folder), keep=("source_file",)), "source_file")


def host_byte_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file and host: total of last-field sizes and counted requests."""
    return _partials(spark, folder).withColumn("total", F.col("total").cast("bigint"))


def host_avg_bytes_merged(spark: SparkSession, folder: str) -> DataFrame:
    """``host_avg_bytes`` computed by merging per-file (total, count) partials."""
    return al.merge_byte_partials(_partials(spark, folder))


def host_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per host over known non-zero field-9 sizes."""
    return al.host_traffic(al.field9_sizes(_logs(spark, folder)))


def host_avg_nonzero_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean of known non-zero field-9 sizes per host."""
    return al.average_by_host(al.field9_sizes(_logs(spark, folder)))


def top_hosts_by_avg_bytes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the largest mean non-zero size."""
    return al.top_by_average(host_avg_nonzero_bytes(spark, folder), k)


def top_hosts_by_name(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` (host, mean size) rows that come last in host order."""
    return al.last_by_host(host_avg_nonzero_bytes(spark, folder), k)


def path_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per path."""
    return al.path_requests(_logs(spark, folder))


def host_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each host, which end after 30 minutes without a request."""
    return visits.host_visits(visits.timed_requests(_logs(spark, folder)))


def untimed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the log lines without a readable time, which belong to no visit."""
    return visits.reject_untimed(_logs(spark, folder))


def access_log_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge every access_log row into a table keyed by log_id and return the table.

    ``target`` defaults to a fresh folder below the checkpoint root.  Merging the same rows again
    leaves the table unchanged.
    """
    target = target or fresh_work_dir(spark, "access_log_merge")
    merge_new_keys(spark, _logs(spark, folder), target, "log_id")
    return spark.read.schema(SCHEMAS["access_log"]).parquet(target)


# Unique requests and their positional fields, in DuckDB.
_FIELDS_CTE = """
requests AS (SELECT DISTINCT log_id, source_file, line FROM access_log),
fielded AS (SELECT *, string_split(rtrim(line, ' '), ' ') AS f FROM requests)"""

PARSED_REQUESTS_SQL = "WITH " + _FIELDS_CTE + """
SELECT log_id, f[1] AS host, f[7] AS path, f[10] AS size_raw,
       CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN try_cast(f[10] AS BIGINT) END AS bytes
FROM fielded WHERE len(f) >= 10"""

REJECTED_LINES_SQL = "WITH " + _FIELDS_CTE + """,
tagged AS (
  SELECT log_id, line,
         CASE WHEN rtrim(line, ' ') = '' THEN 'empty'
              WHEN len(f) < 10 THEN 'short'
              WHEN NOT (f[10] = '-' OR (regexp_full_match(f[10], '[+-]?[0-9]+')
                                        AND try_cast(f[10] AS BIGINT) IS NOT NULL)) THEN 'bad_size'
         END AS reason
  FROM fielded)
SELECT log_id, line, reason FROM tagged WHERE reason IS NOT NULL"""

VALID_RECORDS_SQL = r"""
WITH requests AS (SELECT DISTINCT log_id, line FROM access_log),
loose AS (SELECT log_id, list_filter(string_split_regex(line, '[ \t\n\x0B\f\r]+'),
                                     lambda x: x <> '') AS f FROM requests)
SELECT log_id, f[1] AS host, f[10] AS size_raw FROM loose
WHERE len(f) >= 10 AND regexp_full_match(f[10], '[0-9]+') AND f[10] <> '0'"""

# Last-field sizes: '-' is 0, a signed integer its value, anything else is not counted.
_LAST_SIZES_CTE = _FIELDS_CTE + """,
sized AS (
  SELECT log_id, source_file, f[1] AS host,
         CASE WHEN f[-1] = '-' THEN 0::BIGINT
              WHEN regexp_full_match(f[-1], '[+-]?[0-9]+') THEN try_cast(f[-1] AS BIGINT) END AS size
  FROM fielded),
counted AS (SELECT * FROM sized WHERE size IS NOT NULL)"""

HOST_MEAN_LAST_FIELD_SQL = "WITH " + _LAST_SIZES_CTE + """
SELECT host, (sum(size) // count(*))::BIGINT AS avg_bytes FROM counted GROUP BY host"""

HOST_PARTIALS_PER_FILE_SQL = "WITH " + _LAST_SIZES_CTE + """
SELECT source_file, host, sum(size)::BIGINT AS total, count(*)::BIGINT AS n
FROM counted GROUP BY source_file, host"""

# Field-9 sizes: short lines read '0'; '-', '' and '0' dropped; non-integers dropped.
_FIELD9_CTE = _FIELDS_CTE + """,
raw9 AS (SELECT log_id, f[1] AS host, coalesce(f[10], '0') AS size_raw FROM fielded),
kept AS (
  SELECT log_id, host,
         CASE WHEN regexp_full_match(size_raw, '[+-]?[0-9]+') THEN try_cast(size_raw AS BIGINT) END
           AS size
  FROM raw9 WHERE size_raw NOT IN ('-', '', '0')),
traffic AS (
  SELECT host, count(*)::BIGINT AS n, sum(size)::BIGINT AS total
  FROM kept WHERE size IS NOT NULL GROUP BY host),
averages AS (SELECT host, (total // n)::BIGINT AS avg_bytes FROM traffic)"""

HOST_TRAFFIC_SQL = "WITH " + _FIELD9_CTE + """
SELECT host, n, total FROM traffic"""

HOST_MEAN_NONZERO_SQL = "WITH " + _FIELD9_CTE + """
SELECT host, avg_bytes FROM averages"""

TOP_10_HOSTS_BY_MEAN_SQL = "WITH " + _FIELD9_CTE + """
SELECT (row_number() OVER (ORDER BY avg_bytes DESC, host))::INTEGER AS rank, host, avg_bytes
FROM averages ORDER BY avg_bytes DESC, host LIMIT 10"""

LAST_10_HOSTS_BY_NAME_SQL = "WITH " + _FIELD9_CTE + """
SELECT host, avg_bytes FROM averages ORDER BY host DESC LIMIT 10"""

REQUESTS_PER_PATH_SQL = "WITH " + _FIELDS_CTE + """
SELECT f[7] AS path, count(DISTINCT log_id)::BIGINT AS n FROM fielded
WHERE len(f) >= 7 GROUP BY f[7]"""

MERGED_LOG_TABLE_SQL = """
SELECT DISTINCT log_id, source_file, line, ingested_at FROM access_log"""

# strptime reads the clock as UTC, and the offset is taken off by hand.
HOST_VISITS_SQL = """
WITH fields AS (SELECT DISTINCT log_id, string_split(line, ' ') AS f FROM access_log),
clocks AS (
  SELECT log_id, f[1] AS host, f[5] AS zone,
         try_strptime(CASE WHEN regexp_full_match(f[4], '\\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN f[4] END, '[%d/%b/%Y:%H:%M:%S') AS clock
  FROM fields WHERE regexp_full_match(coalesce(f[5], ''), '[+-][0-9]{4}\\]')),
requests AS (
  SELECT log_id, host, epoch(clock)::BIGINT - (zone[1] || '1')::INTEGER * (zone[2:3]::INTEGER * 3600 + zone[4:5]::INTEGER * 60)
         AS second
  FROM clocks WHERE clock IS NOT NULL),
marked AS (SELECT *, coalesce(second - lag(second) OVER (PARTITION BY host ORDER BY second) > 1800, true) AS begins FROM requests),
numbered AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY host ORDER BY second, log_id) AS visit FROM (
  SELECT * REPLACE (row_number() OVER (PARTITION BY host, second ORDER BY begins DESC) = 1 AND begins AS begins) FROM marked))
SELECT host, make_timestamp(min(second) * 1000000) AS started_at, make_timestamp(max(second) * 1000000) AS ended_at,
       count(*)::BIGINT AS requests
FROM numbered GROUP BY host, visit"""
