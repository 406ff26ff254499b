"""Visits: runs of requests of one host that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.logs import field

# Field 3 and 4 of a line, as in "[01/Mar/2026:10:00:00" and "+0100]".
_CLOCK = r"\A\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})\z"
_OFFSET = r"\A([+-][0-9]{4})\]\z"
# Hosts are cut into stretches of this many seconds, so that no task sorts all requests of a busy host.
STRETCH = 6 * 3600


def request_time(fields: Column) -> Column:
    """The time of a request in seconds since 1970 (UTC), from its local time and offset; NULL if there is none."""
    clock = F.regexp_extract(field(fields, 3), _CLOCK, 1)
    offset = F.regexp_extract(field(fields, 4), _OFFSET, 1)
    minutes = F.substring(offset, 4, 2).try_cast("int")
    hours = F.substring(offset, 2, 2).try_cast("int")
    shift = (hours * 3600 + minutes * 60) * F.when(F.startswith(offset, F.lit("-")), -1).otherwise(1)
    # Read as UTC whatever the session's time zone is.
    local = F.try_to_timestamp(F.concat(clock, F.lit(" +0000")), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    return F.when((hours < 24) & (minutes < 60), F.unix_seconds(local) - shift)


def timed_requests(logs: DataFrame) -> DataFrame:
    """``log_id, host, second`` of the lines with a readable time, one row for each ``log_id``."""
    fields = F.split("line", " ", -1)
    return logs.select("log_id", field(fields, 0).alias("host"), request_time(fields).alias("second")).where(
        "second is not null").distinct()


def reject_untimed(logs: DataFrame) -> DataFrame:
    """Quarantine of the lines without a readable time: ``log_id, line``."""
    return logs.where(request_time(F.split("line", " ", -1)).isNull()).select("log_id", "line").distinct()


def host_visits(requests: DataFrame, pause: int = 1800) -> DataFrame:
    """``host, started_at, ended_at, requests`` for each longest run of requests at most ``pause`` seconds apart.

    Requests of one second count as one row from the start.  Runs are found within stretches of time; the first and
    last run of each stretch, two short rows, are then joined to those of the stretches beside it.
    """
    seconds = requests.groupBy("host", "second").agg(F.count(F.lit(1)).alias("requests"))
    runs = _runs(seconds.select("host", F.floor(F.col("second") / STRETCH).alias("stretch"), F.col("second").alias("start"),
                                F.col("second").alias("stop"), "requests"), ["host", "stretch"], pause)
    return _runs(runs, ["host"], pause).select(
        "host", F.timestamp_seconds("start").alias("started_at"), F.timestamp_seconds("stop").alias("ended_at"), "requests")


def _runs(spans: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Spans ``start, stop, requests`` of each key, joined where they lie at most ``pause`` seconds apart."""
    order = Window.partitionBy(*keys).orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("stop").over(order) > pause, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
                                              F.sum("requests").alias("requests"))
