"""Access-log parsing, quarantine and per-host sizes against plain-Python readings of built lines."""

from __future__ import annotations

import datetime
import re

import pytest

from tessera.operators import accesslog as al
from tessera.plans import logs as plans
from tessera.sources.keyed import merge_new_keys

T = datetime.datetime(2026, 3, 1, 12, 0, 0)
# Made-up log lines covering the dirty cases: '-' sizes, cut lines, trailing spaces, a path with a
# space, non-numeric and signed sizes, a size above 2^31, an empty line and a re-delivered copy.
LINES = [
    (1, "e1", '10.0.0.1 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 100'),
    (2, "e1", '10.0.0.1 - - [01/Mar/2026:10:00:01 +0000] "GET /b HTTP/1.1" 304 -'),
    (3, "e1", 'host.example - - [01/Mar/2026:10:00:02 +0000] "GET /a HTTP/1.1" 200 4294967296'),
    (4, "e2", 'HOST.example - - [01/Mar/2026:10:00:03 +0000] "GET /a HTTP/1.1" 200 12K'),
    (5, "e2", 'host.example - - [01/Mar/2026:10:00:04 +0000] "GET /a b HTTP/1.1" 200 7'),
    (6, "e2", 'host.example - - [01/Mar/2026:10:00:05 +0000] "GET /c HTTP/1.1"'),
    (7, "e2", ""),
    (8, "e2", '10.0.0.1 - - [01/Mar/2026:10:00:06 +0000] "GET /a HTTP/1.1" 200 -1 '),
    (9, "e2", '10.0.0.2 - - [01/Mar/2026:10:00:07 +0000] "-" 408 0'),
    (1, "e1", '10.0.0.1 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 100'),
]
SCHEMA = "log_id bigint, source_file string, line string, ingested_at timestamp"


@pytest.fixture()
def logs(spark):
    return spark.createDataFrame([(i, f, line, T) for i, f, line in LINES], SCHEMA)


def python_last_field_means():
    sums = {}
    for log_id, _, line in dict(((r[0], r) for r in LINES)).values():
        fields = line.rstrip(" ").split(" ")
        last = fields[-1]
        if last == "-":
            size = 0
        elif re.fullmatch(r"[+-]?[0-9]+", last):
            size = int(last)
        else:
            continue
        total, n = sums.get(fields[0], (0, 0))
        sums[fields[0]] = (total + size, n + 1)
    return {h: int(t / n) if abs(t) < 2**53 else (abs(t) // n) * (1 if t >= 0 else -1)
            for h, (t, n) in sums.items()}


def test_host_avg_bytes_last_field(logs):
    got = {r.host: r.avg_bytes for r in al.average_by_host(al.last_field_sizes(logs)).collect()}
    assert got == python_last_field_means()
    # The 2^32 size is summed exactly; 12K is not counted; host case matters.
    assert got["host.example"] == (4294967296 + 7) // 2
    assert "HOST.example" not in got


def test_rejected_last_fields(logs):
    rejected = {r.log_id for r in al.reject_last_field(logs).collect()}
    assert rejected == {4, 6, 7}


def test_merged_partials_equal_direct(logs):
    direct = sorted(al.average_by_host(al.last_field_sizes(logs)).collect())
    partials = al.byte_partials(al.last_field_sizes(logs, keep=("source_file",)), "source_file")
    assert sorted(al.merge_byte_partials(partials).collect()) == direct


def test_parse_and_quarantine_cover_every_unique_line(logs):
    parsed = {r.log_id for r in al.parse_access_log(logs).collect()}
    reasons = {r.log_id: r.reason for r in al.reject_access_log(logs).collect()}
    unreadable = {i for i, reason in reasons.items() if reason in ("empty", "short")}
    # Every request is parsed or too short to parse; a bad size is parsed and also quarantined.
    assert parsed | unreadable == {r[0] for r in LINES}
    assert not parsed & unreadable
    assert reasons == {4: "bad_size", 6: "short", 7: "empty", 9: "short"}


def test_merge_is_idempotent(spark, logs, scratch):
    target = f"{scratch}/merged"
    merge_new_keys(spark, logs, target, "log_id")
    merge_new_keys(spark, logs, target, "log_id")
    merge_new_keys(spark, logs.where("log_id > 5"), target, "log_id")
    table = spark.read.parquet(target)
    assert table.count() == table.select("log_id").distinct().count() == 9


def test_averages_of_sizes_beyond_64_bits(spark, tmp_path):
    size = 9 * 10 ** 18
    rows = [(i, f"f{i}", f'h - - [01/Mar/2026:00:00:0{i} +0000] "GET / HTTP/1.1" 200 {size}', None) for i in range(3)]
    spark.createDataFrame(rows, "log_id bigint, source_file string, line string, ingested_at timestamp").write.parquet(
        f"{tmp_path}/access_log.parquet")
    for query in (plans.host_avg_bytes, plans.host_avg_bytes_merged, plans.host_avg_nonzero_bytes, plans.top_hosts_by_name):
        assert [tuple(r) for r in query(spark, str(tmp_path)).collect()] == [("h", size)]
