"""Values at the edge of the accepted formats, and deliveries out of order."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.numbers import parse_int64
from tessera.operators import accesslog as al
from tessera.operators import wordcount as wc
from tessera.streaming import queries as streams


def test_integers_do_not_end_in_a_line_terminator(spark):
    rows = spark.createDataFrame([("5",), ("5\r",), ("5\n",), ("5\u0085",), ("-7",)], "s string")
    assert [r[0] for r in rows.select(parse_int64(F.col("s"))).collect()] == [5, None, None, None, -7]


def test_sizes_may_add_up_beyond_64_bits(spark):
    sizes = spark.createDataFrame([("h", 2 ** 63 - 1), ("h", 2 ** 63 - 3)], "host string, size bigint")
    assert al.average_by_host(sizes).collect()[0]["avg_bytes"] == 2 ** 63 - 2


def test_folding_follows_unicode(spark):
    words = ["ʰΣ", "ΑΣ", "ΣΑ", "İx", "Straße", "ΑΣ"]
    got = wc.folded_word_count(spark.createDataFrame([(" ".join(words),)], "line string")).collect()
    assert {r["word"]: r["n"] for r in got} == {w.lower(): words.count(w) for w in words}


def test_host_averages_do_not_depend_on_arrival_order(spark, scratch):
    schema = "log_id bigint, source_file string, line string, ingested_at string"
    deliveries = [[(3, "2026-03-09 00:00:00", 30)], [(2, "2026-03-05 00:00:00", 20), (3, "2026-03-09 00:00:00", 30)],
                  [(1, "2026-03-01 00:00:00", 10)]]
    for part, rows in enumerate(deliveries):
        table = [(i, "f", f'h - - [x +0000] "GET / HTTP/1.1" 200 {size}', at) for i, at, size in rows]
        spark.createDataFrame(table, schema).withColumn("ingested_at", F.to_timestamp("ingested_at")).coalesce(
            1).write.parquet(f"{scratch}/access_log.parquet/part={part}")
        result = streams.host_avg_bytes_stream(spark, scratch, f"{scratch}/work")
    assert [tuple(r) for r in result.collect()] == [("h", 20)]
