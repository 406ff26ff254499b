"""Streams keep exact running totals across restarts and re-delivered rows."""

from __future__ import annotations

import datetime
import os


from tessera.operators import accesslog as al
from tessera.operators import cooccurrence as co
from tessera.operators import wordcount as wc
from tessera.streaming import queries as streams
from tessera.streaming import results
from tessera.streaming.results import read_result, write_changes


def _drop(spark, rows, schema, folder, table, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{table}.parquet", f"part={part}"))


def test_word_count_stream_survives_restart(spark, scratch):
    schema = "line_id bigint, file string, line_no bigint, line string"
    first = [(1, "a", 1, "x y z"), (2, "a", 2, "x  x"), (3, "b", 1, None)]
    # The second delivery repeats line 2 (a re-delivered row) and adds new lines.
    second = [(2, "a", 2, "x  x"), (4, "b", 2, "z\tZ"), (5, "b", 3, "")]
    output, checkpoint = f"{scratch}/out", f"{scratch}/ck"
    _drop(spark, first, schema, scratch, "corpus_lines", 1)
    streams.start_word_count_stream(spark, scratch, output, checkpoint, available_now=True).awaitTermination()
    after_first = {r.word: r.n for r in read_result(spark, output, *streams.WORD_COUNTS).collect()}
    assert after_first == {"x": 3, "y": 1, "z": 1}

    _drop(spark, second, schema, scratch, "corpus_lines", 2)
    streams.start_word_count_stream(spark, scratch, output, checkpoint, available_now=True).awaitTermination()
    got = {r.word: r.n for r in read_result(spark, output, *streams.WORD_COUNTS).collect()}
    unique = {r[0]: r for r in first + second}.values()
    want = {r.word: r.n for r in wc.word_count(spark.createDataFrame(list(unique), schema)).collect()}
    assert got == want == {"x": 3, "y": 1, "z": 2, "Z": 1}


def test_pair_count_stream_equals_batch(spark, scratch):
    schema = "history_id bigint, customer_id bigint, file string, line_no bigint, line string"
    rows = [(i, i % 3, "f", i, " ".join("I%02d" % ((i * k) % 7) for k in range(1, 6))) for i in range(30)]
    _drop(spark, rows[:20], schema, scratch, "histories", 1)
    _drop(spark, rows[10:], schema, scratch, "histories", 2)
    result = streams.pair_counts_stream(spark, scratch, work_dir=f"{scratch}/work",
                                        max_files_per_trigger=1)
    batch = co.pair_counts(co.parse_sequences(spark.createDataFrame(rows, schema)))
    assert sorted(result.collect()) == sorted(batch.collect())


def test_host_average_stream_drops_copies(spark, scratch):
    schema = "log_id bigint, source_file string, line string, ingested_at timestamp"
    t = datetime.datetime(2026, 3, 2, 8, 0, 0)
    line = '10.1.1.{h} - - [02/Mar/2026:08:00:00 +0000] "GET /p HTTP/1.1" 200 {s}'
    rows = [(i, "e", line.format(h=i % 2, s=i * 10), t + datetime.timedelta(seconds=i))
            for i in range(12)]
    _drop(spark, rows[:8], schema, scratch, "access_log", 1)
    _drop(spark, rows[4:], schema, scratch, "access_log", 2)
    result = streams.host_avg_bytes_stream(spark, scratch, work_dir=f"{scratch}/work",
                                           max_files_per_trigger=1)
    batch = al.average_by_host(al.last_field_sizes(spark.createDataFrame(rows, schema)))
    assert sorted(result.collect()) == sorted(batch.collect())


def test_batches_write_changed_keys_and_readers_see_whole_versions(spark, scratch, monkeypatch):
    monkeypatch.setattr(results, "FULL_EVERY", 3)
    schema, keys = streams.WORD_COUNTS
    write = write_changes(scratch, schema, keys)

    def now():
        return {r.word: r.n for r in read_result(spark, scratch, schema, keys).collect()}

    assert now() == {}
    batches = [[("a", 1), ("b", 1)], [("b", 2)], [("c", 1)], [("a", 5)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), i)
    assert now() == {"a": 5, "b": 2, "c": 1}
    assert [spark.read.parquet(f"{scratch}/changes/batch={i}").count() for i in range(4)] == [2, 1, 3, 1]
    write(spark.createDataFrame([("a", 9)], schema), 3)  # delivered again
    spark.createDataFrame([("z", 1)], schema).write.parquet(f"{scratch}/changes/batch=4")  # not finished
    assert now() == {"a": 5, "b": 2, "c": 1}


def test_a_single_batch_is_read_without_a_shuffle(spark, scratch, capsys):
    schema, keys = streams.WORD_COUNTS
    write = write_changes(scratch, schema, keys)
    write(spark.createDataFrame([("a", 1), (None, 2)], schema), 0)
    result = read_result(spark, scratch, schema, keys)
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert result.columns == ["word", "n"] and {r.word: r.n for r in result.collect()} == {"a": 1, None: 2}
    write(spark.createDataFrame([("a", 3)], schema), 1)
    assert {r.word: r.n for r in read_result(spark, scratch, schema, keys).collect()} == {"a": 3, None: 2}
