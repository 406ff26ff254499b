"""Queries whose rows come in a defined order return them in that order."""

from __future__ import annotations

from tessera.plans import cars, cooccurrence, logs, stats, text


def test_count_by_cylinders_largest_first(spark, sf001):
    rows = cars.car_count_by_cyl(spark, sf001).collect()
    assert [(r.n, r.cyl) for r in rows] == sorted(((r.n, r.cyl) for r in rows),
                                                  key=lambda x: (-x[0], x[1]))


def test_station_order_is_text_order(spark, sf001):
    for frame in (stats.quake_mag_by_stations(spark, sf001), stats.quake_sample_stats(spark, sf001),
                  stats.quake_bootstrap(spark, sf001)):
        stations = [r.station for r in frame.collect()]
        assert stations == sorted(stations)


def test_second_and_third_item_order(spark, sf001):
    rows = cooccurrence.item_positions_sorted(spark, sf001).collect()
    keys = [(r.second, r.first) for r in rows]
    assert keys == sorted(keys, key=lambda k: k[0])
    for (s1, f1), (s2, f2) in zip(keys, keys[1:]):
        assert s1 < s2 or (s1 == s2 and f1 >= f2)


def test_folded_words_and_top_lists_are_ordered(spark, sf001):
    words = [r.word for r in text.word_count_folded(spark, sf001).collect()]
    assert words == sorted(words)
    top = text.top_words(spark, sf001).collect()
    assert [(-r.n, r.word) for r in top] == sorted((-r.n, r.word) for r in top)
    hosts = logs.top_hosts_by_avg_bytes(spark, sf001).collect()
    assert [r.avg_bytes for r in hosts] == sorted((r.avg_bytes for r in hosts), reverse=True)
    by_name = [r.host for r in logs.top_hosts_by_name(spark, sf001).collect()]
    assert by_name == sorted(by_name, reverse=True)
