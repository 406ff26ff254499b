"""Word counts, case folding, line offsets and file selection against plain-Python versions."""

from __future__ import annotations

import re
from collections import Counter

from tessera.operators import lines as ln
from tessera.operators import wordcount as wc

# Made-up corpus lines with the awkward cases: null, empty and blank lines, tabs, CR, vertical tab,
# non-ASCII words, final sigma, dotted capital I and a repeated line.
LINES = [
    (1, "a.txt", 1, "The quick  brown\tfox"),
    (2, "a.txt", 2, None),
    (3, "a.txt", 3, ""),
    (4, "a.txt", 4, "   "),
    (5, "a.txt", 5, "THE the The\r"),
    (6, "b.txt", 1, "ΟΔΥΣΣΕΥΣ Σ ΣΑ.Σ"),
    (7, "b.txt", 2, "İstanbul café CAFÉ\x0bnaïve"),
    (8, "b.txt", 3, "The quick  brown\tfox"),
    (9, "c.txt", 1, "日本語 テキスト, punctuation! glued."),
]
SCHEMA = "line_id bigint, file string, line_no bigint, line string"


def test_word_count_matches_python(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    want = Counter(t for *_, line in LINES for t in re.split(r"[ \t\n\r\f]+", line or "") if t)
    assert {r.word: r.n for r in wc.word_count(df).collect()} == dict(want)


def test_merged_partials_equal_direct_counts(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    merged = wc.merge_word_counts(wc.word_count_by(df, "file"))
    assert sorted(merged.collect()) == sorted(wc.word_count(df).collect())


def test_folded_count_uses_full_unicode_lowercasing(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    want = Counter(p.lower() for *_, line in LINES
                   for p in re.split("[ \t\n\x0b\f\r]+", line or "") if p)
    rows = wc.folded_word_count(df).collect()
    assert {r.word: r.n for r in rows} == dict(want)
    assert [r.word for r in rows] == sorted(want)
    assert want["the"] == 5 and "οδυσσευς" in want


def test_top_words_orders_by_count(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    top = wc.top_words(wc.word_count(df), 2).collect()
    assert (top[0].word, top[0].n) == ("The", 3)
    assert top[1].n == 2


def test_line_offsets_two_level_sum(spark):
    rows = [(i, "f%d" % (i % 2), i // 2 + 1, ("λ" * (i % 5)) if i % 7 else None) for i in range(41)]
    df = spark.createDataFrame(rows, SCHEMA)
    want, seen = {}, {}
    for line_id, file, _, line in sorted(rows, key=lambda r: (r[1], r[2])):
        want[line_id] = seen.get(file, 0)
        seen[file] = seen.get(file, 0) + len((line or "").encode("utf-8")) + 1
    for block in (1, 3, 1 << 16):
        got = {r.line_id: r.offset for r in ln.line_offsets(df, block_lines=block).collect()}
        assert got == want


def test_file_selection_is_a_union_over_names(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    both = {r.line_id for r in ln.lines_of_files(df, ["a.txt", "c.txt", "a.txt", "nope"]).collect()}
    a = {r.line_id for r in ln.lines_of_files(df, ["a.txt"]).collect()}
    c = {r.line_id for r in ln.lines_of_files(df, ["c.txt"]).collect()}
    assert both == a | c == {1, 2, 3, 4, 5, 9}
    assert ln.lines_of_files(df, ["A.TXT", " a.txt"]).count() == 0
