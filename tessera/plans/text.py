"""Corpus queries: word counts, top words, offsets and file selection over ``corpus_lines``, and the lines of the
raw files in ``corpus_files``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import lines as ln
from tessera.operators import wordcount as wc
from tessera.sources.blocks import file_lines
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def _token_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that tokenising queries read."""
    return _lines(spark, folder).select("file", "line")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive token counts over all corpus lines."""
    return wc.word_count(_token_lines(spark, folder))


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file token counts, the mergeable partial tables."""
    return wc.word_count_by(_token_lines(spark, folder), "file")


def word_count_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Totals obtained by adding the per-file partial counts."""
    return wc.merge_word_counts(wc.word_count_by(_token_lines(spark, folder), "file"))


def word_count_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of lower-cased words, ordered by word."""
    return wc.folded_word_count(_token_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent case-sensitive tokens."""
    return wc.top_words(wc.word_count(_token_lines(spark, folder)), k)


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that mark out each file from the others."""
    return wc.file_keywords(_token_lines(spark, folder))


def line_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Byte offset of every corpus line within its file."""
    return ln.line_offsets(_lines(spark, folder))


def text_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the raw text files, with line number and byte offset."""
    return file_lines(read_table(spark, folder, "corpus_files"))


def text_scan_by_file(spark: SparkSession, folder: str, names: Iterable[str]) -> DataFrame:
    """Only the lines of the files named in ``names`` (exact, case-sensitive), tagged with their file
    name; a name that matches no file adds nothing."""
    return ln.lines_of_files(_lines(spark, folder), names).select("line_id", "file", "line_no", "line")


# Tokens of every line in DuckDB: runs of characters other than space, tab, LF, CR and form feed.
_TOKENS_CTE = r"""
tokens AS (
  SELECT file, unnest(list_filter(string_split_regex(coalesce(line, ''), '[ \t\n\r\f]+'),
                                  lambda x: x <> '')) AS word
  FROM corpus_lines)"""

WORD_COUNTS_SQL = "WITH " + _TOKENS_CTE + """
SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word"""

WORD_COUNTS_BY_FILE_SQL = "WITH " + _TOKENS_CTE + """
SELECT file, word, count(*)::BIGINT AS n FROM tokens GROUP BY file, word"""

TOP_20_WORDS_SQL = "WITH " + _TOKENS_CTE + """,
counts AS (SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 20"""

LINE_BYTE_OFFSETS_SQL = """
SELECT line_id, file, line_no,
       coalesce(sum(strlen(coalesce(line, '')) + 1) OVER (
         PARTITION BY file ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         0)::BIGINT AS offset
FROM corpus_lines"""
