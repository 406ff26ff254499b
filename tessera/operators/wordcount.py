"""Word counts over lines of text, with mergeable per-file partial counts.

Counting is an ``explode`` of JVM-side tokens followed by a grouped count.  Spark aggregates each
input partition before the shuffle, so a very frequent word costs one shuffled row per partition, not
one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import fold_pieces, word_tokens


def tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``*keep, word``.  NULL lines hold no token."""
    return lines.select(*keep, F.explode(word_tokens(F.col("line"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Case-sensitive token counts: ``word, n``."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(lines: DataFrame, part_col: str) -> DataFrame:
    """Partial token counts per ``part_col`` (a file or another shard): ``part_col, word, n``."""
    return tokens(lines, (part_col,)).groupBy(part_col, "word").agg(F.count(F.lit(1)).alias("n"))


def merge_word_counts(partials: DataFrame) -> DataFrame:
    """Add partial count tables into totals: ``word, n``.  The result does not depend on the sharding."""
    return partials.groupBy("word").agg(F.sum("n").alias("n"))


def folded_word_count(lines: DataFrame) -> DataFrame:
    """Counts of lower-cased words split on runs of whitespace, ordered by word.

    Words are counted as written first, so each distinct one is lower-cased once."""
    pieces = lines.select(F.explode(fold_pieces(F.col("line"))).alias("piece"))
    raw = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    counts = raw.groupBy(F.lower("piece").alias("word")).agg(F.sum("n").alias("n"))
    return counts.orderBy("word")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word: ``rank, word, n``.

    The limit runs as a per-partition top-k followed by a merge of at most ``k`` rows per partition;
    the rank is numbered over those ``k`` rows only.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lower-cased words that mark out each file: ``file, rank, word, n, score``.

    A word's score is its count in the file times ln(files / files that hold the word), so a word found
    in every file scores 0.  Ties go by word.
    """
    pieces = lines.select("file", F.explode(fold_pieces(F.col("line"))).alias("piece"))
    raw = pieces.groupBy("file", "piece").agg(F.count(F.lit(1)).alias("n"))
    counts = raw.groupBy("file", F.lower("piece").alias("word")).agg(F.sum("n").alias("n"))
    holders = counts.groupBy("word").agg(F.count("file").alias("holders"))
    files = lines.agg(F.count_distinct("file")).scalar()
    scored = counts.join(holders, "word").withColumn("score", F.round(F.col("n") * F.log(files / F.col("holders")), 9))
    best_first = Window.partitionBy("file").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "file", "rank", "word", "n", "score")
