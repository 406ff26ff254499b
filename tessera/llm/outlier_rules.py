"""Quality rules: fixed limits on length and repetition, and robust outlier detection for everything else.

Each document gives a vector of transformed statistics (word length, symbols, capitals, digits, repeated
words, distinct words).  For each language and source the centre and scatter of the bulk of its documents are
estimated by the minimum covariance determinant: starting from medians, the three quarters of the rows that
lie closest are kept, their mean and covariance are taken, and this is repeated.  A document whose Mahalanobis
distance from its group exceeds the limit is rejected.  All estimates are aggregates over all rows; only one
row of sums for each group is ever handled outside of them.

A language and source with fewer than ``MIN_GROUP`` documents uses the estimate of its language, and a small
language that of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import bounded_slices, returning_memory, work_folder, written

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_GROUP = 200
KEPT_SHARE = 0.75
STEPS = 4
MAX_DISTANCE = 7.0

FEATURES = ("v_length", "v_symbols", "v_capitals", "v_digits", "v_repeats", "v_distinct")
# The least standard deviation assumed for each feature, so that a constant one does not reject every change.
LEAST_SPREAD = (0.05, 0.06, 0.06, 0.05, 0.06, 0.06)

_BLANK, _SYMBOL, _CAPITAL, _DIGIT, _TRAIL = 1, 2, 4, 8, 16
_CLASS = np.zeros(256, np.uint8)
_CLASS[[32, *range(9, 14)]] = _BLANK
_CLASS[[ord(c) for c in "#*$%&|<>"]] = _SYMBOL
_CLASS[[ord(c) for c in "!?@^~_=+{}[]\\/"]] = 32
_CLASS[65:91] = _CAPITAL
_CLASS[48:58] = _DIGIT
_CLASS[128:192] = _TRAIL


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Number of words inside runs of ``window`` words that occur at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    order = np.argsort(runs)
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += twice
    edge[window:] -= twice
    return int((np.cumsum(edge) > 0).sum())


def text_statistics(text: str | None) -> tuple:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and the feature vector of a text."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return (0, 0, 0, 0, 0, *[0.0] * len(FEATURES))
    kinds = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=33)
    chars = len(data) - int(kinds[_BLANK]) - int(kinds[_TRAIL])
    lines = data.split(b"\n")
    repeated_lines = 0
    if len(lines) > 1 and len(set(lines)) < len(lines):
        seen = set()
        for line in lines:
            if line in seen:
                repeated_lines += bool(line.strip())
            seen.add(line)
    repeats = repeated_words(words)

    def share(count: float, of: int) -> float:
        # The arc sine makes the sampling error of a share about equal everywhere; the prior calms short texts.
        return float(np.arcsin(np.sqrt((count + 0.5) / (of + 20))))

    sample = min(n, 200)
    # The last window ends with the text, so that every word is in one.
    starts = [*range(0, n - sample, sample), n - sample]
    distinct = np.mean([len(set(words[i:i + sample])) for i in starts])
    return (n, chars, int(kinds[_SYMBOL]), repeated_lines, repeats,
            float(np.log((chars + 100) / (n + 20))), share(kinds[_SYMBOL] + kinds[32], chars),
            share(kinds[_CAPITAL], chars), share(kinds[_DIGIT], chars), share(repeats, n),
            float(np.log((distinct + 5) / (sample ** 0.9 + 5))))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches):
        columns = list(zip(*map(text_statistics, batch.column("text").to_pylist())))
        arrays = [pa.array(column, pa.int64() if i < len(_COUNTS) else pa.float64()) for i, column in enumerate(columns)]
        yield pa.record_batch([batch.column("lang"), batch.column("source"), batch.column("doc_id"), *arrays],
                              ["lang", "source", "doc_id", *_COUNTS, *FEATURES])


def _distance(d: int):
    """Squared Mahalanobis distance of the feature columns from columns ``centre`` and ``precision``."""
    gaps = [F.col(name) - F.col("centre")[i] for i, name in enumerate(FEATURES)]
    terms = [gaps[i] * gaps[j] * F.col("precision")[i * d + j] * (1 if i == j else 2)
             for i in range(d) for j in range(i, d)]
    return reduce(lambda a, b: a + b, terms)


def _scatter(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums."""
    d = len(FEATURES)
    upper = np.triu_indices(d)
    for frame in frames:
        out = []
        for row in frame.itertuples(index=False):
            centre = np.array(row.sums) / row.n
            cov = np.zeros((d, d))
            cov[upper] = np.array(row.products) / row.n
            cov = cov + cov.T - np.diag(np.diag(cov)) - np.outer(centre, centre)
            # Rows cut at three quarters scatter less than all rows would, here by about this factor.
            cov = cov * 1.6 + np.diag(np.square(LEAST_SPREAD))
            out.append((row.group, centre.tolist(), np.linalg.inv(cov).ravel().tolist()))
        yield pd.DataFrame(out, columns=["group", "centre", "precision"])


def robust_scatter(rows: DataFrame, folder: str) -> DataFrame:
    """``group, centre, precision``: minimum-covariance-determinant estimates of the feature columns."""
    d, schema = len(FEATURES), "group string, centre array<double>, precision array<double>"
    spread = [F.greatest(F.lit(least), 0.74 * (F.percentile_approx(name, 0.75) - F.percentile_approx(name, 0.25)))
              for name, least in zip(FEATURES, LEAST_SPREAD)]
    start = rows.groupBy("group").agg(F.array(*[F.percentile_approx(name, 0.5) for name in FEATURES]).alias("centre"),
                                      F.array(*spread).alias("spread"))
    current = written(start.select("group", "centre", F.array(*[
        1 / F.pow(F.col("spread")[i], 2) if i == j else F.lit(0.0) for i in range(d) for j in range(d)])
        .alias("precision")), f"{folder}/scatter-0")
    pairs = list(combinations_with_replacement(FEATURES, 2))
    for step in range(1, STEPS + 1):
        measured = rows.join(current, "group").select("group", *FEATURES, _distance(d).alias("distance"))
        cut = measured.groupBy("group").agg(F.percentile_approx("distance", KEPT_SHARE).alias("cut"))
        sums = measured.join(cut, "group").where("distance <= cut").groupBy("group").agg(
            F.count("distance").alias("n"), F.array(*[F.sum(name) for name in FEATURES]).alias("sums"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products"))
        current = written(sums.mapInPandas(_scatter, schema), f"{folder}/scatter-{step}")
    return current


def judge(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id, text, lang, source``): ``doc_id``, the counts,
    ``base_failed``, ``distance`` from the document's group and ``kept``.

    Texts under 20 words, or with over 30 % of the words in repeated runs, fail the fixed limits and take no part
    in the estimates; null and empty texts are among them.  Null languages and sources form groups of their own.
    """
    folder = work_folder(docs.sparkSession, "quality-rules")
    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    stats = written(found.mapInArrow(returning_memory(_statistics), ", ".join(
        ["lang string, source string, doc_id bigint", *[f"{name} bigint" for name in _COUNTS],
         *[f"{name} double" for name in FEATURES]])), f"{folder}/statistics")
    stats = stats.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    sizes = stats.where("not base_failed").groupBy("lang", "source").agg(F.count("lang").alias("n"))
    by_lang = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    groups = stats.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(
        by_lang, "lang", "left").select("lang", "source", F.when(F.col("n") >= MIN_GROUP, F.to_json(F.array(
            "lang", "source"))).when(F.col("n_lang") >= MIN_GROUP, F.to_json(F.array("lang")))
        .otherwise("[]").alias("group"))
    grouped = stats.join(written(groups, f"{folder}/groups"), ["lang", "source"])
    # A language's estimate uses all its documents, also those of sources that have their own.
    levels = stats.where("not base_failed").select(*FEATURES, F.explode(F.array(
        F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]"))).alias("group"))
    needed = grouped.select("group").distinct()
    scatter = robust_scatter(levels.join(needed, "group", "left_semi"), folder)
    return grouped.join(scatter, "group", "left").select(
        "doc_id", *_COUNTS, "base_failed",
        F.sqrt(F.greatest(F.lit(0.0), _distance(len(FEATURES)))).alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance))
