"""Choice of documents that resemble a target text, by importance resampling over hashed word runs.

Every run of up to ``max_words`` words falls into a bucket by its CRC-32.  Buckets that are fuller in the target
than in the corpus add weight to a document, and a Gumbel draw for each document turns the order by weight into a
sample without replacement.

A document is scanned once: its words are joined by single spaces, and the running CRC is kept before and after
each word.  The CRC of a run follows from two of these, since the earlier one, shifted by the length of the run,
cancels what came before it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import bounded_slices, work_folder, written
from tessera.llm.positional_index import words_of

POLYNOMIAL = 0xEDB88320


def _shift_tables(levels: int = 40) -> list[np.ndarray]:
    """For each k, four tables of 256 that shift a CRC by 2^k bytes, one for each of its own bytes."""
    def product(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(32, dtype=np.uint32)) & 1
        return np.bitwise_xor.reduce(np.where(bits, matrix, 0), axis=1).astype(np.uint32)

    one_bit = np.array([POLYNOMIAL, *(1 << np.arange(31))], np.uint32)
    matrix = one_bit
    for _ in range(3):
        matrix = product(matrix, matrix)
    places = [np.arange(256, dtype=np.uint32) << np.uint32(8 * byte) for byte in range(4)]
    tables = []
    for _ in range(levels):
        tables.append(np.stack([product(matrix, place) for place in places]))
        matrix = product(matrix, matrix)
    return tables


SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRCs as they stand after ``lengths`` further zero bytes, without the effect of the initial value."""
    crcs = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero((lengths >> k) & 1)
        old, table = crcs[at], SHIFTS[k]
        crcs[at] = table[0][old & 255] ^ table[1][(old >> 8) & 255] ^ table[2][(old >> 16) & 255] ^ table[3][old >> 24]
    return crcs


def run_crcs(words: list[bytes], max_words: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``max_words`` words, joined by single spaces."""
    if not words:
        return np.empty(0, np.uint32)
    joined = [word + b" " for word in words]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    before = np.fromiter(accumulate(joined, lambda crc, word: crc32(word, crc), initial=0), np.uint32, len(words) + 1)[:-1]
    after = np.fromiter(map(crc32, words, before.tolist()), np.uint32, len(words))
    return np.concatenate([after[n:] ^ shifted(before[:len(words) - n], ends[n:] - (ends - lengths)[:len(words) - n])
                           for n in range(min(max_words, len(words)))])


def bucket_counts(docs: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """Number of word runs of all texts in each bucket; the tasks add up their own rows first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in bounded_slices(batches):
            for text in batch.column("text").to_pylist():
                total += np.bincount(run_crcs(words_of(text), max_words) % buckets, minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    sums = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weight of each bucket in thousandths of a log unit, with one run added to every bucket."""
    size = len(corpus)
    n_corpus, n_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (n_corpus + size) / ((s + 1) * (n_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel(doc_id: int | None, seed: int) -> int:
    """A Gumbel draw in thousandths, fixed by the seed and the document's id."""
    part = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((part + 0.5) / 4294967296)))


def _weigh(gains: np.ndarray, max_words: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            n_words, features, weights, scores = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = words_of(text)
                found = run_crcs(words, max_words) % len(gains)
                n_words.append(len(words))
                features.append(len(found))
                weights.append(int(gains[found].sum()))
                scores.append(weights[-1] + gumbel(doc_id, seed))
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(values, pa.int64()) for values in (
                n_words, features, weights, scores)]], ["doc_id", "n_words", "n_features", "weight", "score"])
    return run


def ranked(rows: DataFrame, order: list, folder: str) -> DataFrame:
    """``rows`` with ``rank`` from 1 in the given order, without bringing them into one task.

    They are dealt out by ranges of the order and numbered within each; a sum over the ranges, one row for each
    partition, gives the first number of each.
    """
    dealt = written(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), f"{folder}/ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return dealt.join(F.broadcast(starts), "part").withColumn(
        "rank", F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy(*order))).drop("part", "start")


def resample(docs: DataFrame, target: DataFrame, percent: int, max_words: int = 2, buckets: int = 10_000,
             min_words: int = 20, seed: int = 0) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs``; ``rank`` is null unless it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, ties to the smaller ``doc_id``.  Null
    texts have no words.  Rows without an id share one Gumbel draw.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))
    weighed = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _weigh(gains, max_words, seed), "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")
    folder = work_folder(docs.sparkSession, "resampling")
    # Dealing by ranges reads its input twice, so the texts are weighed before.
    rows = written(weighed.withColumn("usable", F.col("n_words") >= min_words), f"{folder}/weighed")
    out = ranked(rows, [F.desc("usable"), F.desc("score"), F.asc("doc_id"), F.asc("n_features")], folder)
    drawn = F.floor(out.agg(F.count_if("usable")).scalar() * percent / 100)
    return out.select("doc_id", "n_features", "weight", "score",
                      F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint").alias("rank"))
