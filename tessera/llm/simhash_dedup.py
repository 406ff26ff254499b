"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's word shingles have it set in their
64-bit hash.  All pairs of fingerprints within ``max_bits`` bits are found exactly:

* The 64 bits are cut into ``max_bits + 2`` pieces.  Two fingerprints within the distance agree on at least
  two whole pieces, so each fingerprint is filed under every pair of its pieces, and only fingerprints with
  an equal pair are compared.
* The fingerprints of one such key are sorted by their number of set bits and cut into tiles.  Tiles are
  compared with each other by exclusive-or and bit counts.  Two tiles whose bit counts lie further apart than
  the distance hold no match and are skipped.
* A key with more than ``CHUNK`` fingerprints is dealt out as pairs of chunks, each its own piece of work.

Equal fingerprints are compared once.  A comparison emits a spanning set of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import bounded_slices, returning_memory, work_folder, written
from tessera.llm.components import connected_components

HASH_SEED = 42
CHUNK = 16_384
TILE = 512


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text; a text shorter than a shingle counts as one, one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts[:len(words) - span].tolist(), ends[span:].tolist())], dtype=">u8")
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1)
        bits += part.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            marks = np.array([simhash((text or "").encode(), shingle_words)
                              for text in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "mark"])
    return run


def fingerprint_of(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text as a column; that of a null text is 0."""
    @F.pandas_udf("bigint")
    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash((text or "").encode(), shingle_words) for text in texts],
                                  dtype=np.uint64).view(np.int64))
    return marks(text)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, mark``: the fingerprint of each whole text, as the signed form of its 64 bits."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        returning_memory(_fingerprints(shingle_words)), "doc_id bigint, mark bigint")


def _pieces(count: int) -> list[tuple[int, int]]:
    """(shift, width) of ``count`` nearly equal pieces of 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _piece_keys(max_bits: int):
    """Array of (pair number, value of both pieces) as one bigint for each pair of pieces."""
    keys = []
    for number, ((s1, w1), (s2, w2)) in enumerate(combinations(_pieces(max_bits + 2), 2)):
        first = F.shiftrightunsigned("mark", s1).bitwiseAND((1 << w1) - 1)
        second = F.shiftrightunsigned("mark", s2).bitwiseAND((1 << w2) - 1)
        keys.append(F.shiftleft(F.shiftleft(F.lit(number).cast("bigint"), w1).bitwiseOR(first), w2).bitwiseOR(second))
    return F.array(*keys)


def tile_links(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``max_bits`` of each other among ``left``, or between ``left``
    and ``right``: each fingerprint is linked once to every tile that holds a match for it, and the matches
    within that tile are linked to each other through it."""
    def tiles(marks: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
        weight = np.bitwise_count(marks)
        order = np.argsort(weight, kind="stable")
        return [(marks[part], int(weight[part[0]]), int(weight[part[-1]]))
                for part in (order[i:i + TILE] for i in range(0, len(order), TILE))]

    own = tiles(left)
    other = own if right is None else tiles(right)
    sources, targets = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for i, (a, a_low, a_high) in enumerate(own):
        for b, b_low, b_high in other[i if right is None else 0:]:
            if b_low - a_high > max_bits or a_low - b_high > max_bits:
                continue
            near = np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits
            rows, columns = np.nonzero(near)
            if not len(rows) or (a is b and len(rows) == len(a)):
                continue
            # A spanning forest of the tile pair: grow labels over its matches, then link each to its root.
            label = np.arange(len(a) + len(b))
            u, v = rows, columns + len(a)
            if a is b:
                v = columns
            while True:
                least = np.minimum(label[u], label[v])
                grown = label.copy()
                np.minimum.at(grown, u, least)
                np.minimum.at(grown, v, least)
                grown = grown[grown]
                if np.array_equal(grown, label):
                    break
                label = grown
            both = np.concatenate((a, b))
            linked = np.flatnonzero(label != np.arange(len(label)))
            sources.append(both[linked])
            targets.append(both[label[linked]])
    return np.concatenate(sources), np.concatenate(targets)


def _compare(max_bits: int):
    """Compare the fingerprints of each (key, first, second) run of the sorted input."""
    def links(marks: np.ndarray, chunks: np.ndarray, first: int, second: int):
        if first == second:
            return tile_links(marks, None, max_bits)
        return tile_links(marks[chunks == first], marks[chunks == second], max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: np.ndarray | None = None
        names = ("key", "first", "second", "chunk", "mark")

        def emit(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            if not rows.shape[1]:
                return
            change = np.flatnonzero((np.diff(rows[:3], axis=1) != 0).any(axis=0)) + 1
            starts, stops = np.r_[0, change], np.r_[change, rows.shape[1]]
            marks = rows[4].view(np.uint64)
            pairs = np.flatnonzero(stops - starts == 2)
            a, b = marks[starts[pairs]], marks[starts[pairs] + 1]
            same = np.bitwise_count(a ^ b) <= max_bits
            sources, targets = [a[same]], [b[same]]
            for k in np.flatnonzero(stops - starts > 2).tolist():
                part = slice(starts[k], stops[k])
                u, v = links(marks[part], rows[3, part], rows[1, starts[k]], rows[2, starts[k]])
                sources.append(u)
                targets.append(v)
            u, v = np.concatenate(sources), np.concatenate(targets)
            if len(u):
                yield pa.record_batch([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in names])
            rows = rows if held is None else np.concatenate((held, rows), axis=1)
            last = np.flatnonzero((rows[:3] != rows[:3, -1:]).any(axis=0))
            cut = int(last[-1]) + 1 if len(last) else 0
            yield from emit(np.ascontiguousarray(rows[:, :cut]))
            held = rows[:, cut:]
        if held is not None:
            yield from emit(np.ascontiguousarray(held))
    return run


def near_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that connect every two fingerprints of column ``mark`` within ``max_bits`` bits.

    ``marks`` holds each fingerprint once.  A key's fingerprints are dealt into as many chunks as keep each
    under ``CHUNK`` rows, and every pair of chunks is compared in one place.
    """
    filed = marks.select("mark", F.explode(_piece_keys(max_bits)).alias("key"))
    large = filed.groupBy("key").count().where(F.col("count") > CHUNK).select(
        "key", F.ceil(F.col("count") / (CHUNK // 2)).cast("int").alias("chunks"))
    dealt = filed.join(large, "key", "left").select(
        "key", "mark", F.coalesce("chunks", F.lit(1)).alias("chunks"),
        F.pmod(F.xxhash64("mark"), F.coalesce("chunks", F.lit(1)).cast("bigint")).cast("int").alias("chunk"))
    work = dealt.select("key", "mark", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")) \
        .select("key", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"),
                "chunk", "mark")
    ordered = work.repartition("key", "first", "second").sortWithinPartitions("key", "first", "second")
    return ordered.mapInArrow(returning_memory(_compare(max_bits)), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, mark, component_id, component`` for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and ``component_id`` is
    the smallest doc_id that can be reached over such links.  Null and empty texts have fingerprint 0 and are
    linked like any other.  Rows without a doc_id get their group's id too but never name a group, unless all
    its rows lack one; then the id is null.  ``component`` tells groups apart that share an id, because rows with
    the same doc_id hold different texts.
    """
    folder = work_folder(docs.sparkSession, "near-duplicates")
    marked = written(fingerprints(docs, shingle_words), f"{folder}/marks")
    distinct = written(marked.groupBy("mark").agg(F.min("doc_id").alias("least")), f"{folder}/distinct")
    grouped = connected_components(near_links(distinct.select("mark"), max_bits), folder)
    named = distinct.join(grouped.withColumnRenamed("node", "mark"), "mark", "left").withColumn(
        "component", F.coalesce("component", "mark"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(named.join(ids, "component").select("mark", "component_id", "component"), "mark").select(
        "doc_id", "mark", "component_id", "component")
