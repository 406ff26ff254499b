"""Removal of passages that an earlier document already holds, found by sorting suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller id.

Sorting all suffixes of a corpus would move ``length`` bytes for each byte of text.  Two things keep it small:

* Suffixes are dealt out by anchors.  The anchor of a string is its least 16-byte gram in hash order, so equal
  strings have equal anchors, and neighbouring strings mostly share one.  All strings of one anchor occurrence
  travel together as one context of at most ``2 * length - 16`` bytes.
* A first exchange of 32-bit anchor hashes tells which anchors occur in more than one document.  Only their
  contexts are sent, once for each batch of documents, however often a batch repeats them.

Each bucket of anchors sorts the suffixes of its distinct contexts (``suffix_order``), finds the smallest
document of each group of equal strings, and returns the byte ranges that other documents lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import bounded_slices, work_folder, written
from tessera.llm.suffix_order import sort_suffixes

LENGTH = 50
GRAM = 16
BATCH_BYTES = 4 << 20
PIECE = 1 << 20
LEAST_BUCKETS = 48

_PLACE_BITS = np.uint64(22)
_PLACE_MASK = np.uint64((1 << 22) - 1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a batch as one compressed block of bytes."""
    number = TaskContext.get().partitionId() << 32
    for batch in bounded_slices(batches, max_bytes=BATCH_BYTES):
        texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
        ids = np.array([-1 if i is None else i for i in batch.column("doc_id").to_pylist()], np.int64)
        yield pa.record_batch([
            pa.array([number], pa.int64()), pa.array([ids.tobytes()]),
            pa.array([np.array(batch.column("doc_id").is_null()).tobytes()]),
            pa.array([np.array(list(map(len, texts)), np.int64).tobytes()]),
            pa.array([zstandard.ZstdCompressor(level=3).compress(b"".join(texts))])],
            ["batch", "ids", "nulls", "sizes", "data"])
        number += 1


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)


def anchors(text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last start of each run of strings with a common anchor.

    ``text`` holds documents of the given sizes in a row.  Strings do not cross documents.
    """
    ends = np.cumsum(sizes)
    hashes, firsts, lasts = [], [], []
    for start in range(0, max(0, len(text) - length + 1), PIECE):
        part = np.ascontiguousarray(text[start:start + PIECE + length - 1])
        words = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))
        least = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
        least ^= least >> np.uint64(32)
        least += words[8:]
        least *= np.uint64(0xC2B2AE3D27D4EB4F)
        least ^= least >> np.uint64(29)
        least *= np.uint64(0x9E3779B97F4A7C15)
        least &= ~_PLACE_MASK
        least |= np.arange(len(least), dtype=np.uint64)
        span, wanted = 1, length - GRAM + 1
        while 2 * span <= wanted:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if wanted > span:
            least = np.minimum(least[:span - wanted], least[wanted - span:])
        # Starts near the end of a document have no whole string left in it.
        edge = np.zeros(len(least) + 1, np.int32)
        bad_from = np.clip(np.maximum(ends - length + 1, ends - sizes) - start, 0, len(least))
        np.add.at(edge, bad_from, 1)
        np.add.at(edge, np.clip(ends - start, 0, len(least)), -1)
        places = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
        if not len(places):
            continue
        chosen = least[places]
        cut = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        hashes.append(chosen[cut] >> _PLACE_BITS)
        firsts.append(places[cut] + start)
        lasts.append(places[np.append(cut[1:], len(places)) - 1] + start)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    # The least grams have low hashes; mixed once more they fall evenly into buckets.
    spread = np.concatenate(hashes) * np.uint64(0x9E3779B97F4A7C15)
    return (spread ^ spread >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F) >> _PLACE_BITS, \
        np.concatenate(firsts), np.concatenate(lasts)


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and 32-bit name within the bucket of each anchor hash."""
    return hashes * np.uint64(buckets) >> np.uint64(42), hashes & np.uint64(0xFFFFFFFF)


def _names(hashes: np.ndarray, docs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (bucket, name) keys, whether each occurs in several documents, and each anchor's key number."""
    bucket, name = _by_bucket(hashes, buckets)
    keys, number = np.unique(bucket << np.uint64(32) | name, return_inverse=True)
    low, high = np.full(len(keys), len(docs) + 1 << 32), np.full(len(keys), -1)
    np.minimum.at(low, number, docs)
    np.maximum.at(high, number, docs)
    return keys, high > low, number


def _doc_numbers(ids: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place its document's number in the batch, and a number that equal ids share."""
    doc = np.searchsorted(np.cumsum(sizes), places, "right")
    return doc, np.unique(ids, return_inverse=True)[1][doc]


def _census(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes, ids = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["ids"], np.int64)
                hashes, firsts, _ = anchors(_unpack(row["data"]), sizes, length)
                keys, several, _ = _names(hashes, _doc_numbers(ids, sizes, firsts)[1], buckets)
                bucket = (keys >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                used = np.flatnonzero(np.diff(cuts))
                yield pa.record_batch([
                    pa.array(used, pa.int32()), pa.array([row["batch"]] * len(used), pa.int64()),
                    pa.array([keys[cuts[b]:cuts[b + 1]].astype(np.uint32).tobytes() for b in used], pa.binary()),
                    pa.array([np.packbits(several[cuts[b]:cuts[b + 1]]).tobytes() for b in used], pa.binary())],
                    ["bucket", "batch", "names", "several"])
    return run


def _shared(table: pa.Table) -> pa.Table:
    """For each batch, which of its anchors in this bucket occur in more than one document."""
    names = [np.frombuffer(blob, np.uint32) for blob in table.column("names").to_pylist()]
    several = [np.unpackbits(np.frombuffer(blob, np.uint8), count=len(own)).astype(bool)
               for blob, own in zip(table.column("several").to_pylist(), names)]
    every = np.sort(np.concatenate(names))
    found = np.union1d(every[1:][every[1:] == every[:-1]],
                       np.concatenate([own[flags] for own, flags in zip(names, several)]))
    return pa.table({"batch": table.column("batch"), "bucket": table.column("bucket"),
                     "shared": pa.array([np.packbits(np.isin(own, found, assume_unique=True)).tobytes()
                                         for own in names], pa.binary())})


def _contexts(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, sizes = _unpack(row["data"]), np.frombuffer(row["sizes"], np.int64)
                hashes, firsts, lasts = anchors(text, sizes, length)
                ids = np.frombuffer(row["ids"], np.int64)
                doc, same = _doc_numbers(ids, sizes, firsts)
                keys, _, number = _names(hashes, same, buckets)
                bucket = (keys >> np.uint64(32)).astype(np.int64)
                flags = np.zeros(len(keys), bool)
                for part in row["parts"]:
                    a, b = np.searchsorted(bucket, (part["bucket"], part["bucket"] + 1))
                    flags[a:b] = np.unpackbits(np.frombuffer(part["shared"], np.uint8), count=b - a)
                use = np.flatnonzero(flags[number])
                home = bucket[number[use]]
                use, home = use[np.argsort(home, kind="stable")], np.sort(home)
                cuts = np.searchsorted(home, np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(cuts)):
                    own = use[cuts[b]:cuts[b + 1]]
                    first, size = firsts[own], lasts[own] - firsts[own] + length
                    _, kept, which = np.unique(_marks(text, first, size), return_index=True, return_inverse=True)
                    place = _ranges(first[kept], size[kept])
                    used, holder = np.unique(doc[own], return_inverse=True)
                    yield pa.record_batch([
                        pa.array([b], pa.int32()), pa.array([row["batch"]], pa.int64()), pa.array([ids[used].tobytes()]),
                        pa.array([zstandard.ZstdCompressor(level=3).compress(text[place].tobytes())]),
                        pa.array([size[kept].astype(np.uint16).tobytes()]), pa.array([which.astype(np.uint32).tobytes()]),
                        pa.array([holder.astype(np.uint32).tobytes()]), pa.array([first.astype(np.uint32).tobytes()])],
                        ["bucket", "batch", "ids", "data", "sizes", "which", "docs", "starts"])
    return run


def _marks(text: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hash of each range of ``text`` (8 bytes at least)."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    mark = sizes.astype(np.uint64)
    for depth in range(0, int(sizes.max(initial=0)), 8):
        mark = (mark ^ words[firsts + np.minimum(depth, sizes - 8)]) * np.uint64(0xD6E8FEB86659FD93)
        mark ^= mark >> np.uint64(32)
    return mark


def _ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``firsts`` and have ``sizes`` members."""
    return np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)


def _lost(length: int):
    """Byte ranges that each batch loses to documents with smaller ids, from the contexts of one bucket."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        texts = [_unpack(row["data"]) for row in rows]
        sizes = [np.frombuffer(row["sizes"], np.uint16).astype(np.int64) for row in rows]
        text, size = np.concatenate([*texts, np.zeros(8, np.uint8)]), np.concatenate(sizes)
        base = np.cumsum([0, *map(len, sizes)])
        context = np.concatenate([np.frombuffer(row["which"], np.uint32) + b for row, b in zip(rows, base)])
        ids = np.concatenate([np.frombuffer(row["ids"], np.int64)[np.frombuffer(row["docs"], np.uint32)] for row in rows])
        least = np.full(len(size), np.iinfo(np.int64).max)
        np.minimum.at(least, context, ids)
        begin = np.cumsum(size) - size
        # Contexts that several batches hold are sorted once.
        _, kept, merged = np.unique(_marks(text, begin, size), return_index=True, return_inverse=True)
        low = np.full(len(kept), np.iinfo(np.int64).max)
        np.minimum.at(low, merged, least)
        strings = size[kept] - length + 1
        owner = np.repeat(np.arange(len(kept)), strings)
        starts = _ranges(begin[kept], strings)
        order, new = sort_suffixes(text, starts, length)
        heads = np.flatnonzero(new)
        smallest = np.empty(len(starts), np.int64)
        smallest[order] = np.repeat(np.minimum.reduceat(low[owner[order]], heads), np.diff(np.append(heads, len(order))))
        # Any two strings of a context overlap, so the first and the last one lost bound a single range.
        widest = length - GRAM + 1
        grid = np.full((len(kept), widest), np.iinfo(np.int64).max)
        grid[owner, starts - begin[kept][owner]] = smallest
        out, at = [], 0
        for row in rows:
            first = np.frombuffer(row["starts"], np.uint32).astype(np.int64)
            part = slice(at, at + len(first))
            at += len(first)
            gone = [np.empty((0, 2), np.uint32)]
            for i in range(0, len(first), 1 << 16):
                lost = grid[merged[context[part][i:i + (1 << 16)]]] < ids[part][i:i + (1 << 16), None]
                some = np.flatnonzero(lost.any(axis=1))
                left, right = lost[some].argmax(axis=1), widest - 1 - lost[some][:, ::-1].argmax(axis=1)
                gone.append(np.stack((first[i + some] + left, first[i + some] + right + length), axis=1).astype(np.uint32))
            out.append(_joined(np.concatenate(gone)).tobytes())
        return pa.table({"batch": table.column("batch"), "ranges": pa.array(out, pa.binary())})
    return run


def _joined(ranges: np.ndarray) -> np.ndarray:
    """Sorted ranges, without those that lie in others."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1]) if len(ranges) else ranges[:, 1]
    return ranges[np.concatenate(([True], ranges[1:, 1] > reach[:-1]))[:len(ranges)]]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            text, sizes = _unpack(row["data"]), np.frombuffer(row["sizes"], np.int64)
            edge = np.zeros(len(text) + 1, np.int32)
            for blob in row["ranges"] or []:
                ranges = np.frombuffer(blob, np.uint32).reshape(-1, 2)
                np.add.at(edge, ranges[:, 0], 1)
                np.add.at(edge, ranges[:, 1], -1)
            gone = np.cumsum(edge[:-1]) > 0
            ends = np.cumsum(sizes)
            starts = ends - sizes
            opens = gone & ~np.concatenate(([False], gone[:-1]))
            opens[starts[sizes > 0]] |= gone[starts[sizes > 0]]
            removed = np.concatenate(([0], np.cumsum(gone)))
            spans = np.concatenate(([0], np.cumsum(opens)))
            kept = text[~gone].tobytes()
            left = np.arange(len(text) + 1) - removed
            ids = pa.array(np.frombuffer(row["ids"], np.int64), mask=np.frombuffer(row["nulls"], np.bool_))
            out = pa.record_batch([
                ids, pa.array(sizes), pa.array(removed[ends] - removed[starts]), pa.array(spans[ends] - spans[starts]),
                pa.array([kept[a:b] for a, b in zip(left[starts].tolist(), left[ends].tolist())], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            yield out


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``kept`` is the rest of the UTF-8 text as bytes, since a cut may fall inside a character; ``n_spans``
    counts the maximal runs removed.  All texts are compared as they came in.  Null and empty texts have no
    bytes.  Rows that repeat a doc_id lose nothing to each other.  Rows without one take part with the
    smallest id of all.
    """
    folder = work_folder(docs.sparkSession, "passages")
    packed = written(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _pack, "batch bigint, ids binary, nulls binary, sizes binary, data binary"), f"{folder}/packed")
    buckets = min(1 << 20, max(LEAST_BUCKETS, packed.count() // 2))
    census = packed.mapInArrow(_census(length, buckets), "bucket int, batch bigint, names binary, several binary")
    shared = census.groupBy("bucket").applyInArrow(_shared, "batch bigint, bucket int, shared binary")
    answers = shared.groupBy("batch").agg(F.collect_list(F.struct("bucket", "shared")).alias("parts"))
    contexts = packed.join(answers, "batch").mapInArrow(_contexts(length, buckets), (
        "bucket int, batch bigint, ids binary, data binary, sizes binary, which binary, docs binary, starts binary"))
    lost = contexts.groupBy("bucket").applyInArrow(_lost(length), "batch bigint, ranges binary")
    ranges = lost.groupBy("batch").agg(F.collect_list("ranges").alias("ranges"))
    return packed.join(ranges, "batch", "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
