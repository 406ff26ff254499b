"""Removal of lines that many documents share, kept incremental and reversible.

A line's key is a 128-bit digest of the line, stripped and with A-Z lower-cased.  ``LineIndex`` keeps three
tables in its folder:

* ``postings``: the exact (key, doc_id) pairs of every inserted document, and the ids deleted since;
* ``counts``: the exact reference counts, one row (key, n_docs, last_doc) for each change of a key.  The
  row of the latest generation holds;
* ``filters``: cuckoo filters for each shard of the key space (more shards as the index grows), with one entry for each key that has a count;
  a shard whose filter has filled up gets another one.  All filters have the same size, so keys that share an
  entry in one share it in all, and it does not matter from which of them a deletion takes it.

An arriving key that its shard's filter does not know is new, so its count stands alone.  Only keys that
the filter knows are looked up in the stored counts; those that it took for known by mistake get an entry of
their own then.  Deleting documents recounts the keys they held, and
keys left without a document leave the filter as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import bounded_slices, returning_memory, written
from tessera.llm.cuckoo import CuckooFilter

MIN_CHARS = 20
MIN_DOCS = 3
KEYS_PER_SHARD = 250_000

_COUNTS = "shard int, key binary, n_docs bigint, last_doc bigint, generation int"
_ADMITTED = "shard int, key binary, n_docs bigint, last_doc bigint, known boolean, filters array<binary>"


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """Digest of a UTF-8 line without outer white space and case; None when it is under ``min_chars``."""
    folded = line.strip().lower()
    if len(folded) < min_chars:
        return None
    if len(folded) < 4 * min_chars and len(folded.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(folded, digest_size=16).digest()


def _document_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if doc_id is None or not text:
                    continue
                own = {line_key(line, min_chars) for line in text.encode().split(b"\n")}
                own.discard(None)
                ids += [doc_id] * len(own)
                keys += own
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])
    return run


def _mark(key: bytes) -> int:
    return int.from_bytes(key[:8], "little")


def _members(filters: pa.Table) -> list[CuckooFilter]:
    return [CuckooFilter.from_bytes(data) for data in filters.column("filters")[0].as_py()] if filters.num_rows else []


def _add(members: list[CuckooFilter], marks: list[int]) -> None:
    room = members[-1].room() if members else 0
    for mark in marks:
        if room <= 0:
            members.append(CuckooFilter.sized_for(2 * KEYS_PER_SHARD))
            room = members[-1].room()
        members[-1].insert(mark)
        room -= 1


def _admit(_: tuple, keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Tell a shard's new keys from those its filter knows, and add the new ones to the filter."""
    shard = (keys if keys.num_rows else filters).column("shard")[0].as_py()
    marks = [_mark(key) for key in keys.column("key").to_pylist()]
    members = _members(filters)
    known = [any(part.contains(mark) for part in members) for mark in marks]
    _add(members, [mark for mark, present in zip(marks, known) if not present])
    n = keys.num_rows
    return pa.table({
        "shard": pa.array([shard] * (n + 1), pa.int32()),
        "key": pa.array([*keys.column("key").to_pylist(), None], pa.binary()),
        "n_docs": pa.array([*keys.column("n_docs").to_pylist(), None], pa.int64()),
        "last_doc": pa.array([*keys.column("last_doc").to_pylist(), None], pa.int64()),
        "known": pa.array([*known, None], pa.bool_()),
        "filters": pa.array([None] * n + [[part.to_bytes() for part in members]], pa.list_(pa.binary()))})


def _remember(_: tuple, keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Add an entry for each key to a shard's filters."""
    shard = (keys if keys.num_rows else filters).column("shard")[0].as_py()
    members = _members(filters)
    _add(members, [_mark(key) for key in keys.column("key").to_pylist()])
    return pa.table({"shard": pa.array([shard], pa.int32()),
                     "filters": pa.array([[part.to_bytes() for part in members]], pa.list_(pa.binary()))})


def _forget(_: tuple, keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Take keys without documents out of a shard's filter."""
    shard = filters.column("shard")[0].as_py()
    members = _members(filters)
    for key in keys.column("key").to_pylist():
        any(part.delete(_mark(key)) for part in members)
    return pa.table({"shard": pa.array([shard], pa.int32()),
                     "filters": pa.array([[part.to_bytes() for part in members]], pa.list_(pa.binary()))})


class LineIndex:
    """Which documents hold which lines, open to later insertions and deletions.

    ``folder`` must be shared by all executors.  Document ids are inserted once; inserting an id again
    needs its deletion first.  Rows without an id hold no lines here.
    """

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = MIN_CHARS):
        self.spark, self.folder, self.min_chars = spark, folder.rstrip("/"), min_chars
        self.generation, self.shards, self.size = 0, 0, 0
        self._postings: DataFrame | None = None
        self._counts: DataFrame | None = None
        self._filters: DataFrame | None = None

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

    def _split(self, shards: int, at: str) -> None:
        """Deal the keys into more shards, with new filters made from the counts."""
        self.shards = shards
        none = self.spark.createDataFrame([], "shard int, filters array<binary>")
        self._filters = written(self._latest().select(self._shard(), "key").groupBy("shard").cogroup(
            none.groupBy("shard")).applyInArrow(_remember, "shard int, filters array<binary>"), at)

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of ``docs``."""
        self.generation += 1
        at = f"{self.folder}/{self.generation:05d}"
        found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            returning_memory(_document_keys(self.min_chars)), "key binary, doc_id bigint")
        arriving = written(found.distinct(), f"{at}/postings")
        self.size += arriving.count()
        needed = 1 + self.size // KEYS_PER_SHARD
        if not self.shards:
            self.shards = needed
        elif needed >= 2 * self.shards:
            self._split(needed, f"{at}/split")
        counts = arriving.groupBy("key").agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        stored = self._filters if self._filters is not None \
            else self.spark.createDataFrame([], "shard int, filters array<binary>")
        admitted = written(
            counts.select(self._shard(), "key", "n_docs", "last_doc").groupBy("shard")
            .cogroup(stored.groupBy("shard")).applyInArrow(_admit, _ADMITTED), f"{at}/admitted")
        self._filters = admitted.where("filters is not null").select("shard", "filters")
        columns = ["shard", "key", "n_docs", "last_doc", F.lit(self.generation).alias("generation")]
        fresh = admitted.where("key is not null and not known").select(*columns)
        if self._counts is None:
            # Keys of one insertion that share a fingerprint are told apart by the full key.
            self._counts = admitted.where("key is not null").select(*columns)
            self._postings = arriving
            return
        earlier = self._latest().select("key", F.col("n_docs").alias("n_before"), F.col("last_doc").alias("last_before"))
        merged = admitted.where("known").join(earlier, "key", "left").select(
            "shard", "key", (F.col("n_docs") + F.coalesce("n_before", F.lit(0))).alias("n_docs"),
            F.greatest("last_doc", "last_before").alias("last_doc"), F.lit(self.generation).alias("generation"),
            F.col("n_before").isNull().alias("mistaken"))
        merged = written(merged, f"{at}/merged")
        mistaken = merged.where("mistaken").select("shard", "key")
        if not mistaken.isEmpty():
            self._filters = written(
                mistaken.groupBy("shard").cogroup(self._filters.groupBy("shard"))
                .applyInArrow(_remember, "shard int, filters array<binary>"), f"{at}/filters")
        self._counts = self._counts.unionByName(fresh).unionByName(merged.drop("mistaken"))
        self._postings = self._postings.unionByName(arriving)

    def delete(self, doc_ids: DataFrame) -> None:
        """Undo the insertion of the documents in column ``doc_id``."""
        if self._postings is None:
            return
        self.generation += 1
        at = f"{self.folder}/{self.generation:05d}"
        gone = doc_ids.select(F.col("doc_id").cast("bigint")).distinct()
        touched = self._postings.join(gone, "doc_id", "left_semi").select("key").distinct()
        self._postings = written(self._postings.join(gone, "doc_id", "left_anti"), f"{at}/postings")
        recount = touched.join(self._postings, "key", "left").groupBy("key").agg(
            F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        recount = written(recount.select(self._shard(), "key", "n_docs", "last_doc",
                                         F.lit(self.generation).alias("generation")), f"{at}/counts")
        self._counts = self._counts.unionByName(recount)
        self._filters = written(
            recount.where("n_docs = 0").select("shard", "key").groupBy("shard")
            .cogroup(self._filters.groupBy("shard")).applyInArrow(_forget, "shard int, filters array<binary>"),
            f"{at}/filters")

    def _latest(self) -> DataFrame:
        if self.generation == 1:
            return self._counts.select("key", "n_docs", "last_doc")
        return self._counts.groupBy("key").agg(
            F.max_by(F.struct("n_docs", "last_doc"), "generation").alias("now")).select(
            "key", "now.n_docs", "now.last_doc").where("n_docs > 0")

    def repeated(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """``key, n_docs, last_doc`` of the lines that at least ``min_docs`` documents hold."""
        return self._latest().where(F.col("n_docs") >= min_docs)

    def surplus(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """``doc_id, surplus``: for each document the keys of the lines that a later document keeps."""
        return (self._postings.join(self.repeated(min_docs), "key").where("doc_id != last_doc")
                .groupBy("doc_id").agg(F.collect_list("key").alias("surplus")))


def _rewrite(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            texts, lines, dropped = [], [], []
            for text, surplus in zip(batch.column("text").to_pylist(), batch.column("surplus").to_pylist()):
                parts = (text or "").encode().split(b"\n")
                kept = parts
                if surplus:
                    gone = set(surplus)
                    kept = [line for line in parts if line_key(line, min_chars) not in gone]
                texts.append(b"\n".join(kept).decode())
                lines.append(len(parts))
                dropped.append(len(parts) - len(kept))
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("text", "surplus")]
            names = [name for name in batch.schema.names if name not in ("text", "surplus")]
            yield pa.record_batch([*rest, pa.array(texts, pa.string()), pa.array(lines, pa.int64()),
                                   pa.array(dropped, pa.int64())], [*names, "text", "n_lines", "n_dropped"])
    return run


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS,
                        carry: Sequence[str] = ()) -> DataFrame:
    """Documents without the lines that ``min_docs`` documents share; the largest doc_id keeps them.

    Returns ``doc_id``, the columns of ``docs`` named in ``carry``, ``text``, ``n_lines`` (before) and
    ``n_dropped``, one row for each row of ``docs``.
    A null text counts as one empty line and becomes empty.  Rows that repeat a doc_id are treated alike,
    and rows without one keep all lines.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), *carry, F.col("text").cast("string"))
    schema = "".join(f"`{name}` {rows.schema[name].dataType.simpleString()}, " for name in ("doc_id", *carry))
    return rows.join(index.surplus(min_docs), "doc_id", "left").select("doc_id", *carry, "text", "surplus").mapInArrow(
        returning_memory(_rewrite(index.min_chars)), schema + "text string, n_lines bigint, n_dropped bigint")
