"""Search of benchmark passages in a training corpus with a positional inverted index.

``build_index`` turns documents into segments: each segment holds the words of some documents, and for each
word the sorted list of positions where it occurs.  ``find_phrases`` looks phrases up in every segment.  It
starts from the positions of a phrase's rarest word in that segment and intersects them with the lists of
the other words, each shifted by the word's place in the phrase.  With ``slop`` above 0 the other words may
stand up to that many places off, which gives proximity matches.

Documents stay whole within a segment, so no posting is shuffled, and a frequent word is spread over all
segments.  Phrases are sent to the segments in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import bounded_slices, returning_memory, written

WINDOW_WORDS = 10
PHRASE_BLOCK_BYTES = 16 << 20
SEGMENT_BYTES = 8 << 20

# Word characters are digits, letters a-z and everything outside ASCII; A-Z are lower-cased.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))

_SEGMENT = "segment bigint, doc_ids binary, doc_nulls binary, doc_words binary, terms binary, term_ends binary, places binary"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in bounded_slices(batches, max_bytes=SEGMENT_BYTES):
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        tokens, lengths = [], []
        for text in batch.column("text").to_pylist():
            words = words_of(text)
            lengths.append(len(words))
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        # One place stays free after each document, so no phrase runs on into the next one.
        lengths = np.array(lengths, np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        place = np.arange(lengths.sum(), dtype=np.int64) + np.repeat(np.arange(len(lengths)), lengths)
        terms = np.concatenate(tokens)
        order = np.argsort(terms, kind="stable")
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        missing = np.array(batch.column("doc_id").is_null())
        ids = np.where(missing, 0, ids).astype(np.int64)
        yield pa.record_batch([
            pa.array([number], pa.int64()), pa.array([ids.tobytes()]), pa.array([missing.tobytes()]),
            pa.array([np.stack((starts, lengths)).tobytes()]), pa.array([b" ".join(numbers)]),
            pa.array([np.cumsum(np.bincount(terms, minlength=len(numbers))).astype(np.int32).tobytes()]),
            pa.array([place[order].astype(np.int32).tobytes()])],
            ["segment", "doc_ids", "doc_nulls", "doc_words", "terms", "term_ends", "places"])
        number += 1


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of all words of ``docs`` (``doc_id``, ``text``) to ``path`` and return its segments."""
    return written(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                   .mapInArrow(returning_memory(_segments), _SEGMENT), path)


def match_starts(lists: list[np.ndarray], slop: int = 0) -> np.ndarray:
    """Places where a phrase starts, given the sorted places of each of its words."""
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    found = lists[order[0]] - order[0]
    for i in order[1:]:
        if not len(found):
            break
        own, wanted = lists[i], found + (i - slop)
        at = own.searchsorted(wanted)
        found = found[own[np.minimum(at, len(own) - 1)] - wanted <= 2 * slop] if at[0] < len(own) else found[:0]
        # A place past the last posting compares with that posting, which lies before it.
        found = found[own[-1] >= found + (i - slop)]
    return found


def _search(phrases: list[tuple[str | None, list[list[bytes]]]], slop: int):
    """``phrases``: for each item its id and its word windows."""
    vocabulary: dict[bytes, int] = defaultdict(count().__next__)
    coded = [(item, [[vocabulary[word] for word in window] for window in windows]) for item, windows in phrases]
    words = list(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers = dict(zip(row["terms"].split(), count()))
                here = [numbers.get(word, -1) for word in words]
                ends = np.frombuffer(row["term_ends"], np.int32)
                places = np.frombuffer(row["places"], np.int32)
                starts, lengths = np.frombuffer(row["doc_words"], np.int64).reshape(2, -1)
                matches: list[list[dict]] = [[] for _ in starts]
                for item, windows in coded:
                    hits = []
                    for window in windows:
                        terms = [here[word] for word in window]
                        if min(terms) >= 0:
                            at = match_starts([places[ends[t - 1] if t else 0:ends[t]] for t in terms], slop)
                            if len(at):
                                hits.append(np.stack((at, at + len(window))))
                    if not hits:
                        continue
                    first, last = np.concatenate(hits, axis=1)
                    order = np.argsort(first, kind="stable")
                    first, last = first[order], np.maximum.accumulate(last[order])
                    new = np.flatnonzero(np.r_[True, first[1:] > last[:-1]])
                    for a, b in zip(first[new].tolist(), last[np.r_[new[1:] - 1, len(last) - 1]].tolist()):
                        doc = int(np.searchsorted(starts, a, "right")) - 1
                        matches[doc].append({"item_id": item, "start": int(max(a, starts[doc]) - starts[doc]),
                                             "stop": int(min(b - starts[doc], lengths[doc]))})
                ids = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["doc_nulls"], np.bool_))
                yield pa.record_batch([
                    pa.array([row["segment"]] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int32()),
                    ids, pa.array(lengths),
                    pa.array(matches, pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()),
                                                          ("stop", pa.int32())])))],
                    ["segment", "place", "doc_id", "n_words", "matches"])
    return run


def word_windows(words: list[bytes], size: int = WINDOW_WORDS) -> list[list[bytes]]:
    """All distinct runs of ``size`` words; a shorter, non-empty text is one run."""
    if not words:
        return []
    runs = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}
    return [list(run) for run in sorted(runs)]


def find_phrases(index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Occurrences of the word windows of ``items`` (``item_id``, ``text``) in an index.

    Returns one row for each indexed document: ``doc_id``, ``n_words`` and ``matches``, an array of
    ``(item_id, start, stop)`` word ranges, where touching windows of one item are joined.  The items are
    read in blocks of at most ``PHRASE_BLOCK_BYTES``, and each block is looked up in all segments.
    """
    blocks, block, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        windows = word_windows(words_of(row["text"]), window_words)
        if windows:
            block.append((row["item_id"], windows))
            size += sum(map(len, windows)) * 8 + len(row["text"])
        if size > PHRASE_BLOCK_BYTES:
            blocks.append(block)
            block, size = [], 0
    blocks.append(block)
    schema = ("segment bigint, place int, doc_id bigint, n_words bigint, "
              "matches array<struct<item_id:string,start:int,stop:int>>")
    found = None
    for block in blocks:
        part = index.mapInArrow(returning_memory(_search(block, slop)), schema)
        found = part if found is None else found.unionByName(part)
    if len(blocks) > 1:
        found = found.groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("doc_id", "n_words", "matches")


def contamination(docs: DataFrame, items: DataFrame, path: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for each row of ``docs``: the number of its words that lie in an
    occurrence of a window of ``items``, and the sorted ids of the items found.  The index goes to ``path``.

    Null and empty texts have no words and match nothing; repeated rows are judged one by one.
    """
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"], m["stop"])))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda sofar, span: F.struct(
            (sofar["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], sofar["reach"]))).alias("n"),
            F.greatest(span["stop"], sofar["reach"]).alias("reach")),
        lambda sofar: sofar["n"])
    return find_phrases(build_index(docs, path), items, window_words).select(
        "doc_id", "n_words", covered.cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))).alias("item_ids"))
