"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Phrases are counted length by length.  A phrase can only be frequent if it is so without its last and without its
first word, so a pass over the texts forms just those phrases whose parts may be frequent.  Which parts are is told
by a bitmap of fixed size; its rare mistakes cost time, not results, since all counts are exact.

The counts of each length are kept as one stream in the order of prefixes and one in the order of suffixes.  Merge
joins run through two such streams in step: the first brings each phrase the count of what comes before its last
word, the second that of what follows its first, and both tell the shorter phrase how often its longest extensions
occur.  No count is looked up in a hash table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import bounded_slices, work_folder, written

UNKNOWN = "und"
BITMAP_BITS = 1 << 27
# Texts are lower-cased, which leaves a capital free to mark the ends of pieces: punctuation and line ends.
END = b"A"
_FOLD = bytes(ord(END) if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, phrase string, n bigint"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order, with ``END`` between and after its pieces; only A-Z are lower-cased."""
    return ((text or b"").translate(_FOLD) + END).replace(END, b" " + END + b" ").split()


def _marks(lang: str, words: list[bytes]) -> np.ndarray:
    start = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(word, start) for word in words), np.uint64, len(words))


def _joined_mark(marks: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` words, from the numbers of its words."""
    total = np.zeros(len(marks) - size + 1, np.uint64)
    for i in range(size):
        total = total * _NEXT + marks[i:len(marks) - size + 1 + i]
    return (total ^ (total >> np.uint64(29))) & np.uint64(BITMAP_BITS - 1)


def frequent_bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for each of ``phrases`` (``lang, phrase``), all of one length, as 64-bit words.

    At most ``BITMAP_BITS`` / 64 numbers reach the driver, whatever the number of phrases.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.array([_joined_mark(_marks(lang, words), len(words))[0] for lang, words in zip(
                batch.column("lang").to_pylist(), (phrase.encode().split(b" ") for phrase in batch.column("phrase").to_pylist()))],
                np.uint64)
            yield pa.record_batch([pa.array((places >> np.uint64(6)).astype(np.int64)),
                                   pa.array((np.uint64(1) << (places & np.uint64(63))).view(np.int64))], ["at", "bits"])

    rows = phrases.select("lang", "phrase").mapInArrow(mark, "at bigint, bits bigint").groupBy("at").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def _batch(lang: str, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                            pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def _count_phrases(size: int, bitmap: np.ndarray | None):
    """Counts phrases of ``size`` words in each slice of the texts, if ``bitmap`` holds both their parts."""
    def one_language(lang: str, texts: list[bytes | None]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        numbers[END]  # has number 0
        coded = np.concatenate([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                                for words in map(words_of, texts)])
        words = list(numbers)
        if size == 1:
            found = np.bincount(coded, minlength=len(words))[1:]
            return _batch(lang, words[1:], found)
        starts = np.arange(max(0, len(coded) - size + 1))
        if len(starts):
            places = _joined_mark(_marks(lang, words)[coded], size - 1)
            known = (bitmap[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1
            # Runs over the end of a piece hold a zero.
            ends = np.cumsum(coded == 0)
            inside = ends[size - 1:] == np.r_[0, ends[:len(starts) - 1]]
            starts = starts[known[:-1] & known[1:] & inside]
        # Equal phrases get equal numbers, one word at a time.
        code = coded[starts]
        for i in range(1, size):
            code = np.unique(code * len(words) + coded[starts + i], return_inverse=True)[1]
        _, first, found = np.unique(code, return_index=True, return_counts=True)
        chosen = starts[first]
        return _batch(lang, [b" ".join(map(words.__getitem__, run)) for run in np.stack(
            [coded[chosen + i] for i in range(size)], axis=1).tolist()], found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, max_bytes=16 << 20):
            texts: dict[str, list[bytes | None]] = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                texts[lang].append(text)
            for lang, own in texts.items():
                yield one_language(lang, own)
    return run


def _without_last(phrase: Column) -> Column:
    return F.regexp_replace(phrase, r" [^ ]*\z", "")


def _without_first(phrase: Column) -> Column:
    return F.regexp_replace(phrase, r"\A[^ ]* ", "")


def _merged(longer: DataFrame, shorter: DataFrame, part: Column, key: str, counts: str) -> DataFrame:
    """``longer`` with the counts of one of its parts: its own count appended to those of the part's parts."""
    own = shorter.select("lang", F.col("phrase").alias(key), F.concat(counts, F.array("n")).alias(counts))
    return longer.withColumn(key, part).join(own.hint("merge"), ["lang", key]).drop(key)


def phrase_counts(docs: DataFrame, least: int, max_words: int, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words ``lang, total``, and for each length the phrases found ``least`` times or more.

    These hold ``lang, phrase, n, lefts, rights``: the counts of the first 1, 2, ... words and of the last 1, 2, ... words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))
    none = F.array().cast("array<bigint>")
    words = written(texts.mapInArrow(_count_phrases(1, None), _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n")),
                    f"{folder}/words")
    levels = [written(words.where(F.col("n") >= least).select("*", none.alias("lefts"), none.alias("rights")),
                      f"{folder}/phrases-1")]
    for size in range(2, max_words + 1):
        found = texts.mapInArrow(_count_phrases(size, frequent_bitmap(levels[-1])), _COUNTS).groupBy("lang", "phrase").agg(
            F.sum("n").alias("n")).where(F.col("n") >= least)
        found = _merged(found, levels[-1], _without_last(F.col("phrase")), "prefix", "lefts")
        found = _merged(found, levels[-1], _without_first(F.col("phrase")), "suffix", "rights")
        levels.append(written(found.select("lang", "phrase", "n", "lefts", "rights"), f"{folder}/phrases-{size}"))
    return words.groupBy("lang").agg(F.sum("n").alias("total")), levels


def _not_extended(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """``phrases`` without those that occur only as part of one of the ``longer`` ones.

    A phrase inside a longer one is at least as frequent as with one word more, so it is enough to look at that.
    """
    for part in (_without_last, _without_first):
        extended = longer.groupBy("lang", part(F.col("phrase")).alias("phrase")).agg(F.max("n").alias("n"))
        phrases = phrases.join(extended.hint("merge"), ["lang", "phrase", "n"], "left_anti")
    return phrases


def collocations(docs: DataFrame, least: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's count, ``n`` the number of words in the language, ``l`` and ``r`` the counts of the two parts
    that the weakest cut leaves, and ``score`` is 1000 a n / (l r), rounded down.  Null languages are ``und``; null and
    empty texts hold no words, and repeated rows count each time.
    """
    totals, levels = phrase_counts(docs, least, max_words, work_folder(docs.sparkSession, "collocations"))
    phrases = None
    for size in range(2, max_words + 1):
        own = levels[size - 1].select("lang", "phrase", "n", "lefts", "rights")
        if size < max_words:
            own = _not_extended(own, levels[size])
        phrases = own if phrases is None else phrases.unionByName(own)

    cuts = phrases.join(F.broadcast(totals), "lang").select(
        "lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"),
        F.posexplode(F.arrays_zip(F.col("lefts").alias("l"), F.reverse("rights").alias("r"))).alias("cut", "part")).select(
        "lang", "phrase", "a", "n", "cut", "part.l", "part.r")
    scores = cuts.withColumn("score", F.expr(
        "(cast(1000 * a as decimal(19,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))"))
    weakest = scores.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select(
        "lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
