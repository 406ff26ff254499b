"""Toxicity of texts from two Kneser-Ney language models, one of toxic and one of ordinary labelled texts.

Each model predicts a word from the word before it.  A pair of words gets the share that its class shows after the
first word, less a discount.  The discounted mass goes to the lower order, where a word counts by the number of
different words that it follows in its class; that order is discounted too and spreads its mass evenly.  Both models
share one vocabulary, the words that toxic texts hold more often than the discount; all others are one unknown word.

A document is compared by what its words are likelier in toxic than in ordinary texts, in log units for each of
its words.  Ratios below ``MARGIN`` reflect topics and languages rather than insults, and count as none.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import work_folder, written

DISCOUNT = 3.0
MARGIN = 2.0
# Evidence for each word at which a text scores 1 - 1/e.
SCALE = 0.05
CLASSES = ("toxic", "ordinary")
# Numbers of any word outside the vocabulary and of the start of a text.
UNKNOWN = -1
START = -2
# Bits for each labelled document in the filter that spares moving the other texts.
FILTER_BITS = 8


class Evidence(NamedTuple):
    """How much likelier toxic texts make a word than ordinary ones, as log-likelihood ratios.

    A pair of words has the ``ratio`` in ``pairs`` (``previous, word``).  For any other pair the ratios of its word in
    ``words`` (``word``) and of the mass left after its first word in ``contexts`` (``previous``) add up.
    """
    vocabulary: DataFrame
    pairs: DataFrame
    words: DataFrame
    contexts: DataFrame


def words_of(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and characters outside ASCII; null and empty texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
                    lambda word: word != "")


def _likely_labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` without most rows whose id is not in ``known``, told by one bit for the hash of each known id."""
    size = max(64, FILTER_BITS * known.count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    bits = known.select(place.alias("place")).groupBy(F.expr("place div 64").alias("block")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    return docs.withColumn("place", place).withColumn("block", F.expr("place div 64")).join(F.broadcast(bits), "block").where(
        "shiftrightunsigned(bits, cast(place % 64 as int)) & 1 = 1").select(*docs.columns)


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``toxic, words`` of the texts that ``known`` (``doc_id, toxic``) marks.

    The join moves these texts whatever the number of labels, so that a larger corpus costs in proportion.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    return _likely_labelled(texts, known).join(known.hint("merge"), "doc_id").select("toxic", words_of(F.col("text")).alias("words"))


def word_pairs(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row for each word in ``words`` and the word before it, ``previous, word``, and the other columns of ``texts``.

    Words are given by their numbers in ``vocabulary`` (``spelling, number``), which take less space when pairs are
    counted.  A text without words has one row with a null ``word``.
    """
    keep = [column for column in texts.columns if column != "words"]
    before = F.slice(F.concat(F.array(F.lit("")), "words"), F.lit(1), F.size("words"))
    rows = texts.select(*keep, F.inline_outer(F.arrays_zip(before, "words")).alias("first", "second"))
    for spelling, word in (("first", "previous"), ("second", "word")):
        rows = rows.join(F.broadcast(vocabulary.select(F.col("spelling").alias(spelling), F.col("number").alias(word))), spelling, "left")
    return rows.select(*keep, F.when(F.col("first") == "", START).otherwise(F.coalesce("previous", F.lit(UNKNOWN))).cast(
        "bigint").alias("previous"), F.when(F.col("second").isNotNull(), F.coalesce("word", F.lit(UNKNOWN))).cast("bigint").alias(
        "word"))


def _spare(count: str) -> Column:
    """What the discount takes from the counts of a group."""
    return F.sum(F.least(F.col(count).cast("double"), F.lit(DISCOUNT)))


def _kept(count: str) -> Column:
    return F.greatest(F.col(count) - DISCOUNT, F.lit(0.0))


def _ratio(name: str) -> Column:
    return F.ln(F.col(f"{name}_toxic") / F.col(f"{name}_ordinary"))


def toxic_evidence(counts: DataFrame, vocabulary: DataFrame, folder: str) -> Evidence:
    """Compare both models, given the occurrences of each pair of words: ``previous, word, toxic, ordinary``.

    Pairs are listed only where their own ratio or the sum that stands for it exceeds the margin.
    """
    follows = counts.groupBy("word").agg(*[F.count_if(F.col(c) > 0).alias(c) for c in CLASSES])
    follows = written(follows, f"{folder}/follows")
    totals = follows.agg(F.count("word").alias("n_words"), *[F.sum(c).alias(f"n_{c}") for c in CLASSES],
                         *[_spare(c).alias(f"spare_{c}") for c in CLASSES]).where("n_toxic > 0 and n_ordinary > 0")
    words = written(follows.join(F.broadcast(totals)).select("word", *[
        ((_kept(c) + F.col(f"spare_{c}") / F.col("n_words")) / F.col(f"n_{c}")).alias(f"lower_{c}") for c in CLASSES]).withColumn(
        "ratio", _ratio("lower")), f"{folder}/words")
    # A first word that a class lacks leaves all of the mass to the lower order.
    contexts = written(counts.groupBy("previous").agg(*[F.sum(c).alias(f"n_{c}") for c in CLASSES], *[
        F.when(F.sum(c) > 0, _spare(c) / F.sum(c)).otherwise(1.0).alias(f"left_{c}") for c in CLASSES]).withColumn(
        "ratio", _ratio("left")), f"{folder}/contexts")
    # The counts of other pairs are all discount, so that their ratio is the sum already.
    pairs = counts.where((F.col("toxic") > DISCOUNT) | (F.col("ordinary") > DISCOUNT)).join(
        words.withColumnRenamed("ratio", "word_ratio"), "word").join(contexts.withColumnRenamed("ratio", "left_ratio"), "previous")
    shares = [(_kept(c) / F.greatest(F.col(f"n_{c}"), F.lit(1)) + F.col(f"left_{c}") * F.col(f"lower_{c}")).alias(f"share_{c}")
              for c in CLASSES]
    pairs = pairs.select("previous", "word", (F.col("word_ratio") + F.col("left_ratio")).alias("sum"), *shares).withColumn(
        "ratio", _ratio("share")).where(F.greatest("ratio", "sum") > MARGIN).select("previous", "word", "ratio")
    return Evidence(vocabulary, written(pairs, f"{folder}/pairs"), words.select("word", "ratio"),
                    contexts.select("previous", "ratio"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Evidence:
    """Evidence from all documents that ``labels`` (``doc_id, toxic``) marks.

    A document with several labels is toxic if one of them says so.  There is no evidence unless both classes occur.
    """
    folder = work_folder(docs.sparkSession, "toxicity")
    known = written(labels.where("doc_id is not null and toxic is not null").groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")).agg((F.max("toxic") > 0).alias("toxic")), f"{folder}/labels")
    vocabulary = written(labelled_texts(docs, known.where("toxic")).select(F.explode("words").alias("word")).groupBy(
        "word").count().where(F.col("count") > DISCOUNT).select(
        F.col("word").alias("spelling"), F.monotonically_increasing_id().alias("number")), f"{folder}/vocabulary")
    counts = written(word_pairs(labelled_texts(docs, known), vocabulary).where("word is not null").groupBy(
        "previous", "word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("ordinary")),
        f"{folder}/pair-counts")
    return toxic_evidence(counts, vocabulary, folder)


def score_toxicity(docs: DataFrame, evidence: Evidence) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``; null and empty texts score 0.

    Words are looked up in the task that read their text.  Every task gets the vocabulary and the pairs above the margin,
    which grow far slower than the texts.
    """
    words = word_pairs(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                                   words_of(F.col("text")).alias("words")), evidence.vocabulary)
    for ratios, name, keys in ((evidence.words, "word_ratio", ["word"]), (evidence.contexts, "left_ratio", ["previous"]),
                               (evidence.pairs, "pair_ratio", ["previous", "word"])):
        words = words.join(F.broadcast(ratios.withColumnRenamed("ratio", name)), keys, "left")
    ratio = F.coalesce("pair_ratio", F.col("word_ratio") + F.coalesce("left_ratio", F.lit(0.0)), F.lit(0.0))
    return words.groupBy("row", "doc_id").agg(
        (F.sum(F.greatest(ratio - MARGIN, F.lit(0.0))) / F.greatest(F.count("word"), F.lit(1))).alias("mean")).select(
        "doc_id", (1 - F.exp(-F.col("mean") / SCALE)).alias("score"))
