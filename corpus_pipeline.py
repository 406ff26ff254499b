"""Training-data pipeline: quality rules, line and near-duplicate removal, decontamination, tokenisation.

Each stage takes all documents that the stage before it kept and returns those it keeps itself, as a table with
the columns of ``documents``.  The last stage returns token ids.  ``run`` writes each stage's result as Parquet
below the shared checkpoint folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_dedup, outlier_rules, positional_index, simhash_dedup, trie_bpe
from tessera.llm.batches import read_documents, work_folder, written
from tessera.llm.queries import SIMHASH_BITS, SIMHASH_WORDS, vocabulary_file

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def content_name() -> Column:
    """A number made of id and text, by which texts that share an id, or have none, are told apart."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def without(spark: SparkSession, docs: DataFrame, unwanted: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose ``content_name`` is a ``doc_id`` of ``unwanted``.

    Written first, a short list has a known size, and Spark sends it to the documents instead of moving them.
    """
    listed = written(unwanted.select(F.col("doc_id").alias("name")).distinct(), work_folder(spark, name))
    return docs.select(*COLUMNS, content_name().alias("name")).join(listed, "name", "left_anti").select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return without(spark, docs, outlier_rules.judge(docs.withColumn("doc_id", content_name())).where("not kept"), "rejected")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the lines that three or more documents share, except from the last one that holds them."""
    index = line_dedup.LineIndex(spark, work_folder(spark, "line-index"))
    index.insert(docs)
    return line_dedup.drop_repeated_lines(docs, index, carry=("lang", "source")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Rows that share an id but hold different texts are told apart by their fingerprints.  Rows without a doc_id
    cannot be named and stay.
    """
    at = work_folder(spark, "near-duplicate-choice")
    groups = written(simhash_dedup.near_duplicate_groups(docs, SIMHASH_WORDS, SIMHASH_BITS), f"{at}/groups")
    # Only ids with several texts need the fingerprint; as a table of its own their list is usually small.
    shared = written(groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("mark").alias("least"), F.max("mark").alias("most")).where("least != most").select(
        "doc_id", F.lit(True).alias("shared")), f"{at}/shared")
    first = groups.where("doc_id = component_id").groupBy("component", "doc_id").agg(F.min("mark").alias("mark"))
    first = first.join(shared, "doc_id", "left").select(
        "doc_id", F.when(F.col("shared"), F.col("mark")).otherwise(F.lit(0)).alias("mark"))
    named = docs.select(*COLUMNS).where("doc_id is not null").join(shared, "doc_id", "left").withColumn(
        "mark", simhash_dedup.fingerprint_of(F.when(F.col("shared"), F.col("text")), SIMHASH_WORDS))
    kept = named.join(first, ["doc_id", "mark"], "left_semi").dropDuplicates(["doc_id", "mark"])
    return kept.select(*COLUMNS).unionByName(docs.select(*COLUMNS).where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark."""
    found = positional_index.contamination(
        docs.withColumn("doc_id", content_name()), read_documents(spark, folder, "benchmark"),
        work_folder(spark, "positional-index"))
    return without(spark, docs, found.where("n_hit > 0"), "leaked")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: packed token ids of each document and the text they decode to."""
    decoded = trie_bpe.decode(trie_bpe.encode(docs, vocabulary_file()), vocabulary_file())
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
