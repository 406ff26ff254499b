"""Corpus queries over a folder of tables: each runs one operator over all documents and reports its result
for each document, with digests in place of long texts and lists."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (byte_cnn, collocations, line_crf, line_dedup, outlier_rules, pii_bootstrap, positional_index,
                         prefix_crc, secret_scan, simhash_dedup, suffix_dedup, toxic_language, trie_bpe)
from tessera.llm.batches import read_documents, work_folder

GOOD_SCORE = 0.3
TOXIC_SCORE = 0.3
SIMHASH_WORDS = 4
SIMHASH_BITS = 4


def vocabulary_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept out of training: one in ``parts``, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def _joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, separated by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["stop"].cast("string"))), ",")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document between 0 and 1, learned from the labelled documents that are not held out."""
    docs = read_documents(spark, folder)
    labels = read_documents(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    field = line_crf.fit_quality(docs, labels)
    return line_crf.score_quality(docs, field).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 50-byte strings that an earlier document holds."""
    return suffix_dedup.drop_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of each format, and the places of all."""
    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return secret_scan.scan_secrets(read_documents(spark, folder)).select(
        "doc_id", *[count(kind) for kind in secret_scan.KINDS],
        F.sha2(_joined_spans(F.filter("secrets", lambda span: span["kind"] != "novel")), 256).alias("base_sha256"),
        _joined_spans(F.col("secrets")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of the benchmark, and the benchmark items found."""
    found = positional_index.contamination(read_documents(spark, folder), read_documents(spark, folder, "benchmark"),
                                           work_folder(spark, "positional-index"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id in its group of near duplicates."""
    groups = simhash_dedup.near_duplicate_groups(read_documents(spark, folder), SIMHASH_WORDS, SIMHASH_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the lines that three or more documents share."""
    docs = read_documents(spark, folder)
    index = line_dedup.LineIndex(spark, work_folder(spark, "line-index"))
    index.insert(docs)
    return line_dedup.drop_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's BPE token ids, and the digest of the text they decode to."""
    encoded = trie_bpe.encode(read_documents(spark, folder), vocabulary_file())
    return trie_bpe.decode(encoded, vocabulary_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of each format, and the places of all."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda span: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["stop"].alias("stop")))

    formats = pii_bootstrap.KINDS[:4]
    return pii_bootstrap.find_personal_data(read_documents(spark, folder)).select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in pii_bootstrap.KINDS],
        F.sha2(_joined_spans(F.concat(*map(named, formats))), 256).alias("base_sha256"),
        _joined_spans(F.concat(*map(named, pii_bootstrap.KINDS))).alias("spans"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the documents that are not held out."""
    docs = read_documents(spark, folder)
    net = byte_cnn.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return byte_cnn.predict_languages(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it is kept."""
    return outlier_rules.judge(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document between 0 and 1, learned from the labelled documents that are not held out."""
    def aside(doc_id: Column) -> Column:
        return held_out(doc_id, 4, 2)

    docs = read_documents(spark, folder)
    evidence = toxic_language.fit_toxicity(*[table.where(~aside(F.col("doc_id"))) for table in (
        docs, read_documents(spark, folder, "labels"))])
    return toxic_language.score_toxicity(docs, evidence).select(
        "doc_id", aside(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document by its likeness to the benchmark, and its place in a sample of a tenth."""
    return prefix_crc.resample(read_documents(spark, folder), read_documents(spark, folder, "benchmark"), percent=10,
                               max_words=1, seed=2024)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most strikingly."""
    return collocations.collocations(read_documents(spark, folder))
