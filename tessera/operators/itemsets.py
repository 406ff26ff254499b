"""Sets of items that many baskets hold together.

Sets are found size by size.  A set of k + 1 items can only be frequent if every part of k items is, so candidates are
unions of frequent sets that share their first k - 1 items.  Baskets are written once, in blocks that hold a row of bits
for each frequent item; a block counts a candidate by combining the rows of its items.  Only counts of candidates move
between tasks, never baskets or the sets that they hold, and there is no limit on the size of a set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits in a block of baskets, and candidates that a block counts at a time.
BLOCK_BITS = 1 << 20
CANDIDATES = 1000


def baskets_of(seqs: DataFrame) -> DataFrame:
    """``items``: the different items of each sequence that has any."""
    return seqs.select(F.array_distinct("items").alias("items")).where("size(items) > 0")


def _candidates(frequent: DataFrame) -> DataFrame:
    """``items``: unions of two frequent sets that differ in their last item, without those that have an infrequent part."""
    sets = frequent.select(F.slice("items", F.lit(1), F.size("items") - 1).alias("head"), F.element_at("items", -1).alias("a"))
    unions = sets.join(sets.withColumnRenamed("a", "b"), "head").where("a < b").select(
        F.concat("head", F.array("a", "b")).alias("items"))
    parts = unions.select("items", F.explode(F.transform("items", lambda item: F.array_except("items", F.array(item)))).alias(
        "part"))
    return parts.join(frequent.select(F.col("items").alias("part")), "part").groupBy("items").count().where(
        F.col("count") == F.size("items")).select("items")


def _to_blocks(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn baskets into blocks: for each of ``names`` one bit for each basket, padded to whole bytes."""
    step = max(8, BLOCK_BITS // len(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                items = batch.column("items").slice(start, step)
                rows = pc.index_in(pc.list_flatten(items), value_set=known)
                found = pc.is_valid(rows)
                held = np.zeros((len(names), len(items)), bool)
                held[rows.filter(found).to_numpy(), pc.list_parent_indices(items).filter(found).to_numpy()] = True
                yield pa.record_batch([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], ["bits"])
    return run


def _count_sets(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the baskets of each block that hold each set in ``sets``; blocks that arrive together are added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for batch in batches:
            chunks, counts = {}, {}
            for i, chunk in enumerate(batch.column("chunk").to_pylist()):
                if chunk not in chunks:
                    sets = batch.column("sets")[i].values
                    rows = pc.index_in(pc.list_flatten(sets), value_set=known).to_numpy()
                    chunks[chunk], counts[chunk] = (sets, rows.reshape(len(sets), -1).T), np.zeros(len(sets), np.int64)
                bits = np.frombuffer(batch.column("bits")[i].as_buffer(), np.uint8).reshape(len(names), -1)
                first, *others = chunks[chunk][1]
                held = bits[first]
                for other in others:
                    held &= bits[other]
                counts[chunk] += np.bitwise_count(held).sum(axis=1, dtype=np.int64)
            for chunk, (sets, _) in chunks.items():
                yield pa.record_batch([sets, pa.array(counts[chunk])], ["items", "n"])
    return run


def frequent_itemsets(baskets: DataFrame, percent: int, work_dir: str) -> DataFrame:
    """All sets of items that at least ``percent`` % of the baskets hold: ``items, n, support``.

    Each row of ``baskets`` is a basket with its different ``items``; items of a set ascend in code-point order.  The
    tables of each size are written below ``work_dir``.  The frequent items are sent to all tasks: they are at most
    100 / ``percent`` times as many as an average basket holds.
    """
    spark = baskets.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    total = baskets.count()
    often = F.col("n") * 100 >= percent * total
    found = frequent = written(baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count("item").alias("n")).where(often).select(F.array("item").alias("items"), "n"), "sets-1")
    names = [row["items"][0] for row in frequent.select("items").collect()]
    blocks = written(baskets.mapInArrow(_to_blocks(names), "bits binary"), "blocks") if names else None
    size = 1
    while names:
        size += 1
        candidates = written(_candidates(frequent), f"candidates-{size}")
        chunks = -(-candidates.count() // CANDIDATES)
        if not chunks:
            break
        sets = candidates.groupBy(F.pmod(F.xxhash64("items"), F.lit(chunks)).alias("chunk")).agg(
            F.collect_list("items").alias("sets"))
        frequent = written(blocks.crossJoin(F.broadcast(sets)).mapInArrow(_count_sets(names), "items array<string>, n bigint").groupBy(
            "items").agg(F.sum("n").alias("n")).where(often), f"sets-{size}")
        found = found.unionByName(frequent)
    return found.select("items", "n", (F.col("n") / F.lit(float(max(total, 1)))).alias("support"))
