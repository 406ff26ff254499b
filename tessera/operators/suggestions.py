"""Next-purchase suggestions for customers, from what usually follows the items they own.

An item's score for a customer is the sum of its shares among the followers of each owned item.  The shares are sent
to the tasks in blocks of bounded size, each holding all shares of some of the suggested items, so a task adds up the
scores of its customers in memory and passes on only the best of each block.  No table of customers by items is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Shares in one block, and the bytes that each takes in a task at most.
BLOCK_SHARES = 4_000_000
SHARE_BYTES = 12


def owned_items(seqs: DataFrame) -> DataFrame:
    """``customer_id, items``: the different items in all sequences of a customer."""
    return seqs.select("customer_id", F.explode("items").alias("item")).groupBy("customer_id").agg(
        F.collect_set("item").alias("items"))


def _best_of(shares: pa.Table, k: int):
    """For each customer, the ``k`` best of the neighbours in ``shares`` (``item, neighbor, freq``)."""
    owned, follows = (shares.column(name).combine_chunks().dictionary_encode() for name in ("item", "neighbor"))
    order = np.argsort(owned.indices.to_numpy(), kind="stable")
    rows = {item: row for row, item in enumerate(owned.dictionary.to_pylist())}
    sizes = np.bincount(owned.indices.to_numpy(), minlength=len(rows))
    ends = np.cumsum(sizes)
    neighbors = follows.indices.to_numpy()[order].astype(np.int32)
    freqs = shares.column("freq").to_numpy()[order]
    names = follows.dictionary.to_pylist()
    # An item followed by most names gets an array with a share for each name, which is faster to add and no larger.
    is_full = sizes * SHARE_BYTES >= len(names) * freqs.itemsize
    full = {row: np.bincount(neighbors[ends[row] - sizes[row]:ends[row]], freqs[ends[row] - sizes[row]:ends[row]], len(names))
            for row in np.flatnonzero(is_full).tolist()}
    listed = np.repeat(~is_full, sizes)
    neighbors, freqs, ends = neighbors[listed], freqs[listed], np.cumsum(np.where(is_full, 0, sizes))
    numbers = {name: number for number, name in enumerate(names)}
    # Place of each neighbour in code-point order, for ties.
    place = np.argsort(np.argsort(np.array([name.encode() for name in names], object)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            customers, items, scores = [], [], []
            for customer, own in zip(batch.column("customer_id").to_pylist(), batch.column("items").to_pylist()):
                # Items are added up in one order, so that equal baskets get equal scores.
                known = sorted(rows[i] for i in own if i in rows)
                if not known:
                    continue
                total = np.zeros(len(names))
                for row in known:
                    if row in full:
                        total += full[row]
                parts = [slice(ends[row - 1] if row else 0, ends[row]) for row in known if row not in full]
                if parts:
                    total += np.bincount(np.concatenate([neighbors[part] for part in parts]),
                                         np.concatenate([freqs[part] for part in parts]), len(names))
                total = total.round(9)
                total[[numbers[i] for i in own if i in numbers]] = 0
                best = np.flatnonzero(total > 0)
                if len(best) > k:
                    best = best[total[best] >= np.partition(total[best], -k)[-k]]
                best = best[np.lexsort((place[best], -total[best]))][:k]
                customers += [customer] * len(best)
                items += map(names.__getitem__, best.tolist())
                scores += total[best].tolist()
            yield pa.record_batch([pa.array(customers, pa.int64()), pa.array(items, pa.string()), pa.array(
                scores, pa.float64())], ["customer_id", "item", "score"])
    return run


def suggest_items(owned: DataFrame, shares: DataFrame, k: int = 5) -> DataFrame:
    """``customer_id, rank, item, score``: the ``k`` items not owned with the greatest score above 0.

    ``shares`` (``item, neighbor, freq``) is read once for each block, so it should be a written table.  Ties go to the
    item that comes first in code-point order.
    """
    blocks = -(-shares.count() // BLOCK_SHARES)
    best = None
    for block in range(max(1, blocks)):
        own = shares.where(F.pmod(F.xxhash64("neighbor"), F.lit(max(1, blocks))) == block)
        part = owned.mapInArrow(_best_of(own.select("item", "neighbor", "freq").toArrow(), k),
                                "customer_id bigint, item string, score double")
        best = part if best is None else best.unionByName(part)
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("item"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "customer_id", "rank", "item", "score")
