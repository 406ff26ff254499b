"""Item co-occurrence in ordered sequences: pair counts, marginals, stripes and relative frequencies.

A sequence is an ordered list of items (a customer's purchase history).  For items ``u`` and ``v``
with ``v != u``, ``count(u, v)`` within one sequence is the number of positions holding ``v`` after
the first position holding ``u``.  This equals the classic neighbour window in which each occurrence
of ``u`` looks forward until the next occurrence of ``u`` or the end of the sequence: the successive
windows of ``u`` tile everything after its first occurrence.  Pairs are directed and there are no
self-pairs.

Everything below is built from array expressions and aggregations.  Counts over all sequences are partially
aggregated in the task that read a sequence, and the shuffles carry aggregated counts.  Counts per sequence or group
are nearly as many as the pairs, so there the sequences are shuffled and their pairs are counted where they are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import split_nonempty

# Items of a sequence line are separated by single space characters (U+0020); empty pieces are
# dropped, and tabs or other characters stay inside items.
ITEM_SEPARATOR = " "

# Pairs of groups that one task should count; each takes some 150 bytes of its memory.
TASK_PAIRS = 1_000_000


def line_items(line: Column) -> Column:
    """The ordered items of a sequence line; an empty or all-space line gives an empty list."""
    return split_nonempty(line, ITEM_SEPARATOR)


def parse_sequences(histories: DataFrame, id_col: str = "history_id",
                    keep: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """One row per input line: its id, the columns in ``keep`` and ``items array<string>``."""
    return histories.select(id_col, *keep, line_items(F.col("line")).alias("items"))


def _first_occurrences(seqs: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """One row per sequence and distinct item, at the item's first position ``pos`` (0-based)."""
    exploded = seqs.select(*cols, "items", F.posexplode("items").alias("pos", "item"))
    return exploded.where(F.array_position("items", F.col("item")) == F.col("pos") + 1)


def neighbor_pairs(seqs: DataFrame, id_col: str = "history_id",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Every pair occurrence: ``(id, *keep, item, neighbor)`` appears ``count(item, neighbor)`` times.

    For the first occurrence of each item the rest of the sequence is exploded, minus the item itself.
    """
    cols = (id_col, *keep)
    firsts = _first_occurrences(seqs, cols)
    tail = F.slice("items", F.col("pos") + 2, F.greatest(F.size("items"), F.lit(1)))
    later = firsts.select(*cols, "item", F.explode(tail).alias("neighbor"))
    return later.where(F.col("neighbor") != F.col("item"))


def pair_counts_by_sequence(seqs: DataFrame, id_col: str = "history_id",
                            keep: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """``count(item, neighbor)`` per sequence, zero counts absent.

    The sequences are dealt by id before their pairs are formed, so the many pairs are counted where they are
    made.  Naming the number of partitions keeps Spark from merging them by their size before the expansion.
    """
    partitions = int(seqs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = neighbor_pairs(seqs.repartition(partitions, id_col), id_col, keep)
    return pairs.groupBy(id_col, *keep, "item", "neighbor").agg(F.count(F.lit(1)).alias("n"))


def grouped_pair_counts(seqs: DataFrame, group_col: str) -> DataFrame:
    """Pair counts per ``group_col`` (e.g. a customer), adding up that group's separate sequences.

    The sequences of a group are brought together before their pairs are formed, because the pairs take many times
    their room and few are alike.  The lengths tell beforehand how many pairs there can be, and the number of
    partitions follows from that.  A group of more than ``TASK_PAIRS`` is divided by item into parts, and a sequence
    goes to the parts that its items belong to.
    """
    pairs = F.sum(F.expr("size(items) * (size(items) - 1L) div 2"))
    partitions = max(int(seqs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     (seqs.agg(pairs).first()[0] or 0) // TASK_PAIRS + 1)
    large = seqs.groupBy(F.col(group_col).alias("large")).agg(F.ceil(pairs / TASK_PAIRS).alias("parts")).where("parts > 1")
    sized = seqs.join(large, F.col(group_col).eqNullSafe(F.col("large")), "left").select(
        *seqs.columns, F.coalesce("parts", F.lit(1)).alias("parts"))

    def part_of(item: Column) -> Column:
        return F.pmod(F.xxhash64(item), F.col("parts"))

    dealt = sized.withColumn("part", F.explode(F.array_distinct(F.transform("items", part_of)))).repartition(
        partitions, group_col, "part")
    own = neighbor_pairs(dealt, "history_id", (group_col, "parts", "part")).where(part_of(F.col("item")) == F.col("part"))
    return own.groupBy(group_col, "part", "item", "neighbor").agg(F.count(F.lit(1)).alias("n")).drop("part")


def pair_counts(seqs: DataFrame) -> DataFrame:
    """Total ``count(item, neighbor)`` over all sequences: ``item, neighbor, n``.

    The pair rows of a sequence are aggregated map-side before the shuffle, so the exchange carries at
    most one row per distinct pair and input partition.
    """
    pairs = neighbor_pairs(seqs, "history_id")
    return pairs.groupBy("item", "neighbor").agg(F.count(F.lit(1)).alias("n"))


def item_marginals(seqs: DataFrame, id_col: str = "history_id") -> DataFrame:
    """Total neighbour count of each item, ``sum over v of count(item, v)``, without forming pairs.

    In one sequence of length ``L`` where ``u`` first occurs at 0-based ``p`` and occurs ``c`` times,
    the positions after ``p`` holding another item number ``L - p - c``.
    """
    firsts = _first_occurrences(seqs, (id_col,))
    others = F.size(F.array_remove("items", F.col("item")))
    per_sequence = firsts.select("item", (others - F.col("pos")).alias("total"))
    totals = per_sequence.groupBy("item").agg(F.sum("total").alias("total"))
    return totals.where(F.col("total") > 0)


def relative_frequencies(counts: DataFrame) -> DataFrame:
    """``freq = n / sum of n over the item's rows`` for a table of ``item, neighbor, n``.

    The totals are a window sum over the item's rows of the aggregated counts, so the counts are read
    once; a window partition holds one row per distinct neighbour of the item, however many sequences
    the item occurs in.
    """
    total = F.sum("n").over(Window.partitionBy("item"))
    return counts.select("item", "neighbor", (F.col("n") / total).alias("freq"))


def frequencies_with_marginals(counts: DataFrame, marginals: DataFrame) -> DataFrame:
    """``freq = n / total`` joining ``item, neighbor, n`` with per-item ``item, total``.

    The marginals come straight from the sequences (see ``item_marginals``) without forming pairs, so
    the pair pipeline runs once.  They hold one row per distinct item; adaptive execution broadcasts
    them when their measured size is under the broadcast threshold and otherwise shuffles both sides.
    """
    joined = counts.join(marginals, "item")
    return joined.select("item", "neighbor", (F.col("n") / F.col("total")).alias("freq"))


def stripes_from_counts(counts: DataFrame) -> DataFrame:
    """Gather ``item, neighbor, n`` rows into one map per item: ``item, stripe map<string,bigint>``.

    The map of an item holds one entry per distinct neighbour, so its size is bounded by the number of
    distinct items, not by the number of sequences.
    """
    entries = F.sort_array(F.collect_list(F.struct("neighbor", "n")))
    return counts.groupBy("item").agg(F.map_from_entries(entries).alias("stripe"))


def neighbor_stripes(seqs: DataFrame) -> DataFrame:
    """Per item, the neighbour-to-count map summed over all sequences.

    Each input partition builds partial stripes (the map-side aggregation of pair rows), the shuffle
    adds them element-wise by ``(item, neighbor)``, and the merged entries are gathered per item.
    """
    return stripes_from_counts(pair_counts(seqs))


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """Add several stripe tables element-wise: the union of ``item, stripe`` rows, one map per item."""
    entries = stripes.select("item", F.explode("stripe").alias("neighbor", "n"))
    counts = entries.groupBy("item", "neighbor").agg(F.sum("n").alias("n"))
    return stripes_from_counts(counts)


def normalise_stripes(stripes: DataFrame) -> DataFrame:
    """Divide each stripe by its total and emit one ``item, neighbor, freq`` row per map entry."""
    total = F.aggregate(F.map_values("stripe"), F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    with_total = stripes.select("item", "stripe", total.alias("total"))
    entries = with_total.select("item", "total", F.explode("stripe").alias("neighbor", "n"))
    return entries.select("item", "neighbor", (F.col("n") / F.col("total")).alias("freq"))


def relative_freq_pairs(seqs: DataFrame) -> DataFrame:
    """Relative frequency of each later neighbour from pair counts and per-item totals."""
    return frequencies_with_marginals(pair_counts(seqs), item_marginals(seqs))


def relative_freq_stripes(seqs: DataFrame) -> DataFrame:
    """Relative frequencies from one stripe per input partition and item, merged per item and normalised."""
    placed = seqs.withColumn("part", F.spark_partition_id())
    counts = neighbor_pairs(placed, "history_id", ("part",)).groupBy("part", "item", "neighbor").agg(
        F.count(F.lit(1)).alias("n"))
    entries = F.collect_list(F.struct("neighbor", "n"))
    partial = counts.groupBy("part", "item").agg(F.map_from_entries(entries).alias("stripe"))
    return normalise_stripes(merge_stripes(partial))


def relative_freq_hybrid(seqs: DataFrame) -> DataFrame:
    """Relative frequencies from pair counts gathered into per-item maps, in neighbour order."""
    stripes = stripes_from_counts(pair_counts(seqs))
    return normalise_stripes(stripes)


def top_neighbors(freqs: DataFrame, k: int = 5) -> DataFrame:
    """For each item, the ``k`` neighbours with the greatest frequency, ties by neighbour.

    Spark pushes the per-item limit below the window's shuffle, so each partition forwards at most
    ``k`` rows per item.
    """
    order = Window.partitionBy("item").orderBy(F.desc("freq"), F.asc("neighbor"))
    ranked = freqs.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item", "rank", "neighbor", "freq")


def item_counts(seqs: DataFrame, id_col: str = "history_id") -> DataFrame:
    """Occurrences of each item over all sequences and the number of sequences that contain it."""
    exploded = seqs.select(id_col, "items", F.posexplode("items").alias("pos", "item"))
    first = F.array_position("items", F.col("item")) == F.col("pos") + 1
    return exploded.groupBy("item").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(first).alias("n_histories"))


def item_positions(seqs: DataFrame, id_col: str = "history_id") -> DataFrame:
    """Items at 0-based positions 1 and 2 of each sequence with at least three items.

    Ordered by the position-2 item ascending, then the position-1 item descending, then by id.
    """
    picked = seqs.where(F.size("items") >= 3).select(
        id_col, F.get("items", 1).alias("first"), F.get("items", 2).alias("second"))
    return picked.orderBy(F.asc("second"), F.desc("first"), F.asc(id_col))
