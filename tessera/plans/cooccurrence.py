"""Purchase-history co-occurrence queries over the ``histories`` table.

Each function reads the tables in ``folder`` and returns a lazy DataFrame.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; they spell out the neighbour
window literally (each occurrence looks forward until the item recurs) instead of using the
first-occurrence identity of the Spark plans, so they check it independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cooccurrence as co
from tessera.operators import itemsets, suggestions
from tessera.session import fresh_work_dir
from tessera.sources.tables import read_table


def _sequences(spark: SparkSession, folder: str) -> DataFrame:
    histories = read_table(spark, folder, "histories").select("history_id", "customer_id", "line")
    return co.parse_sequences(histories)


def sequence_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each history line as its ordered list of items: ``history_id, customer_id, items``."""
    return _sequences(spark, folder)


def neighbor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (item, later neighbour) occurrence per history, repeats kept."""
    return co.neighbor_pairs(_sequences(spark, folder), "history_id")


def pair_counts_by_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Co-occurrence counts per history: ``history_id, customer_id, item, neighbor, n``."""
    counts = co.pair_counts_by_sequence(_sequences(spark, folder), "history_id", ("customer_id",))
    return counts.select("history_id", "customer_id", "item", "neighbor", "n")


def customer_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Co-occurrence counts per customer over all of the customer's histories."""
    return co.grouped_pair_counts(_sequences(spark, folder), "customer_id")


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total count of each directed (item, neighbour) pair."""
    return co.pair_counts(_sequences(spark, folder))


def item_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """Total neighbour count per item, the denominator of the relative frequencies."""
    return co.item_marginals(_sequences(spark, folder))


def relative_freq_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each later neighbour among all later neighbours of an item."""
    return co.relative_freq_pairs(_sequences(spark, folder))


def neighbor_stripes(spark: SparkSession, folder: str) -> DataFrame:
    """One neighbour-to-count map per item."""
    return co.neighbor_stripes(_sequences(spark, folder))


def relative_freq_stripes(spark: SparkSession, folder: str) -> DataFrame:
    """Relative frequencies from stripes built per input partition, merged and normalised."""
    return co.relative_freq_stripes(_sequences(spark, folder))


def relative_freq_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Relative frequencies from pair counts gathered into per-item maps."""
    return co.relative_freq_hybrid(_sequences(spark, folder))


def top_next_items(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent later neighbours of each item, as next-purchase suggestions."""
    return co.top_neighbors(co.relative_freq_pairs(_sequences(spark, folder)), k)


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each item and the number of histories holding it."""
    return co.item_counts(_sequences(spark, folder))


def item_positions_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Second and third item of each history, ordered by the third, then the second descending."""
    return co.item_positions(_sequences(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str, percent: int = 2) -> DataFrame:
    """Sets of items, of any size, that at least ``percent`` % of the histories with items hold together."""
    return itemsets.frequent_itemsets(itemsets.baskets_of(_sequences(spark, folder)), percent,
                                      fresh_work_dir(spark, "frequent_itemsets"))


def customer_next_items(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` items each customer has not bought that most often follow what they bought."""
    work, seqs = fresh_work_dir(spark, "customer_next_items"), _sequences(spark, folder)
    shares = co.relative_freq_pairs(seqs)
    shares.write.parquet(f"{work}/shares")
    return suggestions.suggest_items(suggestions.owned_items(seqs),
                                     spark.read.schema(shares.schema).parquet(f"{work}/shares"), k)


# Items of every history and their 1-based positions, in DuckDB.
_ITEMS_CTE = """
seqs AS (
  SELECT history_id, customer_id,
         list_filter(string_split(line, ' '), lambda x: x <> '') AS items
  FROM histories),
positions AS (
  SELECT history_id, customer_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos
  FROM seqs)"""

# Pair occurrences by the literal window: each occurrence of an item looks forward until the item's
# next occurrence or the end of its history.
_PAIRS_CTE = _ITEMS_CTE + """,
windows AS (
  SELECT *, lead(pos) OVER (PARTITION BY history_id, item ORDER BY pos) AS next_pos
  FROM positions),
pairs AS (
  SELECT w.history_id, w.customer_id, w.item, p.item AS neighbor
  FROM windows w JOIN positions p
    ON p.history_id = w.history_id AND p.pos > w.pos
   AND (w.next_pos IS NULL OR p.pos < w.next_pos))"""

SEQUENCE_ITEMS_SQL = "WITH " + _ITEMS_CTE + """
SELECT history_id, customer_id, items FROM seqs"""

NEIGHBOR_PAIR_OCCURRENCES_SQL = "WITH " + _PAIRS_CTE + """
SELECT history_id, item, neighbor FROM pairs"""

PAIR_COUNTS_PER_HISTORY_SQL = "WITH " + _PAIRS_CTE + """
SELECT history_id, customer_id, item, neighbor, count(*)::BIGINT AS n
FROM pairs GROUP BY history_id, customer_id, item, neighbor"""

PAIR_COUNTS_PER_CUSTOMER_SQL = "WITH " + _PAIRS_CTE + """
SELECT customer_id, item, neighbor, count(*)::BIGINT AS n
FROM pairs GROUP BY customer_id, item, neighbor"""

PAIR_COUNTS_SQL = "WITH " + _PAIRS_CTE + """
SELECT item, neighbor, count(*)::BIGINT AS n FROM pairs GROUP BY item, neighbor"""

ITEM_MARGINALS_SQL = "WITH " + _PAIRS_CTE + """
SELECT item, count(*)::BIGINT AS total FROM pairs GROUP BY item"""

RELATIVE_FREQUENCIES_SQL = "WITH " + _PAIRS_CTE + """,
counts AS (SELECT item, neighbor, count(*) AS n FROM pairs GROUP BY item, neighbor)
SELECT item, neighbor, n / sum(n) OVER (PARTITION BY item) AS freq FROM counts"""

TOP_NEXT_ITEMS_SQL = "WITH " + _PAIRS_CTE + """,
counts AS (SELECT item, neighbor, count(*) AS n FROM pairs GROUP BY item, neighbor),
freqs AS (SELECT item, neighbor, n / sum(n) OVER (PARTITION BY item) AS freq FROM counts),
ranked AS (SELECT item, neighbor, freq,
                  row_number() OVER (PARTITION BY item ORDER BY freq DESC, neighbor) AS rank
           FROM freqs)
SELECT item, rank::INTEGER AS rank, neighbor, freq FROM ranked WHERE rank <= 5"""

ITEM_OCCURRENCES_SQL = "WITH " + _ITEMS_CTE + """
SELECT item, count(*)::BIGINT AS n, count(DISTINCT history_id)::BIGINT AS n_histories
FROM positions GROUP BY item"""

SECOND_THIRD_ITEMS_SQL = "WITH " + _ITEMS_CTE + """
SELECT history_id, items[2] AS first, items[3] AS second
FROM seqs WHERE len(items) >= 3"""


CUSTOMER_NEXT_ITEMS_SQL = "WITH " + _PAIRS_CTE + """,
counts AS (SELECT item, neighbor, count(*) AS n FROM pairs GROUP BY item, neighbor),
freqs AS (SELECT item, neighbor, n / sum(n) OVER (PARTITION BY item) AS freq FROM counts),
owned AS (SELECT DISTINCT customer_id, item FROM positions),
scores AS (SELECT o.customer_id, f.neighbor AS item, round(sum(f.freq), 9) AS score
           FROM owned o JOIN freqs f USING (item) GROUP BY o.customer_id, f.neighbor),
ranked AS (SELECT s.*, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item) AS rank
           FROM scores s ANTI JOIN owned o USING (customer_id, item) WHERE score > 0)
SELECT customer_id, rank::INTEGER AS rank, item, score FROM ranked WHERE rank <= 5"""
