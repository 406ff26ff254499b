"""Every query that SQL can state is compared row for row with its DuckDB statement.

The comparison runs over the sf0.01 tables and over the small tables full of nulls, copies and
repeated keys, so both the common path and the odd rows are covered.
"""

from __future__ import annotations

import pytest

from tessera.plans import cars, cooccurrence, logs, matrices, stats, text

from .conftest import assert_same_rows

CASES = [
    (cooccurrence.sequence_parse, cooccurrence.SEQUENCE_ITEMS_SQL),
    (cooccurrence.neighbor_pairs, cooccurrence.NEIGHBOR_PAIR_OCCURRENCES_SQL),
    (cooccurrence.pair_counts_by_sequence, cooccurrence.PAIR_COUNTS_PER_HISTORY_SQL),
    (cooccurrence.customer_pair_counts, cooccurrence.PAIR_COUNTS_PER_CUSTOMER_SQL),
    (cooccurrence.pair_counts, cooccurrence.PAIR_COUNTS_SQL),
    (cooccurrence.item_marginals, cooccurrence.ITEM_MARGINALS_SQL),
    (cooccurrence.relative_freq_pairs, cooccurrence.RELATIVE_FREQUENCIES_SQL),
    (cooccurrence.relative_freq_stripes, cooccurrence.RELATIVE_FREQUENCIES_SQL),
    (cooccurrence.relative_freq_hybrid, cooccurrence.RELATIVE_FREQUENCIES_SQL),
    (cooccurrence.top_next_items, cooccurrence.TOP_NEXT_ITEMS_SQL),
    (cooccurrence.item_counts, cooccurrence.ITEM_OCCURRENCES_SQL),
    (cooccurrence.item_positions_sorted, cooccurrence.SECOND_THIRD_ITEMS_SQL),
    (logs.access_log_parse, logs.PARSED_REQUESTS_SQL),
    (logs.log_rejects, logs.REJECTED_LINES_SQL),
    (logs.valid_log_records, logs.VALID_RECORDS_SQL),
    (logs.host_avg_bytes, logs.HOST_MEAN_LAST_FIELD_SQL),
    (logs.host_byte_partials, logs.HOST_PARTIALS_PER_FILE_SQL),
    (logs.host_avg_bytes_merged, logs.HOST_MEAN_LAST_FIELD_SQL),
    (logs.host_traffic, logs.HOST_TRAFFIC_SQL),
    (logs.host_avg_nonzero_bytes, logs.HOST_MEAN_NONZERO_SQL),
    (logs.top_hosts_by_name, logs.LAST_10_HOSTS_BY_NAME_SQL),
    (logs.top_hosts_by_avg_bytes, logs.TOP_10_HOSTS_BY_MEAN_SQL),
    (logs.path_requests, logs.REQUESTS_PER_PATH_SQL),
    (matrices.sparse_matrix_parse, matrices.COORDINATE_ENTRIES_SQL),
    (matrices.sparse_matrix_rejects, matrices.REJECTED_COORDINATE_LINES_SQL),
    (matrices.sparse_matmul, matrices.TOUCHED_PRODUCT_SQL),
    (matrices.sparse_matmul_matched, matrices.MATCHED_PRODUCT_SQL),
    (matrices.dense_matrix_parse, matrices.DENSE_ENTRIES_SQL),
    (matrices.dense_matmul, matrices.DENSE_PRODUCT_SQL),
    (matrices.dense_matrix_rejects, matrices.REJECTED_DENSE_ROWS_SQL),
    (stats.faculty_clean, stats.FACULTY_CLEAN_SQL),
    (stats.salary_by_rank_stats, stats.SALARY_MEAN_VARIANCE_BY_RANK_SQL),
    (stats.quake_mag_by_stations, stats.MAGNITUDE_MEAN_STDDEV_BY_STATION_SQL),
    (stats.salary_max, stats.MAX_SALARY_SQL),
    (stats.salary_second_largest, stats.SECOND_LARGEST_SALARY_SQL),
    (cars.car_mean_wt_by_cyl, cars.CAR_MEAN_WEIGHT_BY_CYL_SQL),
    (cars.car_count_by_cyl, cars.CAR_WEIGHED_COUNT_BY_CYL_SQL),
    (cars.car_low_mpg, cars.CAR_LOW_MPG_SQL),
    (cars.car_weight_tons, cars.CAR_WEIGHT_TONS_SQL),
    (cars.car_high_gear, cars.CAR_HIGH_GEAR_SQL),
    (cars.car_mpg_preview, cars.CAR_MPG_PREVIEW_SQL),
    (cars.car_carb_in_range, cars.CAR_CARB_IN_RANGE_SQL),
    (text.word_count, text.WORD_COUNTS_SQL),
    (text.word_count_by_file, text.WORD_COUNTS_BY_FILE_SQL),
    (text.word_count_merged, text.WORD_COUNTS_SQL),
    (text.top_words, text.TOP_20_WORDS_SQL),
    (text.line_offsets, text.LINE_BYTE_OFFSETS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, tables, query, sql):
    folder = f"{data_root}/{tables}"
    assert_same_rows(query(spark, folder), folder, sql)


def test_file_selection_matches_sql(spark, sf001):
    files = [r.file for r in spark.read.parquet(f"{sf001}/corpus_lines.parquet")
             .select("file").distinct().orderBy("file").limit(3).collect()]
    names = files[:2] + [files[2].upper(), "no/such/file.txt"]
    quoted = ", ".join("'" + n.replace("'", "''") + "'" for n in names)
    sql = f"SELECT line_id, file, line_no, line FROM corpus_lines WHERE file IN ({quoted})"
    assert_same_rows(text.text_scan_by_file(spark, sf001, names), sf001, sql)
