"""Typed readers for the input tables.

Every table is read with an explicit schema, so nothing is inferred from data and a column that
changes type upstream fails loudly instead of silently changing results.  Tables are Parquet; Spark
pushes filters and column selections down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the input tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "corpus_files": "block_id bigint, file string, content string",
    "faculty_csv": "block_id bigint, file string, content string",
    "access_log": "log_id bigint, source_file string, line string, ingested_at timestamp",
    "corpus_lines": "line_id bigint, file string, line_no bigint, line string",
    "histories": "history_id bigint, customer_id bigint, file string, line_no bigint, line string",
    "matrix_entries": "entry_id bigint, matrix string, line string",
    "dense_left": "row_no bigint, line string",
    "dense_right": "row_no bigint, line string",
    "faculty": ("faculty_id bigint, rank string, discipline string, yrs_since_phd int, "
                "yrs_service int, sex string, salary double"),
    "quakes": "quake_id bigint, lat double, lon double, depth int, mag double, stations int",
    "car_models": ("model string, mpg double, cyl int, disp double, hp int, drat double, wt double, "
                   "qsec double, vs int, am int, gear int, carb int"),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream: files that appear under its location arrive as new rows.

    The location may be a single Parquet file or a folder of Parquet files; new files dropped into a
    folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = folder.rstrip("/")
    # A glob with an explicit base path lets the file source accept a single-file table as well as a
    # folder of part files.
    return reader.option("basePath", folder).parquet(f"{folder}/{name}.parque[t]")
