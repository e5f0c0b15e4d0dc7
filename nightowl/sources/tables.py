"""Readers for the post-dump tables, always with their declared schemas.

A folder of tables holds one Parquet dataset per table name
(``<folder>/<name>.parquet``). Declaring the schema instead of inferring it
means a job never depends on what the first file happens to contain, and the
Parquet scan still prunes columns and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DUMP_LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line STRING"
DUMP_FILES_SCHEMA = "file_id BIGINT, path STRING, source STRING, landed_at TIMESTAMP_NTZ"
WATCH_KEYWORDS_SCHEMA = "keyword_id BIGINT, list_name STRING, keyword STRING, added_at TIMESTAMP_NTZ"
POST_LABELS_SCHEMA = (
    "label_id BIGINT, file_id BIGINT, line_no BIGINT, annotator STRING, "
    "about_sleep BOOLEAN, labeled_at TIMESTAMP_NTZ"
)

SOURCE_TIME_ZONES_SCHEMA = "zone_id BIGINT, source STRING, time_zone STRING"
FILE_COMPLETIONS_SCHEMA = "mark_id BIGINT, file_id BIGINT, completed_at TIMESTAMP_NTZ"

SCHEMAS = {
    "dump_lines": DUMP_LINES_SCHEMA,
    "dump_files": DUMP_FILES_SCHEMA,
    "watch_keywords": WATCH_KEYWORDS_SCHEMA,
    "post_labels": POST_LABELS_SCHEMA,
    "source_time_zones": SOURCE_TIME_ZONES_SCHEMA,
    "file_completions": FILE_COMPLETIONS_SCHEMA,
}


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def dump_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_files")


def watch_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_keywords")


def post_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_labels")


def source_time_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_time_zones")
