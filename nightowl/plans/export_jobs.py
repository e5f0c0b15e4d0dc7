"""Tables written for analysts and for later jobs.

``keyword_posts_export`` writes every keyword post with its time, user,
content and file path, partitioned by post date, one folder per keyword, so
analysts can read one keyword and prune by date. ``dump_lines_compaction``
rewrites the raw line table as clean lines with their file's path,
partitioned by landing date; re-running only appends lines it does not hold
yet, so the store grows with the dumps without rewriting them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightowl.functions.clock import post_date_of
from nightowl.operators.lines import LINE_KEY, split_lines
from nightowl.operators.posts import DEFAULT_KEYWORD, contains_keyword, post_candidates
from nightowl.session import fresh_dir
from nightowl.sources import tables

EXPORT_SCHEMA = (
    "file_id BIGINT, line_no BIGINT, seq INT, path STRING, post_date DATE, hour INT, user STRING, "
    "time_line STRING, content STRING"
)
EXPORT_COLUMNS = ["file_id", "line_no", "seq", "path", "post_date", "hour", "user", "time_line", "content"]


def keyword_posts_table(dump_lines: DataFrame, dump_files: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every tagged post containing ``keyword`` (each copy of a repeated post),
    with its file path, post date, hour and user where they exist.

    The manifest is joined after the posts are filtered, so only matching
    posts meet it; it has one row per file."""
    posts = post_candidates(dump_lines).where(F.col("tagged") & contains_keyword(F.col("content"), keyword))
    files = dump_files.select("file_id", "path")
    return (
        posts.withColumn("post_date", post_date_of(F.col("time_line")))
        .join(files, "file_id", "left")
        .select(*EXPORT_COLUMNS)
    )


def export_folder(output: str, keyword: str) -> str:
    """The folder holding one keyword's export: the keyword, lower-cased,
    with every character outside ``a-z0-9_-`` written as ``%XX`` of its UTF-8
    bytes, so any keyword maps to one safe folder name."""
    safe = "".join(
        ch if (ch.isascii() and (ch.isalnum() or ch in "_-")) else "".join(f"%{b:02X}" for b in ch.encode("utf-8"))
        for ch in keyword.lower()
    )
    return os.path.join(output, f"keyword={safe}")


def write_keyword_posts_export(posts: DataFrame, output: str, keyword: str) -> str:
    """Write the export for ``keyword`` partitioned by post date, replacing
    that keyword's earlier export (and only it). Returns its folder."""
    folder = export_folder(output, keyword)
    # Rebalancing gives a small date one task and splits a large one by size.
    posts.hint("rebalance", "post_date").write.mode("overwrite").partitionBy("post_date").parquet(folder)
    return folder


def keyword_posts_export(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Export the keyword posts of ``folder``'s dumps and return the export."""
    posts = keyword_posts_table(tables.dump_lines(spark, folder), tables.dump_files(spark, folder), keyword)
    written = write_keyword_posts_export(posts, fresh_dir(spark, "keyword-posts-export"), keyword)
    return spark.read.schema(EXPORT_SCHEMA).parquet(written).select(*EXPORT_COLUMNS)


STORE_SCHEMA = "file_id BIGINT, line_no BIGINT, seq INT, line STRING, path STRING, landed_date DATE"
STORE_COLUMNS = ["file_id", "line_no", "seq", "line", "path", "landed_date"]


def compacted_lines(dump_lines: DataFrame, dump_files: DataFrame) -> DataFrame:
    """Clean lines (as ``split_lines``) with their file's path and landing date."""
    files = dump_files.select("file_id", "path", F.to_date("landed_at").alias("landed_date"))
    return split_lines(dump_lines).join(files, "file_id", "left").select(*STORE_COLUMNS)


def compact_dump_lines(spark: SparkSession, dump_lines: DataFrame, dump_files: DataFrame, store: str) -> DataFrame:
    """Append to ``store`` the lines it does not hold yet; return the store.

    Only the stored keys of files that have incoming rows are read for the
    comparison, so a re-run costs a scan of three narrow columns of those
    files, not a rewrite. Running twice on the same input appends nothing.
    """
    incoming = compacted_lines(dump_lines, dump_files)
    try:
        stored = spark.read.schema(STORE_SCHEMA).parquet(store).select(*LINE_KEY)
        touched = incoming.select("file_id").distinct()
        incoming = incoming.join(stored.join(touched, "file_id", "left_semi"), LINE_KEY, "left_anti")
    except AnalysisException as error:
        if not tables.is_missing_path(error):
            raise
    incoming.hint("rebalance", "landed_date").write.mode("append").partitionBy("landed_date").parquet(store)
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*STORE_COLUMNS)


def dump_lines_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact ``folder``'s dumps into a new store and return it."""
    store = fresh_dir(spark, "dump-lines-store")
    return compact_dump_lines(spark, tables.dump_lines(spark, folder), tables.dump_files(spark, folder), store)
