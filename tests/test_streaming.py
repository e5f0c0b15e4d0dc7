"""Incremental and streaming jobs: after input lands in several batches, with
a restart in between, each result equals its batch job over the same input."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nightowl.functions.clock import post_date_of
from nightowl.operators.histogram import count_by
from nightowl.operators.lines import time_line_hours
from nightowl.operators.posts import valid_posts
from nightowl.operators.records import dump_records
from nightowl.plans import hourly
from nightowl.sources.tables import table_path
from nightowl.streaming import landed_files


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_tables(odd_dir):
    return pq.read_table(table_path(odd_dir, "dump_lines")), pq.read_table(table_path(odd_dir, "dump_files"))


def listed_lines(spark, lines_path, manifest_folder):
    lines = spark.read.parquet(lines_path)
    listed = spark.read.parquet(manifest_folder).select("file_id")
    return lines.join(listed, "file_id", "left_semi")


def test_posts_per_hour_incremental_in_two_runs(spark, odd_dir, odd_tables, tmp_path):
    _, files = odd_tables
    manifest = str(tmp_path / "manifest")
    state = str(tmp_path / "state")
    lines_path = table_path(odd_dir, "dump_lines")
    order = pc.sort_indices(files, sort_keys=[("landed_at", "ascending")])
    files = files.take(order)
    half = files.num_rows // 2
    os.makedirs(manifest)
    pq.write_table(files.slice(0, half), os.path.join(manifest, "part-000.parquet"))
    first = landed_files.posts_per_hour_incremental(spark, lines_path, manifest, state)
    assert rows_of(first) == rows_of(hourly.hour_histogram(listed_lines(spark, lines_path, manifest)))
    pq.write_table(files.slice(half), os.path.join(manifest, "part-001.parquet"))
    # A second run with the same state only counts the newly listed files.
    second = landed_files.posts_per_hour_incremental(spark, lines_path, manifest, state)
    assert rows_of(second) == rows_of(hourly.hour_histogram(listed_lines(spark, lines_path, manifest)))
    # A run with nothing new changes nothing.
    again = landed_files.posts_per_hour_incremental(spark, lines_path, manifest, state)
    assert rows_of(again) == rows_of(second)


def test_incremental_counts_each_file_once_however_the_manifest_changes(spark, odd_dir, odd_tables, tmp_path):
    _, files = odd_tables
    manifest, state, lines_path = str(tmp_path / "dump_files.parquet"), str(tmp_path / "state"), table_path(odd_dir, "dump_lines")
    # The manifest is one file that grows in place, then the same rows in another order.
    for part in (files.slice(0, files.num_rows // 2), files, files.take(pa.array(range(files.num_rows)[::-1]))):
        pq.write_table(part, manifest)
        got = landed_files.keyword_posts_per_hour_incremental(spark, lines_path, manifest, state)
        assert rows_of(got) == rows_of(hourly.keyword_hour_histogram(listed_lines(spark, lines_path, manifest)))


def test_incremental_counts_lines_that_arrive_after_their_file_was_listed(spark, odd_dir, odd_tables, tmp_path):
    lines, _ = odd_tables
    manifest, state, lines_path = table_path(odd_dir, "dump_files"), str(tmp_path / "state"), str(tmp_path / "dump_lines.parquet")
    late = pc.equal(pc.bit_wise_and(lines["file_id"], 1), 1)
    for part in (lines.filter(pc.invert(late)), lines):
        pq.write_table(part, lines_path)
        got = landed_files.posts_per_hour_incremental(spark, lines_path, manifest, state)
        assert rows_of(got) == rows_of(hourly.hour_histogram(listed_lines(spark, lines_path, manifest)))


def current_deliveries(spark, lines_path, manifest):
    newest = Window.partitionBy("path").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    current = spark.read.parquet(manifest).withColumn("r", F.row_number().over(newest)).where("r = 1")
    return hourly.hour_histogram(spark.read.parquet(lines_path).join(current, "file_id", "left_semi"))


def late_cutoff(spark, lines_path, manifest):
    timed = time_line_hours(spark.read.parquet(lines_path), derived={"post_date": post_date_of(F.col("time_line"))})
    listed = spark.read.parquet(manifest).select("file_id", "landed_at")
    kept = timed.where("post_date IS NOT NULL AND hour BETWEEN 0 AND 23").join(listed, "file_id")
    return count_by(kept.where(F.datediff(F.to_date("landed_at"), "post_date") < 8), "post_date", "hour")


def alerts(spark, lines_path, manifest):
    """Alerts by walking the files in landing order."""
    files = {r.file_id: r.landed_at for r in spark.read.parquet(manifest).collect()}
    posts = valid_posts(spark.read.parquet(lines_path)).where(F.contains("content", F.lit("sleep")) & F.col("hour").between(0, 23))
    posts = posts.select("file_id", post_date_of(F.col("time_line")).alias("post_date"), "hour").where("post_date IS NOT NULL").collect()
    counts, first = Counter(), {}
    for r in sorted((r for r in posts if r.file_id in files), key=lambda r: (files[r.file_id], r.file_id)):
        if (files[r.file_id].date() - r.post_date).days < 8:
            counts[r.post_date, r.hour] += 1
            if counts[r.post_date, r.hour] == 3:
                first[r.post_date, r.hour] = files[r.file_id]
    return spark.createDataFrame([(*k, counts[k], at) for k, at in first.items()], "post_date date, hour int, n long, at timestamp_ntz")


def split_lines_table(lines: pa.Table, folder: str, parts: int) -> None:
    """Write the line rows as ``parts`` files in a scrambled order, so copies
    of a repeated row and lines of one file land in different batches."""
    os.makedirs(folder, exist_ok=True)
    n = lines.num_rows
    order = pa.array(sorted(range(n), key=lambda i: (i * 7919) % n))
    lines = lines.take(order)
    step = -(-n // parts)
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(lines.slice(i * step, step), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
