"""The golden dump files: record counts and both hour histograms, at the
default chunking and at chunk sizes of a few lines, where every record and
every run of 'W' lines crosses chunk boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dump_rows import lines_df, rows_of_text
from golden_cases import GOLDEN, expected
from nightowl.operators import posts as post_ops
from nightowl.operators import records as record_ops
from nightowl.operators.histogram import count_by
from nightowl.operators.lines import time_line_hours


@pytest.fixture(scope="module")
def golden_lines(spark):
    rows = []
    for i, case in enumerate(GOLDEN):
        # Gaps in line numbers, as in real dumps: only the order matters.
        rows += rows_of_text(case["text"], file_id=i, start=10, step=3)
    return lines_df(spark, rows).repartition(5)


def _per_file(df, key="n"):
    out = {}
    for r in df.collect():
        out.setdefault(r["file_id"], []).append((r["hour_bucket"], r[key]))
    return {k: sorted(v) for k, v in out.items()}


def test_posts_per_hour_golden(golden_lines):
    got = _per_file(count_by(time_line_hours(golden_lines), "file_id", "hour_bucket"))
    for i, case in enumerate(GOLDEN):
        assert got.get(i, []) == sorted(expected(case["q1"])), case["name"]


@pytest.mark.parametrize("chunk_lines", [record_ops.DEFAULT_CHUNK_LINES, 1, 2, 3, 7])
def test_records_golden(golden_lines, chunk_lines):
    recs = record_ops.dump_records(golden_lines, chunk_lines).groupBy("file_id").count().collect()
    got = {r["file_id"]: r["count"] for r in recs}
    for i, case in enumerate(GOLDEN):
        assert got.get(i, 0) == case["records"], case["name"]


@pytest.mark.parametrize("chunk_lines", [record_ops.DEFAULT_CHUNK_LINES, 1, 2, 3, 7])
def test_keyword_posts_per_hour_golden(golden_lines, chunk_lines):
    posts = post_ops.valid_posts(golden_lines, chunk_lines).where(
        post_ops.contains_keyword(F.col("content"), "sleep")
    )
    got = _per_file(count_by(posts, "file_id", "hour_bucket"))
    for i, case in enumerate(GOLDEN):
        assert got.get(i, []) == sorted(expected(case["q2"])), case["name"]


def test_byte_order_mark_is_dropped(spark):
    text = "\ufeff" + GOLDEN[0]["text"]
    df = lines_df(spark, rows_of_text(text))
    got = post_ops.valid_posts(df).where(post_ops.contains_keyword(F.col("content"), "sleep"))
    assert sorted((r.hour_bucket,) for r in got.collect()) == [("00:00 - 00:59",), ("23:00 - 23:59",)]
    assert time_line_hours(df).count() == 3


def test_byte_order_mark_only_on_first_line(spark):
    # A mark in the middle of a file is text, so that line is no time line.
    df = lines_df(spark, [(1, 1, "T d 01"), (1, 2, "\ufeffT d 02")])
    assert [r.hour for r in time_line_hours(df).collect()] == [1]


def test_reappended_rows_count_once(spark):
    rows = rows_of_text(GOLDEN[0]["text"])
    df = lines_df(spark, rows + rows[:5])
    assert time_line_hours(df).count() == 3
    assert record_ops.dump_records(df).count() == 3
