"""Landing curve, local hours and distinctive terms on small dumps made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from dump_rows import lines_df, rows_of_text

from nightowl.operators.posts import valid_posts
from nightowl.plans.text_jobs import distinctive_terms
from nightowl.sources import tables
from nightowl.sources.text_dumps import read_dump_text


def post(time: str, content: str) -> str:
    return f"T\t{time}\nU\tann\nW\t{content}\n\n"


@pytest.fixture(scope="module")
def dumps(spark):
    late = post("2021-03-01 23:30:00", "a") + post("2021-03-02 01:00:00", "b")
    rows = rows_of_text(late, 1) + rows_of_text(late + post("2021-03-02 02:00:00", "c"), 2) + rows_of_text(post("2021-07-01 10:00:00", "d"), 3)
    files = [(1, "x", "oslo", datetime(2021, 3, 3, 1)), (2, "x", "pune", datetime(2021, 3, 9)), (4, "y", None, datetime(2021, 3, 9))]
    return lines_df(spark, rows), spark.createDataFrame(files, tables.DUMP_FILES_SCHEMA)


def test_distinctive_terms_keep_exact_threshold(spark):
    # 'nap' is in 2 of 3 posts at 01 and in 2 of 6 altogether: a lift of exactly 2.
    text = "".join(post(f"2021-03-01 {h}:00:00", c) for h, c in [("01", "nap nap x"), ("01", "nap"), ("01", "x"), ("02", "x"), ("02", "y"), ("02", "y")])
    got = distinctive_terms(valid_posts(lines_df(spark, rows_of_text(text))), min_posts=2, min_lift=2)
    assert sorted((r.hour_bucket[:2], r.term, r.n_posts, r.lift) for r in got.collect()) == [("01", "nap", 2, 2.0), ("02", "y", 2, 2.0)]


def test_malformed_bytes_become_replacement_characters(spark, tmp_path):
    # A Latin-1 byte in a UTF-8 file, as a broken collector would write it.
    (tmp_path / "dump.txt").write_bytes(b"W\tcaf\xe9 nap\r\nW\tok\n")
    lines = read_dump_text(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["W\tcaf\ufffd nap", "W\tok"]
