"""The command line: report file contents, refusal of an existing output,
and exit codes."""

from __future__ import annotations

import glob
import os

import pytest

from nightowl import cli
from nightowl.plans import hourly
from nightowl.sources.tables import table_path


def test_posts_per_hour_report(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    assert cli.main(["posts-per-hour", table_path(small_dir, "dump_lines"), out]) == 0
    parts = [p for p in glob.glob(os.path.join(out, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    want = [f"{r.hour_bucket}\t{r.n}" for r in hourly.posts_per_hour(spark, small_dir).collect()]
    assert lines == want
    # The same output path again is refused.
    assert cli.main(["posts-per-hour", table_path(small_dir, "dump_lines"), out]) == 1


def test_keyword_report_with_keyword(spark, small_dir, tmp_path):
    out = str(tmp_path / "kw")
    assert cli.main(["keyword-posts-per-hour", table_path(small_dir, "dump_lines"), out, "--keyword", "SLEEP"]) == 0
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    want = "".join(f"{r.hour_bucket}\t{r.n}\n" for r in hourly.keyword_posts_per_hour(spark, small_dir).collect())
    assert text == want


def test_wrong_arguments_exit_2():
    with pytest.raises(SystemExit) as stop:
        cli.main(["posts-per-hour"])
    assert stop.value.code == 2
