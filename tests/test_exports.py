"""Written tables: the keyword export and the compacted line store."""

from __future__ import annotations

from pyspark.sql import functions as F

from nightowl.operators.lines import split_lines
from nightowl.operators.posts import keyword_posts
from nightowl.plans import export_jobs
from nightowl.sources import tables


def test_compaction_is_idempotent_and_appends_only_new_lines(spark, odd_dir, tmp_path):
    lines = tables.dump_lines(spark, odd_dir)
    files = tables.dump_files(spark, odd_dir)
    store = str(tmp_path / "store")
    early = lines.where(F.col("line_no") % 2 == 0)
    first = export_jobs.compact_dump_lines(spark, early, files, store)
    n_first = first.count()
    assert n_first == split_lines(early).count()
    export_jobs.compact_dump_lines(spark, early, files, store)
    assert first.count() == n_first
    full = export_jobs.compact_dump_lines(spark, lines, files, store)
    key = ["file_id", "line_no", "seq"]
    assert full.count() == full.select(*key).distinct().count()
    assert sorted(map(tuple, full.select(*key, "line").collect())) == sorted(
        map(tuple, split_lines(lines).select(*key, "line").collect())
    )


def test_export_holds_every_keyword_post_and_rerun_replaces(spark, odd_dir, tmp_path):
    lines = tables.dump_lines(spark, odd_dir)
    files = tables.dump_files(spark, odd_dir)
    out = str(tmp_path / "export")
    posts = export_jobs.keyword_posts_table(lines, files, "sleep")
    folder = export_jobs.write_keyword_posts_export(posts, out, "sleep")
    export_jobs.write_keyword_posts_export(posts, out, "sleep")
    back = spark.read.parquet(folder)
    key = ["file_id", "line_no", "seq"]
    assert sorted(map(tuple, back.select(*key).collect())) == sorted(
        map(tuple, keyword_posts(lines, "sleep").select(*key).collect())
    )
    assert export_jobs.export_folder(out, "Sleep ") != export_jobs.export_folder(out, "sleep")


def test_export_without_matches_has_its_columns(spark, small_dir):
    found = export_jobs.keyword_posts_export(spark, small_dir, "no post says this")
    assert found.columns == export_jobs.EXPORT_COLUMNS and found.count() == 0
