"""Jobs on posts against the plain-Python rules, over the whole ``odd`` tables."""

from __future__ import annotations

import datetime
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from dump_rows import lines_df, rows_of_text
from nightowl.operators.histogram import count_by_bucket
from nightowl.operators.post_facts import hourly_posts
from nightowl.operators.records import chunked_lines, record_lines
from nightowl.plans import label_jobs, record_jobs
from nightowl.sources import tables


@pytest.fixture(scope="module")
def odd_rows(odd_dir):
    return [tuple(r.values()) for r in pq.read_table(tables.table_path(odd_dir, "dump_lines"), columns=["file_id", "line_no", "line"]).to_pylist()]


@pytest.fixture(scope="module")
def tagged(odd_rows):
    """``key: (time line, content)`` of tagged records."""
    found = {}
    for f, n, s, rec in bf.all_records(odd_rows):
        if len(rec) >= 3 and bf.jtrim(rec[0]).startswith("T") and bf.jtrim(rec[2]).startswith("W"):
            found[f, n, s] = (bf.jtrim(rec[0]), bf.jtrim(bf.jtrim(rec[2])[1:]).lower())
    return found


def keyed(df, *values):
    rows = df.collect()
    found = {(r.file_id, r.line_no, r.seq): tuple(r[v] for v in values) for r in rows}
    assert len(found) == len(rows)
    return found


def test_tagged_and_keyword_posts(spark, odd_dir, tagged):
    assert keyed(record_jobs.tagged_posts(spark, odd_dir), "time_line", "content") == tagged
    wanted = {k: v for k, v in tagged.items() if "sleep" in v[1]}
    assert keyed(record_jobs.keyword_posts(spark, odd_dir), "time_line", "content") == wanted


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 50, 1 << 18])
def test_keyword_counts_at_any_chunk_size(spark, odd_dir, odd_rows, chunk_lines):
    posts = hourly_posts(tables.dump_lines(spark, odd_dir), "Sleep", chunk_lines=chunk_lines)
    assert {r.hour_bucket: r.n for r in count_by_bucket(posts.where("has_keyword")).collect()} == bf.keyword_posts_per_hour(odd_rows)


def test_no_text_is_shuffled_for_keyword_counts(spark, odd_dir):
    posts = hourly_posts(tables.dump_lines(spark, odd_dir), "sleep")
    plan = posts._jdf.queryExecution().optimizedPlan().toString()
    spread = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert spread
    posts.collect()
    final = posts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # The second pass over the lines reads the first one's shuffle: the text is scanned once.
    assert final.count("line:string") == 1 and "ReusedExchange" in final


def test_records_over_chunk_borders(spark):
    text = "﻿T\t2021-03-01 05:00:00\nU\ta\nW\tsleep\n\nW\nW\nT\t2021-03-01 06:00:00\n﻿W x\nW sleep\nW sleep\nT 1 7\nx\nW sleep\n"
    rows = rows_of_text(text, step=3)
    for chunk_lines in (1, 2, 4, 7, 100):
        got = count_by_bucket(hourly_posts(lines_df(spark, rows), "sleep", chunk_lines=chunk_lines).where("has_keyword"))
        assert {r.hour_bucket: r.n for r in got.collect()} == bf.keyword_posts_per_hour(rows)


def test_lines_stay_spread_however_small_they_are(spark):
    rows = [row for file_id in range(40) for row in rows_of_text("T 2021-03-01 10:00\nU a\nW b\n\n", file_id)]
    for lines in (record_lines(lines_df(spark, rows)), chunked_lines(lines_df(spark, rows))):
        assert lines.select(F.spark_partition_id()).distinct().count() > 1


def test_watch_keywords(spark, odd_dir, tagged):
    listed = pq.read_table(tables.table_path(odd_dir, "watch_keywords"))["keyword"].to_pylist()
    words = {bf.jtrim(w).lower() for w in listed if w and bf.jtrim(w)}
    want = Counter((w, bf.label(h)) for line, content in tagged.values() if (h := bf.hour_of(line)) is not None for w in words if w in content)
    got = {(r.keyword, r.hour_bucket): r.n for r in label_jobs.watch_keyword_posts_per_hour(spark, odd_dir).collect()}
    assert got == want


def test_keyword_hour_anomalies(spark, odd_dir, tagged):
    counts = Counter()
    for line, content in tagged.values():
        if "sleep" in content and (h := bf.hour_of(line)) is not None and 0 <= h <= 23 and (d := bf.post_date(line)):
            counts[d, h] += 1
    first, last = min(d for d, _ in counts), max(d for d, _ in counts)
    days = [first + datetime.timedelta(k) for k in range((last - first).days + 1)]
    want = set()
    for h in range(24):
        for k, day in enumerate(days):
            past = [counts[d, h] for d in days[max(0, k - 28) : k]]
            if len(past) >= 7:
                mean, spread = statistics.fmean(past), statistics.pstdev(past)
                if counts[day, h] - mean >= 3 * spread if spread else counts[day, h] > mean:
                    want.add((day, h, counts[day, h]))
    got = record_jobs.keyword_hour_anomalies(spark, odd_dir).collect()
    assert {(r.post_date, r.hour, r.n) for r in got} == want and len(got) == len(want)


def quiet_by_loops(rows) -> dict:
    times = defaultdict(set)
    posts = []
    for _, line, _, content, hour, user in bf.valid_posts(rows):
        if user is not None and (t := bf.post_time(line)):
            times[user].add(t)
            posts.append((user, t, bf.label(hour), "sleep" in content))
    following = {(u, a): (b - a).total_seconds() for u, own in times.items() for a, b in zip(sorted(own), sorted(own)[1:])}
    found = defaultdict(list)
    for user, t, bucket, has_keyword in posts:
        if (user, t) in following:
            found[bucket, has_keyword].append(following[user, t])
    return {k: (len(v), statistics.median(v)) for k, v in found.items()}
