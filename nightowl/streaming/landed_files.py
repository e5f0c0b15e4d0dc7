"""Results kept current as dump files land.

A run reads the file manifest (``dump_files``) as a table, however it grew or
was rewritten, and takes the listed files that have lines and were not taken
before, in landing order. Records never span files, so per-file results are exact
and add up. A listed file without lines so far is looked for again in the next run.

Every job keeps its state in batch stores under one state folder (see
``nightowl.streaming.batches``). The ``files`` store is the ledger: it is written
last, and only batches in it count. A run that stops halfway leaves its batch out
of the ledger, and the next run writes it anew, so nothing is lost or counted twice.

Reading a batch's lines is a semi join of ``dump_lines`` with the batch's
file ids, which Spark broadcasts when the list is small; a line table laid
out by file or landing date (``dump_lines_compaction``) lets the scan skip the
rest.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightowl.functions.clock import post_date_of, post_time_of
from nightowl.operators.histogram import count_by
from nightowl.operators.lines import explode_non_null, time_line_hours
from nightowl.operators.post_facts import hourly_posts
from nightowl.operators.posts import DEFAULT_KEYWORD
from nightowl.operators.records import dump_records
from nightowl.session import stored
from nightowl.sources import tables
from nightowl.streaming.batches import latest_batch_id, read_batch, read_batches, read_latest, write_batch

FILE_COUNTS_SCHEMA = "file_id BIGINT, hour_bucket STRING, n BIGINT"
FILES_SCHEMA = "file_id BIGINT, landed_at TIMESTAMP_NTZ"


def read_lines(spark: SparkSession, dump_lines_path: str) -> DataFrame:
    return spark.read.schema(tables.DUMP_LINES_SCHEMA).parquet(dump_lines_path)


def lines_of(dump_lines: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of ``dump_lines`` that belong to the files in ``files``."""
    return dump_lines.join(files.select("file_id").distinct(), "file_id", "left_semi")


def _paths(state: str) -> dict[str, str]:
    return {name: os.path.join(state, name) for name in ("checkpoint", "files", "histogram", "counts", "alerts", "records", "claimed", "final", "open")}


def _keep_histogram_current(spark: SparkSession, dump_lines_path: str, dump_files_path: str, state: str, counted_rows) -> DataFrame:
    """Shared run of the two incremental hour histograms.

    The ``files`` store holds the hour counts of every counted file. A run reads
    the manifest as a table, however it grew or was rewritten, and counts the
    listed files that the store lacks. Counts and file ids are one write, so a
    run that stops halfway leaves neither. A listed file without lines so far is
    looked for again in the next run.
    """
    store = _paths(state)["files"]
    done = read_batches(spark, store, FILE_COUNTS_SCHEMA).select("file_id")
    listed = spark.read.schema(tables.DUMP_FILES_SCHEMA).parquet(dump_files_path).select("file_id")
    lines = lines_of(read_lines(spark, dump_lines_path), listed.join(done, "file_id", "left_anti"))
    counts = count_by(counted_rows(lines), "file_id", "hour_bucket")
    # A file without any counted row is counted too.
    added = lines.select("file_id").distinct().join(counts, "file_id", "left")
    latest = latest_batch_id(spark, store)
    write_batch(added, store, 0 if latest is None else latest + 1)
    return stored_histogram(spark, state)


def stored_histogram(spark: SparkSession, state: str) -> DataFrame:
    """The histogram of all counted files, sorted by label."""
    counts = read_batches(spark, _paths(state)["files"], FILE_COUNTS_SCHEMA).where(F.col("n") > 0)
    return counts.groupBy("hour_bucket").agg(F.sum("n").alias("n")).orderBy("hour_bucket")


def counted_files(spark: SparkSession, state: str) -> DataFrame:
    """``file_id`` of every file in the histogram."""
    return read_batches(spark, _paths(state)["files"], FILE_COUNTS_SCHEMA).select("file_id").distinct()


def _time_lines(lines: DataFrame) -> DataFrame:
    return time_line_hours(lines, keep_text=False)


def _keyword_posts(keyword: str):
    return lambda lines: hourly_posts(lines, keyword).where("has_keyword")


def posts_per_hour_incremental(
    spark: SparkSession,
    dump_lines_path: str,
    dump_files_path: str,
    state: str,
) -> DataFrame:
    """Add the time lines of newly listed files to the stored hour histogram;
    return the stored histogram."""
    return _keep_histogram_current(spark, dump_lines_path, dump_files_path, state, _time_lines)


def keyword_posts_per_hour_incremental(
    spark: SparkSession,
    dump_lines_path: str,
    dump_files_path: str,
    state: str,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Add the keyword posts of newly listed files to the stored keyword
    histogram; return the stored histogram."""
    return _keep_histogram_current(spark, dump_lines_path, dump_files_path, state, _keyword_posts(keyword))


def _listed(spark: SparkSession, dump_files_path: str) -> DataFrame:
    return spark.read.schema(tables.DUMP_FILES_SCHEMA).parquet(dump_files_path).dropDuplicates(["file_id"])


def _take_landed(
    spark: SparkSession, dump_lines_path: str, dump_files_path: str, state: str,
    handle: Callable[[DataFrame, DataFrame, int], None], files_per_batch: int | None,
) -> None:
    """Call ``handle(lines, files, batch_id)`` for the files to take, oldest landing first.

    All at once, or ``files_per_batch`` at a time. ``handle`` writes its results
    as batch ``batch_id`` of its own stores.
    """
    p = _paths(state)
    while True:
        latest = latest_batch_id(spark, p["files"])
        batch_id = 0 if latest is None else latest + 1
        lines = read_lines(spark, dump_lines_path)
        taken = read_batches(spark, p["files"], FILES_SCHEMA).select("file_id")
        ready = _listed(spark, dump_files_path).join(taken, "file_id", "left_anti").join(lines.select("file_id"), "file_id", "left_semi")
        ready = ready.select("file_id", "landed_at")
        if files_per_batch:
            ready = ready.orderBy("landed_at", "file_id").limit(files_per_batch)
        # Written down first, so that lines which arrive meanwhile do not change what the batch holds.
        write_batch(ready, p["claimed"], batch_id)
        files = read_batch(spark, p["claimed"], FILES_SCHEMA, batch_id)
        if files.isEmpty():
            return
        handle(lines_of(lines, files), files, batch_id)
        write_batch(files, p["files"], batch_id)
        if not files_per_batch:
            return


def _taken(spark: SparkSession, state: str, store: str, schema: str) -> DataFrame:
    """The rows of a store that finished batches wrote."""
    latest = latest_batch_id(spark, _paths(state)["files"])
    return read_batches(spark, _paths(state)[store], schema, before=0 if latest is None else latest + 1).drop("batch")


def _landed_until(spark: SparkSession, dump_files_path: str, state: str, files: DataFrame):
    """The landing time up to which every listed file has been taken, ``files``
    included. Files still without lines hold it back."""
    taken = read_batches(spark, _paths(state)["files"], FILES_SCHEMA).select("file_id", "landed_at").unionByName(files)
    waiting = _listed(spark, dump_files_path).join(taken, "file_id", "left_anti")
    newest, oldest = taken.agg(F.max("landed_at")).first()[0], waiting.agg(F.min("landed_at")).first()[0]
    return newest if oldest is None else min(newest, oldest)


PER_FILE_SCHEMA = "path STRING, file_id BIGINT, landed_at TIMESTAMP_NTZ, hour_bucket STRING, n BIGINT"


def relanded_file_upsert_hour_counts(
    spark: SparkSession, dump_lines_path: str, dump_files_path: str, state: str
) -> DataFrame:
    """Hour histogram over the current delivery of every path.

    New files are counted as in ``posts_per_hour_incremental``. Then each path's counts
    are replaced by those of its delivery with the latest ``landed_at`` (ties: larger
    file id), also if that one has no lines so far; the result sums these.
    """
    _keep_histogram_current(spark, dump_lines_path, dump_files_path, state, _time_lines)
    newest_first = Window.partitionBy("path").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    current = _listed(spark, dump_files_path).withColumn("rank", F.row_number().over(newest_first)).where("rank = 1")
    counts = read_batches(spark, _paths(state)["files"], FILE_COUNTS_SCHEMA).drop("batch")
    latest = latest_batch_id(spark, _paths(state)["counts"])
    merged = current.select("path", "file_id", "landed_at").join(counts, "file_id")
    write_batch(merged, _paths(state)["counts"], 0 if latest is None else latest + 1)
    return current_delivery_histogram(spark, state)


def current_delivery_histogram(spark: SparkSession, state: str) -> DataFrame:
    counts = read_latest(spark, _paths(state)["counts"], PER_FILE_SCHEMA).where("n > 0")
    return counts.groupBy("hour_bucket").agg(F.sum("n").alias("n")).orderBy("hour_bucket")


RECORDS_SCHEMA = "file_id BIGINT, line_no BIGINT, seq INT, n_lines INT, record STRING"


def stream_dump_records_ingest(
    spark: SparkSession,
    dump_lines_path: str,
    dump_files_path: str,
    state: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the records of newly landed files to the ``records`` store, in
    landing order; return every stored record."""

    def handle(lines: DataFrame, files: DataFrame, batch_id: int) -> None:
        write_batch(dump_records(lines), _paths(state)["records"], batch_id)

    _take_landed(spark, dump_lines_path, dump_files_path, state, handle, files_per_batch)
    return _taken(spark, state, "records", RECORDS_SCHEMA)


DATE_HOUR_SCHEMA = "post_date DATE, hour INT, n BIGINT"
LATENESS_DAYS = 8


def _in_time(landed_at: str = "landed_at") -> Column:
    """Whether a file landed before the end of the seventh day after ``post_date``."""
    return F.col(landed_at) < F.date_add("post_date", LATENESS_DAYS).cast("timestamp_ntz")


def _on_time_date_hours(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Counted time lines of hours 0-23 with a post date, from files that
    landed before the date plus 8 days: ``file_id, landed_at, post_date, hour``."""
    timed = time_line_hours(lines, keep_text=False, derived={"post_date": post_date_of(F.col("time_line"))})
    timed = timed.where(F.col("post_date").isNotNull() & F.col("hour").between(0, 23))
    return timed.join(files.select("file_id", "landed_at"), "file_id").where(_in_time())


def stream_date_hour_counts_late_cutoff(
    spark: SparkSession,
    dump_lines_path: str,
    dump_files_path: str,
    state: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Time lines per post date and hour, counting a line only when its file
    landed before the end of the seventh day after its date.

    Each batch appends its files' on-time counts to the ``counts`` store. Once all
    files that landed up to 8 days after a date have been taken, its counts are
    final and go to the ``final`` store, each date once.
    """
    p = _paths(state)

    def handle(lines: DataFrame, files: DataFrame, batch_id: int) -> None:
        write_batch(count_by(_on_time_date_hours(lines, files), "post_date", "hour"), p["counts"], batch_id)
        until = F.lit(_landed_until(spark, dump_files_path, state, files)).cast("timestamp_ntz")
        counts = read_batches(spark, p["counts"], DATE_HOUR_SCHEMA, before=batch_id + 1)
        counts = counts.groupBy("post_date", "hour").agg(F.sum("n").alias("n"))
        closed = counts.where(until >= F.date_add("post_date", LATENESS_DAYS).cast("timestamp_ntz"))
        known = read_batches(spark, p["final"], DATE_HOUR_SCHEMA, before=batch_id).select("post_date")
        write_batch(closed.join(known, "post_date", "left_anti"), p["final"], batch_id)

    _take_landed(spark, dump_lines_path, dump_files_path, state, handle, files_per_batch)
    return late_cutoff_counts(spark, state)


def late_cutoff_counts(spark: SparkSession, state: str) -> DataFrame:
    """``post_date, hour, n`` summed over every batch."""
    counts = _taken(spark, state, "counts", DATE_HOUR_SCHEMA)
    return counts.groupBy("post_date", "hour").agg(F.sum("n").alias("n"))


def final_date_hours(spark: SparkSession, state: str) -> DataFrame:
    """``post_date, hour, n`` of the dates whose counts can no longer change."""
    return _taken(spark, state, "final", DATE_HOUR_SCHEMA)


ALERT_SCHEMA = "post_date DATE, hour INT, alert_landed_at TIMESTAMP_NTZ"


def stream_keyword_alerts(
    spark: SparkSession,
    dump_lines_path: str,
    dump_files_path: str,
    state: str,
    keyword: str = DEFAULT_KEYWORD,
    threshold: int = 50,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One alert per (post date, hour 0-23) whose on-time keyword posts reach
    ``threshold``, stamped with the landing time of the file that first
    brought the count there.

    Per batch, each cell's count before the batch comes from the ``counts``
    store; a running sum over the batch's files in (landed_at, file_id) order
    finds the file that crosses the threshold. Cells alerted once are never
    alerted again. ``n`` in the result is the cell's final count.
    """
    p = _paths(state)
    in_landing_order = (
        Window.partitionBy("post_date", "hour")
        .orderBy("landed_at", "file_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def handle(lines: DataFrame, files: DataFrame, batch_id: int) -> None:
        posts = hourly_posts(lines, keyword, dated=True).where("has_keyword AND hour BETWEEN 0 AND 23 AND post_date IS NOT NULL")
        per_file = count_by(posts.join(files, "file_id").where(_in_time()), "post_date", "hour", "file_id", "landed_at")
        before = (
            read_batches(spark, p["counts"], DATE_HOUR_SCHEMA, before=batch_id)
            .groupBy("post_date", "hour")
            .agg(F.sum("n").alias("n_before"))
        )
        alerted = read_batches(spark, p["alerts"], ALERT_SCHEMA, before=batch_id).select("post_date", "hour")
        running = (
            per_file.join(before, ["post_date", "hour"], "left")
            .withColumn("total", F.coalesce("n_before", F.lit(0)) + F.sum("n").over(in_landing_order))
            .where(F.col("total") >= threshold)
        )
        alerts = (
            running.groupBy("post_date", "hour")
            .agg(F.min_by("landed_at", F.struct("landed_at", "file_id")).alias("alert_landed_at"))
            .join(alerted, ["post_date", "hour"], "left_anti")
        )
        write_batch(alerts, p["alerts"], batch_id)
        write_batch(per_file.groupBy("post_date", "hour").agg(F.sum("n").alias("n")), p["counts"], batch_id)

    _take_landed(spark, dump_lines_path, dump_files_path, state, handle, files_per_batch)
    return keyword_alerts(spark, state)


def keyword_alerts(spark: SparkSession, state: str) -> DataFrame:
    totals = late_cutoff_counts(spark, state)
    alerts = _taken(spark, state, "alerts", ALERT_SCHEMA)
    return alerts.join(totals, ["post_date", "hour"]).select("post_date", "hour", "n", "alert_landed_at")


OPEN_POSTS_SCHEMA = "user STRING, ts TIMESTAMP_NTZ"
SESSIONS_SCHEMA = "user STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, n_posts BIGINT"
LATE_POST_DAYS = 2


def on_time_user_posts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``user, ts`` of valid posts with a user and a POST TIME whose file
    landed at most 2 days after the post."""
    from nightowl.plans.user_jobs import user_posts

    posts = user_posts(lines).select("file_id", "user", explode_non_null(post_time_of(F.col("time_line"))).alias("ts"))
    return (
        posts.join(files.select("file_id", "landed_at"), "file_id")
        .where(F.col("landed_at") <= F.col("ts") + F.expr(f"INTERVAL {LATE_POST_DAYS} DAYS"))
        .select("user", "ts")
    )


def stream_user_sessions(
    spark: SparkSession,
    dump_lines_path: str,
    dump_files_path: str,
    state: str,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
) -> DataFrame:
    """User sessions over posts that landed in time, each closed session
    emitted once; returns emitted sessions plus the still-open ones.

    Files are taken in landing order, so after a batch no later post can be older than
    the landing time up to which all files were taken, minus 2 days. A session whose end
    plus the gap lies before that can never grow: it is appended to the ``counts``
    store and its posts are forgotten. Only the posts of open sessions are kept
    (``open`` store, one version per batch), about two days of posts, or those since
    the oldest listed file that still has no lines.
    """
    from nightowl.plans.user_jobs import sessions

    p = _paths(state)
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def handle(lines: DataFrame, files: DataFrame, batch_id: int) -> None:
        # Records are formed once; all later steps read the few columns kept of them.
        landed = stored(on_time_user_posts(lines, files))
        posts = read_latest(spark, p["open"], OPEN_POSTS_SCHEMA, before=batch_id).unionByName(landed)
        found = sessions(posts, gap_minutes)
        until = F.lit(_landed_until(spark, dump_files_path, state, files)).cast("timestamp_ntz")
        write_batch(found.where(F.col("session_end") + gap < until - F.expr(f"INTERVAL {LATE_POST_DAYS} DAYS")), p["counts"], batch_id)
        closed = read_batch(spark, p["counts"], SESSIONS_SCHEMA, batch_id)
        # Closing is monotone in time, so a user's open posts are those after
        # the end of the user's last closed session.
        last_closed = closed.groupBy("user").agg(F.max("session_end").alias("closed_until"))
        still_open = (
            posts.join(last_closed, "user", "left")
            .where(F.col("closed_until").isNull() | (F.col("ts") > F.col("closed_until")))
            .select("user", "ts")
        )
        write_batch(still_open, p["open"], batch_id)

    _take_landed(spark, dump_lines_path, dump_files_path, state, handle, files_per_batch)
    emitted = _taken(spark, state, "counts", SESSIONS_SCHEMA)
    latest = latest_batch_id(spark, p["files"])
    current = sessions(read_batch(spark, p["open"], OPEN_POSTS_SCHEMA, latest), gap_minutes)
    return emitted.unionByName(current)
