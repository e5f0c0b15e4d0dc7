"""Jobs over multi-line records and posts.

Every job here groups lines into records with the chunked scan of
``nightowl.operators.records`` and then works on per-record fields. Only the
first three lines of a record are shuffled for post-level jobs; full record
text is only assembled where the output needs it.

Post identity (for de-duplication and comparing deliveries) is the triple of
trimmed line 1, trimmed line 2 and normalised content. It is reduced to a
SHA-256 digest of a length-prefixed encoding of the triple before shuffling,
so grouping by identity moves 32 bytes per post instead of its whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightowl.operators import posts as post_ops
from nightowl.operators import records as record_ops
from nightowl.operators.histogram import count_by, count_by_bucket
from nightowl.operators.lines import split_lines, time_line_hours, with_time_fields
from nightowl.operators.post_facts import hourly_posts
from nightowl.operators.posts import DEFAULT_KEYWORD
from nightowl.plans.hourly import hour_histogram, keyword_hour_histogram
from nightowl.plans.line_jobs import date_hour_grid
from nightowl.session import stored
from nightowl.sources import tables


def dump_records(spark: SparkSession, folder: str) -> DataFrame:
    """The stored records table: one row per record with its first line key, line count and text."""
    return stored(record_ops.dump_records(tables.dump_lines(spark, folder)))


def record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Records of three or more lines projected to time and content lines."""
    return record_ops.record_fields(tables.dump_lines(spark, folder))


def tagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Records tagged as posts, with normalised content."""
    return post_ops.tagged_posts(tables.dump_lines(spark, folder))


def keyword_posts(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Tagged posts whose content contains ``keyword``."""
    return post_ops.keyword_posts(tables.dump_lines(spark, folder), keyword)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """The stored quarantine of records that the keyword histogram can never
    count, with the first failed check."""
    return stored(post_ops.rejected_records(tables.dump_lines(spark, folder)))


def swallowed_time_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Counted time lines that sit inside a record instead of starting one,
    with the first line of the record that holds them."""
    members = record_ops.record_lines(tables.dump_lines(spark, folder))
    inner = (
        with_time_fields(members.where(F.col("pos") > 1))
        .where(F.col("hour").isNotNull())
        .select("file_id", "rec", "line_no", "seq", "time_line", "hour")
    )
    heads = members.where(F.col("pos") == 1).select(
        "file_id", "rec", F.col("line_no").alias("record_line_no"), F.col("seq").alias("record_seq")
    )
    return inner.join(heads, ["file_id", "rec"]).select(
        "file_id", "line_no", "seq", "time_line", "hour", "record_line_no", "record_seq"
    )


def keyword_share_per_hour(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per hour label: valid posts, those containing the keyword, and the share."""
    posts = hourly_posts(tables.dump_lines(spark, folder), keyword)
    return (
        posts.groupBy("hour_bucket")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("has_keyword").alias("n_keyword"))
        .withColumn("share", (F.col("n_keyword") / F.col("n_posts")).cast("double"))
    )


def keyword_exceeds_all_buckets(
    spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Hour labels where keyword posts outnumber all counted time lines."""
    lines = tables.dump_lines(spark, folder)
    all_posts = hour_histogram(lines).withColumnRenamed("n", "n_all")
    kw = keyword_hour_histogram(lines, keyword).withColumnRenamed("n", "n_keyword")
    return (
        all_posts.join(kw, "hour_bucket", "full")
        .select(
            "hour_bucket",
            F.coalesce("n_all", F.lit(0)).alias("n_all"),
            F.coalesce("n_keyword", F.lit(0)).alias("n_keyword"),
        )
        .where(F.col("n_keyword") > F.col("n_all"))
    )


def keyword_posts_dated(dump_lines: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``post_date, hour, hour_bucket`` of valid keyword posts that carry a POST DATE."""
    return hourly_posts(dump_lines, keyword, dated=True).where("has_keyword AND post_date IS NOT NULL")


def keyword_posts_per_date_hour(
    spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Keyword posts per post date and hour label."""
    dated = keyword_posts_dated(tables.dump_lines(spark, folder), keyword)
    return count_by(dated, "post_date", "hour_bucket")


def keyword_hour_anomalies(
    spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
    history_days: int = 28, min_history: int = 7, z_threshold: float = 3.0,
) -> DataFrame:
    """Date-hour cells whose keyword post count lies far above the same hour
    over the previous ``history_days`` grid dates.

    The grid spans the dates of the keyword posts themselves, every hour 0-23,
    with zero-count cells. History statistics are window aggregates over a
    row frame of the preceding grid dates of the same hour.
    """
    dated = keyword_posts_dated(tables.dump_lines(spark, folder), keyword).where(
        F.col("hour").between(0, 23)
    )
    grid = date_hour_grid(count_by(dated, "post_date", "hour"))
    history = Window.partitionBy("hour").orderBy("post_date").rowsBetween(-history_days, -1)
    n = F.col("n").cast("double")
    stats = (
        grid.withColumn("n_hist", F.count(F.lit(1)).over(history))
        .withColumn("mean_28d", F.avg(n).over(history))
        .withColumn("sd_28d", F.stddev_pop(n).over(history))
    )
    z = F.when(F.col("sd_28d") != 0, (n - F.col("mean_28d")) / F.col("sd_28d"))
    return (
        stats.withColumn("z", z)
        .where(
            (F.col("n_hist") >= min_history)
            & ((F.col("z") >= z_threshold) | ((F.col("sd_28d") == 0) & (n > F.col("mean_28d"))))
        )
        .select("post_date", "hour", "n", "mean_28d", "sd_28d", "z")
    )


def identity_digest(*cols: Column) -> Column:
    """SHA-256 of a length-prefixed encoding of the given strings: equal digests
    mean equal tuples, whatever characters the strings contain."""
    parts = []
    for c in cols:
        parts += [F.length(c).cast("string"), F.lit(":"), c]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def post_identity(posts: DataFrame | None = None) -> Column:
    """Digest of a post's identity: trimmed lines 1 and 2 and its content."""
    return identity_digest(F.col("time_line"), F.col("user_line"), F.col("content"))


def deduplicated_posts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour histogram of distinct valid posts (verbatim repeats and
    re-delivered copies count once)."""
    posts = post_ops.valid_posts(tables.dump_lines(spark, folder))
    distinct = posts.select("hour_bucket", post_identity(posts).alias("pid")).dropDuplicates(["pid"])
    return count_by_bucket(distinct)


def cross_file_duplicate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts found in two or more dump files, with the number of files and copies."""
    posts = post_ops.valid_posts(tables.dump_lines(spark, folder))
    per_file = posts.groupBy(post_identity(posts).alias("pid"), "file_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("time_line").alias("time_line"),
        F.any_value("user_line").alias("user_line"),
        F.any_value("content").alias("content"),
    )
    return (
        per_file.groupBy("pid")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("copies").alias("n_copies"),
            F.any_value("time_line").alias("time_line"),
            F.any_value("user_line").alias("user_line"),
            F.any_value("content").alias("content"),
        )
        .where(F.col("n_files") >= 2)
        .select("time_line", "user_line", "content", "n_files", "n_copies")
    )


def dump_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file in the lines or the manifest: presence flags and counts of lines,
    records, counted time lines, valid posts and rejected records."""
    lines = tables.dump_lines(spark, folder)
    files = tables.dump_files(spark, folder).select("file_id").withColumn("in_manifest", F.lit(True))
    n_lines = split_lines(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    n_time = time_line_hours(lines, keep_text=False).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_time_lines"))
    cands = post_ops.post_candidates(lines)
    valid = F.col("tagged") & F.col("hour").isNotNull()
    n_recs = cands.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(valid).alias("n_posts")
    )
    out = (
        n_lines.withColumn("has_lines", F.lit(True))
        .join(files, "file_id", "full")
        .join(n_recs, "file_id", "left")
        .join(n_time, "file_id", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id",
        F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
        F.coalesce("has_lines", F.lit(False)).alias("has_lines"),
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_records", zero).alias("n_records"),
        F.coalesce("n_time_lines", zero).alias("n_time_lines"),
        F.coalesce("n_posts", zero).alias("n_posts"),
        (F.coalesce("n_records", zero) - F.coalesce("n_posts", zero)).alias("n_rejected"),
    )


def relanded_file_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For each re-delivered path, every delivery compared with the previous
    one: posts kept, added and removed (as multisets of post identities)."""
    lines = tables.dump_lines(spark, folder)
    files = tables.dump_files(spark, folder)
    order = Window.partitionBy("path").orderBy("landed_at", "file_id")
    pairs = (
        files.select("path", "file_id", "landed_at")
        .withColumn("previous_file_id", F.lag("file_id").over(order))
        .where(F.col("previous_file_id").isNotNull())
        .select("path", "file_id", "previous_file_id")
    )
    posts = post_ops.valid_posts(lines)
    counts = count_by(posts.select("file_id", post_identity(posts).alias("pid")), "file_id", "pid")
    later = counts.join(pairs.select("file_id", "previous_file_id"), "file_id").select(
        "file_id", "pid", F.col("n").alias("n_later")
    )
    earlier = counts.withColumnRenamed("file_id", "previous_file_id").join(
        pairs.select("file_id", "previous_file_id"), "previous_file_id"
    ).select("file_id", "pid", F.col("n").alias("n_earlier"))
    a = F.coalesce("n_later", F.lit(0))
    b = F.coalesce("n_earlier", F.lit(0))
    diffs = (
        later.join(earlier, ["file_id", "pid"], "full")
        .groupBy("file_id")
        .agg(
            F.sum(F.least(a, b)).alias("n_kept"),
            F.sum(F.greatest(a - b, F.lit(0))).alias("n_added"),
            F.sum(F.greatest(b - a, F.lit(0))).alias("n_removed"),
        )
    )
    zero = F.lit(0).cast("long")
    return pairs.join(diffs, "file_id", "left").select(
        "path", "file_id", "previous_file_id",
        F.coalesce("n_kept", zero).alias("n_kept"),
        F.coalesce("n_added", zero).alias("n_added"),
        F.coalesce("n_removed", zero).alias("n_removed"),
    )
