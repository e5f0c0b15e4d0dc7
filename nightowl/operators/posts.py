"""Posts: records whose first line carries the time tag and third the content tag.

Only lines 1 to 3 of a record are ever examined: line 1 is the time line,
line 2 the user line and line 3 the content line. The tag tests are
case-sensitive and need no whitespace after the tag (``Time`` passes as a
time tag). Content is the content line without its tag, trimmed and
lower-cased; matching a keyword is a literal substring test on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightowl.functions.text import jtrim, lower_root
from nightowl.operators.lines import hour_of, with_once
from nightowl.operators.records import DEFAULT_CHUNK_LINES, record_heads
from nightowl.functions.text import hour_label

DEFAULT_KEYWORD = "sleep"


def content_of(content_line: Column) -> Column:
    """Normalised content of a trimmed content line: drop the one-character
    tag, trim again, lower-case by Unicode rules independent of locale."""
    return lower_root(jtrim(F.substring(content_line, 2, 1 << 30)))


def user_of(line2: Column) -> Column:
    """The posting user from line 2: trimmed, then, if it starts
    with 'U', the rest after that character trimmed again. Null when line 2
    does not start with 'U' or the user is empty."""
    t = jtrim(line2)
    u = jtrim(F.substring(t, 2, 1 << 30))
    return F.when(t.startswith("U") & (u != F.lit("")), u)


def contains_keyword(content: Column, keyword: str) -> Column:
    """Literal substring test of the lower-cased keyword in normalised content."""
    return F.contains(content, lower_root(F.lit(keyword)))


def post_candidates(dump_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """All records with their post fields and checks.

    Columns: ``file_id, line_no, seq, n_lines, time_line, user_line,
    content_line, tagged, content, hour, hour_bucket, user``. ``time_line``,
    ``user_line`` and ``content_line`` are Java-trimmed lines 1-3 (null when the
    record is shorter). ``tagged`` holds when the record has at least three
    lines and the tags are right; ``content``, ``hour`` and ``user`` are only
    set for tagged records.
    """
    heads = with_once(
        record_heads(dump_lines, chunk_lines),
        time_line=jtrim(F.col("line1")), user_line=jtrim(F.col("line2")), content_line=jtrim(F.col("line3")),
    )
    tagged = (F.col("n_lines") >= 3) & F.col("time_line").startswith("T") & F.col("content_line").startswith("W")
    checked = with_once(
        heads.select(
            "file_id", "line_no", "seq", "n_lines", "time_line", "user_line", "content_line",
            F.coalesce(tagged, F.lit(False)).alias("tagged"),
        ),
        content=F.when(F.col("tagged"), content_of(F.col("content_line"))),
        hour=F.when(F.col("tagged"), hour_of(F.col("time_line"))),
        user=F.when(F.col("tagged"), user_of(F.col("user_line"))),
    )
    return checked.select(
        *checked.columns[:-2], "hour", F.when(F.col("hour").isNotNull(), hour_label(F.col("hour"))).alias("hour_bucket"), "user"
    )


def tagged_posts(dump_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``file_id, line_no, seq, time_line, content`` of every tagged record."""
    return (
        post_candidates(dump_lines, chunk_lines)
        .where("tagged")
        .select("file_id", "line_no", "seq", "time_line", "content")
    )


def keyword_posts(
    dump_lines: DataFrame, keyword: str = DEFAULT_KEYWORD, chunk_lines: int = DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Tagged posts whose content contains the keyword; the hour is not checked."""
    return tagged_posts(dump_lines, chunk_lines).where(contains_keyword(F.col("content"), keyword))


def valid_posts(dump_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Tagged records whose time line yields an hour: every post the keyword
    histogram could count. Repeated posts stay separate rows.

    Columns as ``post_candidates`` (all checks passed)."""
    return post_candidates(dump_lines, chunk_lines).where(F.col("tagged") & F.col("hour").isNotNull())


def rejected_records(dump_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Records the keyword histogram can never count, with the first failed
    check: 'short' (under 3 lines), 'tags', 'hour'. Columns: ``file_id,
    line_no, seq, reason, record``."""
    from nightowl.operators.records import record_lines

    members = record_lines(dump_lines, chunk_lines)
    pos = F.col("pos")
    recs = members.groupBy("file_id", "rec").agg(
        F.max(F.when(pos == 1, F.col("line_no"))).alias("line_no"),
        F.max(F.when(pos == 1, F.col("seq"))).alias("seq"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(pos == 1, F.col("line"))).alias("line1"),
        F.max(F.when(pos == 3, F.col("line"))).alias("line3"),
        F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("parts"),
    )
    time_line = jtrim(F.col("line1"))
    content_line = jtrim(F.col("line3"))
    reason = (
        F.when(F.col("n_lines") < 3, F.lit("short"))
        .when(~(time_line.startswith("T") & content_line.startswith("W")), F.lit("tags"))
        .when(hour_of(time_line).isNull(), F.lit("hour"))
    )
    return (
        recs.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "file_id", "line_no", "seq", "reason",
            F.concat(F.array_join(F.transform("parts", lambda p: p["line"]), "\n"), F.lit("\n")).alias("record"),
        )
    )
