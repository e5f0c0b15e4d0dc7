"""From raw dump rows to the true lines of each file, and time lines.

A dump row is not always one line: a file with bare CR breaks arrives as one
row holding all its lines, and CRLF files leave a CR at the end of each row.
Loaders also re-append rows, so one ``(file_id, line_no)`` can occur twice
(the copies are always equal). The rules for the true lines are:

* each row splits at every CR; a final CR only ends its last piece (``a`` and
  ``a<CR>`` give ``a``; ``a<CR><CR>`` gives ``a`` and an empty line; an empty
  row gives one empty line). ``seq`` numbers a row's pieces from 0;
* a repeated ``(file_id, line_no)`` counts once;
* a leading U+FEFF is removed from piece 0 of the file's smallest line_no.

Line-level jobs filter and project *before* the de-duplicating shuffle, so only
the few columns they need for the lines they keep ever cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightowl.functions.text import (
    BYTE_ORDER_MARK,
    NON_WHITESPACE_CLASS,
    UNMATCHED_BY_DOT,
    WHITESPACE_CLASS,
    hour_label,
    java_parse_int,
    jtrim,
    leading_token,
)

LINE_KEY = ["file_id", "line_no", "seq"]


def cr_pieces(line: Column) -> Column:
    """The lines held in one row: split at CR, a final CR only ends a line."""
    parts = F.split(line, "\r", -1)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(line.endswith("\r"), F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def explode_pieces(rows: DataFrame) -> DataFrame:
    """One row per CR piece with its ``seq``; other columns are carried along."""
    others = [c for c in rows.columns if c != "line"]
    return rows.select(*others, F.posexplode(cr_pieces(F.col("line"))).alias("seq", "line"))


def file_first_line_nos(dump_lines: DataFrame) -> DataFrame:
    """``(file_id, line_no)`` of each file's smallest line number.

    Reads only two columns and aggregates map-side, so it shuffles one row per
    file per task.
    """
    return dump_lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))


def strip_bom(line: Column, is_first: Column) -> Column:
    return F.when(
        is_first & line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 1 << 30)
    ).otherwise(line)


def split_lines(dump_lines: DataFrame) -> DataFrame:
    """All true lines of every file: ``file_id, line_no, seq, line``."""
    rows = dump_lines.select("file_id", "line_no", "line").dropDuplicates(["file_id", "line_no"])
    firsts = file_first_line_nos(dump_lines).withColumn("is_first", F.lit(True))
    # The de-duplication leaves rows hash-partitioned by (file_id, line_no), so
    # this join shuffles only the one-row-per-file side.
    rows = rows.join(firsts, ["file_id", "line_no"], "left")
    pieces = explode_pieces(rows)
    first_piece = F.coalesce(F.col("is_first"), F.lit(False)) & (F.col("seq") == 0)
    return pieces.select(
        "file_id", "line_no", F.col("seq").cast("int").alias("seq"),
        strip_bom(F.col("line"), first_piece).alias("line"),
    )


def time_line_pattern(trimmed: Column) -> Column:
    """A time line: 'T', one Java whitespace character, then anything but the
    line separators U+0085, U+2028 and U+2029 (the Java regex ``T\\s+.*``),
    with at least three whitespace tokens.

    The lookahead checks for two more tokens after the tag, so the text is
    never split; the cheap ``startswith`` runs first and rules out every line
    that is not tagged 'T'.
    """
    ws, nws = WHITESPACE_CLASS, NON_WHITESPACE_CLASS
    return trimmed.startswith("T") & trimmed.rlike(
        rf"\AT(?={ws}+{nws}+{ws}+{nws})[^{UNMATCHED_BY_DOT}]*\z"
    )


def hour_of(trimmed: Column) -> Column:
    """Hour of a trimmed time line: the third whitespace token up to its first
    ':', parsed as a Java int; null when there is no third token or it does not
    parse. The tag is not checked here."""
    return java_parse_int(F.substring_index(leading_token(trimmed, 3), ":", 1))


def explode_non_null(expr: Column) -> Column:
    """A generator column: one row holding ``expr`` when it is not null, no row
    otherwise.

    ``df.withColumn("x", expr).where("x is not null")`` makes the optimizer
    push the filter below the projection, so an expensive ``expr`` is evaluated
    twice per row (once to filter, once to project). A generator is a barrier
    for that pushdown: ``expr`` is evaluated once and the filter is free.
    """
    return F.explode(F.filter(F.array(expr), lambda x: x.isNotNull()))


def with_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each worked out once per row however often later steps
    name it. A generator is the barrier here too."""
    return rows.select("*", F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))))


def with_time_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``time_line`` (trimmed), ``is_time_line``, ``hour`` and ``hour_bucket``.

    ``hour`` is only set for lines that are time lines; ``hour_bucket`` only
    where ``hour`` is set.
    """
    return (
        lines.withColumn("time_line", jtrim(F.col(line_col)))
        .withColumn("is_time_line", time_line_pattern(F.col("time_line")))
        .withColumn("hour", F.when(F.col("is_time_line"), hour_of(F.col("time_line"))))
        .withColumn("hour_bucket", F.when(F.col("hour").isNotNull(), hour_label(F.col("hour"))))
    )


def _pieces_with_bom_rule(
    dump_lines: DataFrame,
    keep,
    piece_filter: Column | None = None,
) -> DataFrame:
    """Pieces passing ``keep``, de-duplicated, with the byte-order-mark rule.

    ``keep`` takes a DataFrame with ``file_id, line_no, seq, line, bom_led``
    and returns the rows to keep (it may add and drop columns but keeps the
    key and ``bom_led``). Every row is read once: a piece 0 that starts with
    U+FEFF is judged with the mark removed and flagged ``bom_led``.

    Kept rows are hash-partitioned by ``(file_id, line_no)`` once; that one
    shuffle serves both the de-duplication (grouping by the finer key needs no
    second exchange) and the join with each file's first line number, which
    decides whether a flagged row really had its mark removed. A flagged row
    that is not its file's first line keeps the mark, so it cannot start with
    'T' and is dropped. The first-line table has one row per file; adaptive
    execution broadcasts it when it is small.
    """
    kept = keep(marked_pieces(dump_lines, piece_filter)).repartition("file_id", "line_no")
    return resolve_marks(kept.dropDuplicates(LINE_KEY), file_first_line_nos(dump_lines))


def marked_pieces(dump_lines: DataFrame, piece_filter: Column | None = None) -> DataFrame:
    """``file_id, line_no, seq, line, bom_led``: every piece with a leading
    U+FEFF of piece 0 removed and flagged, before de-duplication."""
    pieces = explode_pieces(dump_lines.select("file_id", "line_no", "line"))
    if piece_filter is not None:
        pieces = pieces.where(piece_filter)
    bom_led = (F.col("seq") == 0) & F.col("line").startswith(BYTE_ORDER_MARK)
    return pieces.select(
        "file_id", "line_no", F.col("seq").cast("int").alias("seq"),
        strip_bom(F.col("line"), bom_led).alias("line"),
        bom_led.alias("bom_led"),
    )


def resolve_marks(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Drop flagged rows that are not their file's first line (``firsts``:
    ``file_id, line_no``), and the flag."""
    firsts = firsts.select("file_id", "line_no").withColumn("is_first", F.lit(True))
    return (
        rows.join(firsts, ["file_id", "line_no"], "left")
        .where(~F.col("bom_led") | F.col("is_first").isNotNull())
        .drop("bom_led", "is_first")
    )


def time_line_hours(
    dump_lines: DataFrame,
    piece_filter: Column | None = None,
    keep_text: bool = True,
    derived: dict[str, Column] | None = None,
) -> DataFrame:
    """Every counted time line: ``file_id, line_no, seq, time_line, hour, hour_bucket``.

    A line counts when it is a time line and its third token yields an hour.
    ``piece_filter``, an optional predicate on ``file_id, line_no, seq``, drops
    lines before anything is shuffled. With ``keep_text=False`` the trimmed
    text is not returned, so only fixed-width columns cross the
    de-duplicating shuffle. ``derived`` maps names to expressions over
    ``time_line`` that are computed before the shuffle and returned (for
    example the post date, so a date job shuffles 4 bytes instead of the text).
    """
    keep = time_line_keeper(keep_text, derived)
    out = _pieces_with_bom_rule(dump_lines, keep, piece_filter).withColumn(
        "hour_bucket", hour_label(F.col("hour"))
    )
    front = ["file_id", "line_no", "seq"] + (["time_line"] if keep_text else [])
    return out.select(*front, "hour", "hour_bucket", *(derived or {}).keys())


def time_line_keeper(keep_text: bool = True, derived: dict[str, Column] | None = None):
    """The per-piece step of ``time_line_hours``: from marked pieces to
    counted time lines with ``hour`` and ``bom_led`` (not yet de-duplicated)."""
    derived = derived or {}

    def keep(df: DataFrame) -> DataFrame:
        tagged = df.withColumn("time_line", jtrim(F.col("line"))).where(F.col("time_line").startswith("T"))
        hour = F.when(time_line_pattern(F.col("time_line")), hour_of(F.col("time_line")))
        timed = tagged.select(
            "file_id", "line_no", "seq", "bom_led", "time_line", explode_non_null(hour).alias("hour")
        )
        cols = ["file_id", "line_no", "seq", "hour", "bom_led"]
        cols += [expr.alias(name) for name, expr in derived.items()]
        if keep_text:
            cols.append("time_line")
        return timed.select(*cols)

    return keep


def rejected_time_lines(dump_lines: DataFrame) -> DataFrame:
    """Lines that start with 'T' after trimming but are not counted as time
    lines, with ``reason`` 'pattern' (not a time line) or 'hour' (no hour)."""
    return _pieces_with_bom_rule(dump_lines, rejected_line_keeper)


def rejected_line_keeper(df: DataFrame) -> DataFrame:
    """The per-piece step of ``rejected_time_lines`` (not yet de-duplicated)."""
    f = with_time_fields(df)
    return f.where(F.col("time_line").startswith("T") & F.col("hour").isNull()).select(
        "file_id", "line_no", "seq", "line", "bom_led",
        F.when(F.col("is_time_line"), F.lit("hour")).otherwise(F.lit("pattern")).alias("reason"),
    )
