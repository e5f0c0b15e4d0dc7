"""Group each dump file's lines into multi-line post records.

The record rules, per file in line order:

1. a blank line (empty after Java trimming) ends the open record, or is
   skipped when none is open;
2. any other line joins the open record (or opens one), untrimmed;
3. a line whose first character is 'W' ends its record after one more line,
   which joins unless it is blank (a blank one is consumed);
4. the end of the file ends the open record; records never span files.

These rules read like a sequential loop, but they reduce to prefix sums and
prefix maxima, which Spark computes with windows, so a file never has to sit
in one task (one live file can hold a large share of all rows).

*Closers.* Call a line a *closer* when rule 3 consumes it. Inside a run of
consecutive 'W' lines the first opens the "one more line" countdown, the
second is its closer, the third opens a new countdown, and so on; the line
right after the run is a closer exactly when the run has odd length. With
``cw(i)`` the number of 'W' lines up to and including line i, and ``bx(i)``
the value of ``cw`` at the last non-'W' line before i (0 if none),
``run(i) = cw(i) - bx(i)`` is a 'W' line's position in its run, or, for any
other line, the length of the run right before it. So::

    closer(i) = run(i) is even   if line i starts with 'W'
              = run(i) is odd    otherwise

*Records.* A line *ends* a record when it is blank or a closer. Every
non-blank line belongs to a record, and that record starts right after the
last ending line before it. With ``E(i)`` the ordinal of that line (-1 at the
start of the file), the record is identified by ordinal ``E(i) + 1`` and the
line's position in it is ``i - E(i)``.

*Distribution.* Lines are hash-partitioned by ``(file_id, chunk)`` where
``chunk = line_no div chunk_lines``, so no partition holds more than
``chunk_lines`` line numbers of one file. Each prefix quantity is a window
inside the chunk plus a carry from the file's earlier chunks. The carries come
from a narrow pass that shuffles only the line key and two flags (is it a 'W'
line, is it blank) and folds each chunk into one summary row: its line and
'W' counts, ``cw`` at its last non-'W' line, and the last line that ends a
record, worked out for both parities the chunk's leading 'W' run can inherit.
A window over those summary rows gives every chunk its carries. The full
lines are then shuffled once, windowed inside their chunk and joined to the
small chunk table on ``(file_id, chunk)``. The result does not depend on
``chunk_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightowl.functions.text import BYTE_ORDER_MARK, is_blank, jtrim
from nightowl.operators.lines import file_first_line_nos, marked_pieces

# Line numbers per chunk: bounds the rows one window partition sorts
# (about 16 MB of typical dump text) while keeping the carry tables at one
# row per quarter million lines.
DEFAULT_CHUNK_LINES = 1 << 18

_CHUNK = ["file_id", "chunk"]


def _chunk_windows():
    w = Window.partitionBy(*_CHUNK).orderBy("line_no", "seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return w, upto, before


def _earlier_chunks():
    return Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)


def by_chunk(rows: DataFrame) -> DataFrame:
    """``rows`` dealt by ``(file_id, chunk)`` into as many partitions as the session sets for shuffles.

    Flags of lines compress so well that partitions merged by their shuffled
    size would hold millions of lines each. A number that is asked for stays.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_CHUNK)


def _chunk_of(line_no: str, chunk_lines: int):
    return F.expr(f"{line_no} div {int(chunk_lines)}")


def in_first_chunk(dump_lines: DataFrame, chunk_lines: int) -> DataFrame:
    """``file_id, chunk, first_line_no``: each file's smallest line number and its chunk."""
    return file_first_line_nos(dump_lines).select(
        "file_id", F.col("line_no").alias("first_line_no"), _chunk_of("line_no", chunk_lines).alias("chunk")
    )


def _deduplicated_chunk_pieces(dump_lines: DataFrame, chunk_lines: int, flags_only: bool) -> DataFrame:
    """Pieces with ``chunk``, hash-partitioned by ``(file_id, chunk)`` and
    de-duplicated there, with the byte-order-mark rule applied.

    Pieces are cut before the shuffle; a piece 0 starting with U+FEFF is
    stripped speculatively and flagged, and the flag is resolved after the
    shuffle against the file's first line number (one row per file, joined on
    ``(file_id, chunk)``). With ``flags_only`` the text is reduced to
    ``is_w`` and ``blank`` before the shuffle.
    """
    pieces = marked_pieces(dump_lines).withColumn("chunk", _chunk_of("line_no", chunk_lines))
    if flags_only:
        pieces = pieces.select(
            *_CHUNK, "line_no", "seq", "bom_led",
            F.col("line").startswith("W").alias("is_w"), is_blank(F.col("line")).alias("blank"),
        )
    deduped = by_chunk(pieces).dropDuplicates(["file_id", "chunk", "line_no", "seq"])
    joined = deduped.join(in_first_chunk(dump_lines, chunk_lines), _CHUNK, "left")
    # A flagged piece that is not its file's first line keeps its mark.
    keeps_mark = F.col("bom_led") & ~F.coalesce(F.col("line_no") == F.col("first_line_no"), F.lit(False))
    if flags_only:
        return joined.select(
            *_CHUNK, "line_no", "seq",
            (F.col("is_w") & ~keeps_mark).alias("is_w"), (F.col("blank") & ~keeps_mark).alias("blank"),
        )
    line = F.when(keeps_mark, F.concat(F.lit(BYTE_ORDER_MARK), F.col("line"))).otherwise(F.col("line"))
    return joined.select(*_CHUNK, "line_no", "seq", line.alias("line"))


def chunked_lines(dump_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """True lines (as in ``split_lines``) plus ``chunk``, hash-partitioned by
    ``(file_id, chunk)``: ``file_id, chunk, line_no, seq, line``."""
    return _deduplicated_chunk_pieces(dump_lines, chunk_lines, flags_only=False)


def local_positions(lines: DataFrame, *more: Column) -> DataFrame:
    """Add ``lo`` (ordinal in the chunk), ``lcw`` ('W' lines so far, this one
    included) and ``lbx`` (``lcw`` at the last earlier non-'W' line of the
    chunk, null if none) to rows with ``is_w`` and ``blank``. ``more`` are further
    columns over the same window, worked out in the same pass."""
    w, upto, before = _chunk_windows()
    a = lines.select(
        "*", (F.row_number().over(w) - 1).alias("lo"), F.sum(F.col("is_w").cast("long")).over(upto).alias("lcw"), *more
    )
    return a.withColumn("lbx", F.max(F.when(~F.col("is_w"), F.col("lcw"))).over(before))


def _closer(run) -> Column:
    return F.when(F.col("is_w"), run % 2 == 0).otherwise(run % 2 == 1)


def chunk_carries(positioned: DataFrame, *more: Column) -> DataFrame:
    """One row per chunk: ``file_id, chunk, line_off, parity, carried_e`` and the
    aggregates ``more``, from rows with ``local_positions``.

    ``line_off`` counts the file's lines before the chunk; ``parity`` is
    ``(w_off - carried_bx) mod 2``, which decides closers in the chunk's
    leading 'W' run (rows with null ``lbx``); ``carried_e`` is the ordinal of
    the last record-ending line before the chunk (null if none).
    """
    lead = F.col("lbx").isNull()
    summary = positioned.groupBy(*_CHUNK).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("is_w").cast("long")).alias("n_w"),
        F.max(F.when(~F.col("is_w"), F.col("lcw"))).alias("last_non_w_cw"),
        F.max(F.when(F.col("blank") | (~lead & _closer(F.col("lcw") - F.col("lbx"))), F.col("lo"))).alias("e_fixed"),
        F.max(F.when(lead & _closer(F.col("lcw")), F.col("lo"))).alias("e_even"),
        F.max(F.when(lead & _closer(F.col("lcw") + 1), F.col("lo"))).alias("e_odd"),
        *more,
    )
    earlier = _earlier_chunks()
    chunks = (
        summary.withColumn("line_off", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
        .withColumn("w_off", F.coalesce(F.sum("n_w").over(earlier), F.lit(0)))
        .withColumn(
            "carried_bx",
            F.coalesce(F.max(F.col("w_off") + F.col("last_non_w_cw")).over(earlier), F.lit(0)),
        )
        .withColumn("parity", F.pmod(F.col("w_off") - F.col("carried_bx"), F.lit(2)))
        .withColumn(
            "last_e",
            F.col("line_off")
            + F.greatest(
                F.col("e_fixed"), F.when(F.col("parity") == 0, F.col("e_even")).otherwise(F.col("e_odd"))
            ),
        )
        .withColumn("carried_e", F.max("last_e").over(earlier))
    )
    return chunks.drop("n_lines", "n_w", "last_non_w_cw", "e_fixed", "e_even", "e_odd", "w_off", "carried_bx", "last_e")


def with_record_ends(positioned: DataFrame, carries: DataFrame) -> DataFrame:
    """Add ``g``, a line's ordinal in its file, and ``e``, that of the last line
    before it that ends a record (-1 if none)."""
    _, _, before = _chunk_windows()
    run = F.when(F.col("lbx").isNull(), F.col("parity") + F.col("lcw")).otherwise(F.col("lcw") - F.col("lbx"))
    b = (
        positioned.join(carries, _CHUNK)
        .withColumn("g", F.col("line_off") + F.col("lo"))
        .withColumn("ends", F.col("blank") | _closer(run))
        .withColumn("local_e", F.max(F.when(F.col("ends"), F.col("g"))).over(before))
    )
    return b.withColumn("e", F.coalesce(F.col("local_e"), F.col("carried_e"), F.lit(-1)))


def record_lines(dump_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every line that belongs to a record, with its record and position.

    Columns: ``file_id, chunk, line_no, seq, line, rec, pos`` where ``rec`` is
    the ordinal of the record's first line within its file and ``pos`` the
    1-based position of the line in its record. Rows stay partitioned by
    ``(file_id, chunk)``.
    """
    lines = chunked_lines(dump_lines, chunk_lines)
    a = local_positions(
        lines.withColumn("is_w", F.col("line").startswith("W")).withColumn("blank", is_blank(F.col("line")))
    )
    flags = local_positions(_deduplicated_chunk_pieces(dump_lines, chunk_lines, flags_only=True))
    b = with_record_ends(a, chunk_carries(flags))
    e = F.col("e")
    return b.where(~F.col("blank")).select(
        "file_id", "chunk", "line_no", "seq", "line",
        (e + 1).alias("rec"),
        (F.col("g") - e).cast("int").alias("pos"),
    )


def dump_records(dump_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per record: ``file_id, line_no, seq`` of its first line,
    ``n_lines`` and ``record`` (its lines, each followed by LF)."""
    members = record_lines(dump_lines, chunk_lines)
    first = F.col("pos") == 1
    return (
        members.groupBy("file_id", "rec")
        .agg(
            F.max(F.when(first, F.col("line_no"))).alias("line_no"),
            F.max(F.when(first, F.col("seq"))).alias("seq"),
            F.count(F.lit(1)).cast("int").alias("n_lines"),
            F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("parts"),
        )
        .select(
            "file_id", "line_no", "seq", "n_lines",
            F.concat(F.array_join(F.transform("parts", lambda p: p["line"]), "\n"), F.lit("\n")).alias("record"),
        )
    )


def record_heads(dump_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per record, its first line key, line count and untrimmed lines 1-3.

    Columns: ``file_id, rec, line_no, seq, n_lines, line1, line2, line3``.
    Only the first three lines of each record are shuffled.
    """
    members = record_lines(dump_lines, chunk_lines)
    pos = F.col("pos")
    return members.groupBy("file_id", "rec").agg(
        F.max(F.when(pos == 1, F.col("line_no"))).alias("line_no"),
        F.max(F.when(pos == 1, F.col("seq"))).alias("seq"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.max(F.when(pos == 1, F.col("line"))).alias("line1"),
        F.max(F.when(pos == 2, F.col("line"))).alias("line2"),
        F.max(F.when(pos == 3, F.col("line"))).alias("line3"),
    )


def record_fields(dump_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Records of at least three lines: ``file_id, line_no, seq, time_line,
    content_line`` (lines 1 and 3, Java-trimmed). Tags are not checked."""
    heads = record_heads(dump_lines, chunk_lines)
    return heads.where(F.col("n_lines") >= 3).select(
        "file_id", "line_no", "seq",
        jtrim(F.col("line1")).alias("time_line"),
        jtrim(F.col("line3")).alias("content_line"),
    )
