"""Posts counted from small facts about their lines, so that no text is shuffled.

A post needs only a few numbers from its time line (such as the hour) and from
its content line (such as whether it holds a keyword). They are worked out where
the line is read. What crosses the network is one short array of numbers per
line: whether the line starts with 'W', is blank or carries a tag, then its facts.

The record rules of ``nightowl.operators.records`` run on these arrays. A post is
told by its third line; its time line is two lines earlier, in the same chunk or
among the last two lines before it. So records are never gathered, and both passes
over the lines, for chunk summaries and for posts, read one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightowl.functions.clock import post_date_of
from nightowl.functions.text import hour_label, is_blank, jtrim
from nightowl.operators import records
from nightowl.operators.keywords import matching_keywords
from nightowl.operators.lines import hour_of, marked_pieces
from nightowl.operators.posts import contains_keyword, content_of

_STARTS_W, _BLANK, _TIME, _CONTENT, _MARKED = (1 << k for k in range(5))


def _bit(test: Column, bit: int) -> Column:
    return F.when(test, F.lit(bit)).otherwise(F.lit(0))


def _has(bit: int, facts: str = "facts") -> Column:
    return F.col(facts)[0].bitwiseAND(F.lit(bit)) != 0


def _fact_lines(dump_lines: DataFrame, of_time: Column, of_content: Column, chunk_lines: int) -> DataFrame:
    """``file_id, chunk, line_no, seq, facts, is_w, blank`` of every true line."""
    line, trimmed = F.col("line"), F.col("trimmed")
    flags = _bit(line.startswith("W"), _STARTS_W) + _bit(is_blank(line), _BLANK) + _bit(F.col("bom_led"), _MARKED)
    timed = F.concat(F.array((flags + F.lit(_TIME)).cast("bigint")), of_time)
    content = F.concat(F.array((flags + F.lit(_CONTENT)).cast("bigint")), of_content)
    facts = F.when(trimmed.startswith("T"), timed).when(trimmed.startswith("W"), content).otherwise(F.array(flags.cast("bigint")))
    pieces = marked_pieces(dump_lines).withColumn("trimmed", jtrim(line)).withColumn("time_line", trimmed).withColumn("content", content_of(trimmed))
    chunk = F.expr(f"line_no div {int(chunk_lines)}").alias("chunk")
    # The join with chunk summaries needs these keys. Asking for them here keeps both passes' plans equal up to the shuffle.
    rows = pieces.select("file_id", chunk, "line_no", "seq", facts.alias("facts")).where("file_id IS NOT NULL AND chunk IS NOT NULL")
    rows = records.by_chunk(rows).dropDuplicates(["file_id", "chunk", "line_no", "seq"])
    # Only a file's first line loses a byte-order mark; any other that starts with one has no tag.
    firsts = records.in_first_chunk(dump_lines, chunk_lines)
    rows = rows.join(firsts, ["file_id", "chunk"], "left")
    first = F.coalesce(F.col("line_no") == F.col("first_line_no"), F.lit(False))
    rows = rows.withColumn("facts", F.when(_has(_MARKED) & ~first, F.array(F.lit(0).cast("bigint"))).otherwise(F.col("facts"))).drop("first_line_no")
    return rows.withColumn("is_w", _has(_STARTS_W)).withColumn("blank", _has(_BLANK))


def tagged_post_facts(
    dump_lines: DataFrame, of_time: Column, of_content: Column, chunk_lines: int = records.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """``file_id, time_facts, content_facts`` of every record of three lines or
    more whose first line has the time tag and third the content tag.

    ``of_time`` is an expression over ``time_line`` (trimmed) and ``of_content``
    one over ``content`` (normalised); both give an array of bigint.
    """
    w = Window.partitionBy("file_id", "chunk").orderBy("line_no", "seq")
    before = [F.lag("facts", k).over(w).alias(name) for k, name in ((1, "previous"), (2, "earlier"))]
    lines = records.local_positions(_fact_lines(dump_lines, of_time, of_content, chunk_lines), *before)
    last_two = F.max_by(F.when(F.col("lo") > 0, F.array("previous", "facts")).otherwise(F.array("facts")), "lo").alias("last_two")
    # The last two lines before a chunk lie in the two chunks before it, as every chunk has a line.
    two_chunks = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(-2, -1)
    carries = records.chunk_carries(lines, last_two).withColumn("before", F.flatten(F.collect_list("last_two").over(two_chunks))).drop("last_two")
    placed = records.with_record_ends(lines, carries).where(~F.col("blank") & (F.col("g") - F.col("e") == 3))
    first = F.when(F.col("lo") >= 2, F.col("earlier")).otherwise(F.try_element_at("before", (F.col("lo") - 2).cast("int")))
    posts = placed.select("file_id", "facts", first.alias("first")).where(_has(_CONTENT) & _has(_TIME, "first"))
    after = F.lit(1 << 30)
    return posts.select("file_id", F.slice("first", 2, after).alias("time_facts"), F.slice("facts", 2, after).alias("content_facts"))


def hourly_posts(
    dump_lines: DataFrame, keyword: str, dated: bool = False, chunk_lines: int = records.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """``file_id, hour, hour_bucket, has_keyword`` (and ``post_date`` if ``dated``)
    of every valid post. A post without a date has a null one."""
    of_time = [hour_of(F.col("time_line")).cast("bigint")]
    if dated:
        of_time.append(F.unix_date(post_date_of(F.col("time_line"))).cast("bigint"))
    of_content = F.array(contains_keyword(F.col("content"), keyword).cast("bigint"))
    posts = tagged_post_facts(dump_lines, F.array(*of_time), of_content, chunk_lines)
    posts = posts.where(F.col("time_facts")[0].isNotNull())
    hour = F.col("time_facts")[0].cast("int")
    columns = ["file_id", hour.alias("hour"), hour_label(hour).alias("hour_bucket"), (F.col("content_facts")[0] == 1).alias("has_keyword")]
    if dated:
        columns.append(F.date_from_unix_date(F.col("time_facts")[1].cast("int")).alias("post_date"))
    return posts.select(*columns)


def watch_keyword_hits(dump_lines: DataFrame, words: list[str], chunk_lines: int = records.DEFAULT_CHUNK_LINES) -> DataFrame:
    """``file_id, hour_bucket, keyword`` for every valid post and each of ``words`` that its content holds."""
    listed = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    numbers = F.transform(matching_keywords(F.col("content"), words), lambda w: F.array_position(listed, w))
    posts = tagged_post_facts(dump_lines, F.array(hour_of(F.col("time_line")).cast("bigint")), numbers, chunk_lines)
    hits = posts.where(F.col("time_facts")[0].isNotNull()).select("file_id", "time_facts", F.explode("content_facts").alias("number"))
    return hits.select("file_id", hour_label(F.col("time_facts")[0].cast("int")).alias("hour_bucket"), F.element_at(listed, F.col("number").cast("int")).alias("keyword"))
