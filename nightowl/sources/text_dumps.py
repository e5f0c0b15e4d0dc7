"""Read raw dump text files into the line-table shape ``(file_id, line_no, line)``.

Collectors deliver plain UTF-8 text; malformed bytes are read as U+FFFD. Spark's text source already splits LF,
CRLF and bare-CR line breaks and decompresses by file extension, but it does
not number lines. Line numbers are rebuilt without a driver-side loop:

1. every line gets its file, the byte offset of its split (``file_block_start``)
   and ``monotonically_increasing_id()``, taken right at the scan, where ids
   increase with line order inside one split;
2. a small per-split table (one row per split) holds each split's line count
   and first id; a running sum over the splits of each file gives the number
   of lines that precede the split;
3. ``line_no = lines before the split + position inside the split + 1``.

Only the per-split table is aggregated and windowed; the lines are joined to
it by split, so no task ever holds more than one split's lines. ``file_id`` is
a 64-bit hash of the file path, so the same path always gets the same id.

A line ends at LF, CR or CRLF, what follows the last end is a line only if it has
text, and a byte-order mark at the start of a file is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ID_MASK = (1 << 33) - 1  # row-within-partition bits of monotonically_increasing_id


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, line`` of every text file under ``path``, and a column for
    each ``name=value`` folder that the files lie in."""
    raw = spark.read.text(path)
    named = [c for c in raw.columns if c != "value"]
    raw = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("mid"),
        F.make_valid_utf8("value").alias("line"),
        *named,
    ).withColumn("row_in_task", F.col("mid").bitwiseAND(F.lit(_ID_MASK)))
    splits = raw.groupBy("path", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_in_task").alias("first_row")
    )
    before = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    line_no = F.col("lines_before") + F.col("row_in_task") - F.col("first_row") + 1
    return raw.join(splits.drop("n"), ["path", "block_start"]).select("path", *named, line_no.alias("line_no"), "line")


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path`` as ``file_id, line_no, line``."""
    return numbered_lines(spark, path).select(F.xxhash64("path").alias("file_id"), "line_no", "line")
