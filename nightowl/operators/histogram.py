"""Hour histograms and the tab-separated report file.

Counting is a plain ``groupBy().count()``: Spark aggregates partially inside
each task, so only one row per label per task is shuffled, however skewed the
input is. Going to a single partition for the report happens only after the
aggregation, when at most a few dozen rows are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """One row per distinct key combination with its row count as BIGINT."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_bucket(timed: DataFrame) -> DataFrame:
    """``hour_bucket, n``: rows per hour label; labels without rows are absent."""
    return count_by(timed, "hour_bucket")


def sort_buckets(histogram: DataFrame) -> DataFrame:
    """Labels in ascending byte order (chronological for hours 0-23)."""
    return histogram.orderBy("hour_bucket")


def write_report(histogram: DataFrame, path: str) -> None:
    """Write ``label<TAB>n`` lines, sorted by label, as one text file, no header.

    Uses the default save mode, so an existing output path is an error.
    """
    (
        histogram.select(F.concat_ws("\t", "hour_bucket", F.col("n").cast("string")).alias("value"),
                         "hour_bucket")
        .repartition(1)
        .sortWithinPartitions("hour_bucket")
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )
