"""Per-group top-k without sorting a whole group in one task.

A plain ``row_number()`` over ``partitionBy(group)`` sends every row of a
group to one task; an hour label can hold millions of users or terms. Here
each group is first split into ``salt_buckets`` sub-groups by a hash of the
candidate, each sub-group keeps its own top k, and only those
``k * salt_buckets`` survivors per group are ranked together. The result is
exact because the global top k of a group is contained in the union of the
sub-groups' top k, provided the ordering is total (ties broken by a unique
column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    rank_name: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be total)."""
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_salt", "_local_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        survivors.withColumn(rank_name, F.row_number().over(final))
        .where(F.col(rank_name) <= k)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows of ``df`` by ``order`` with their rank.

    ``orderBy().limit()`` keeps k rows per task and merges them, so only k rows
    per task reach the final ranking.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
