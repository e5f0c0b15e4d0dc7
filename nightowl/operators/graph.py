"""Connected components of an undirected graph held as a DataFrame of edges.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each half of a round is a
``groupBy(node).min`` plus a join, so no component or neighbourhood is ever
collected into one row; the rows of hub nodes are spread over all partitions;
the number of rounds grows with the logarithm of the component size. Every half's edges
are written to the shared folder, so lineage stays short, nothing is computed twice
and a lost executor only costs the current half.

The rounds end as soon as every node has only the least node of its component as
neighbour. Edges that are like that from the start take no round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightowl.session import stored


# Fewer rows than this are no burden for one task.
LEAST_HUB_ROWS = 1000


def both_ways(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every row of ``edges`` and the same with ``a`` and ``b`` exchanged, from one pass over it."""
    x, y = F.col(a), F.col(b)
    return edges.select(F.inline(F.array(F.struct(x.alias(a), y.alias(b)), F.struct(y.alias(a), x.alias(b)))))


def _symmetric(edges: DataFrame) -> DataFrame:
    return both_ways(edges.where(F.col("a") != F.col("b"))).distinct()


def join_by_node(rows: DataFrame, per_node: DataFrame, node: str, spread: str) -> DataFrame:
    """``rows`` joined to ``per_node`` (one row per node, with the node's number
    of rows as ``n``) on the column ``node``, with the rows of hubs spread out.

    A hub has more rows than an even partition should hold, so there are never
    more hubs than partitions. Their list is broadcast, their rows are dealt by
    a hash of the column ``spread``, and their row of ``per_node`` is repeated
    for every share.
    """
    return _join_stored(rows, stored(per_node), node, spread)


def _join_stored(rows: DataFrame, per_node: DataFrame, node: str, spread: str) -> DataFrame:
    """``join_by_node`` for a ``per_node`` that is cheap to read again."""
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total, largest = per_node.agg(F.sum("n"), F.max("n")).first()
    most = max((total or 0) / shares, LEAST_HUB_ROWS)
    if (largest or 0) <= most:
        return rows.join(per_node.drop("n"), node)
    hubs = per_node.where(F.col("n") > most).select(node, F.lit(True).alias("hub"))
    share = F.when(F.col("hub"), F.pmod(F.xxhash64(spread), F.lit(shares))).otherwise(F.lit(0)).cast("bigint")
    dealt = rows.join(F.broadcast(hubs), node, "left").withColumn("share", share).drop("hub")
    last = F.when(F.col("n") > most, F.lit(shares - 1)).otherwise(F.lit(0)).cast("bigint")
    repeated = per_node.withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).drop("n")
    return dealt.join(repeated, [node, "share"]).drop("share")


def _least_neighbours(e: DataFrame) -> DataFrame:
    return e.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))


def _large_star(e: DataFrame, low: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked to the least of it and its neighbours; ``a`` is the larger end."""
    low = low.withColumn("m", F.least("m", "a"))
    out = _join_stored(e.where(F.col("b") > F.col("a")), low, "a", "b")
    return out.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(down: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the least of these."""
    out = join_by_node(down, _least_neighbours(down), "a", "b")
    ends = out.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return _symmetric(ends)


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``node, component`` for every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction and
    repeats do not matter, self-loops are ignored. ``component`` is the least
    node of the node's component.
    """
    e = stored(_symmetric(edges.select("a", "b")))
    for _ in range(max_rounds):
        low = stored(_least_neighbours(e))
        if not low.agg(F.max((F.col("m") < F.col("a")) & (F.col("n") > 1))).first()[0]:
            return low.select(F.col("a").alias("node"), F.least("m", "a").alias("component"))
        e = stored(_small_star(stored(_large_star(e, low))))
    raise RuntimeError("connected components did not converge")


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of nodes in each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    return join_by_node(components, sizes.withColumn("component_size", F.col("n")), "component", "node")
