"""k-means over vectors that are cut into column blocks.

Each task holds some vectors' components of one block of columns, a shard, and the
same columns of all centroids. It sends exact partial distances; these are added up
per vector and the nearest centroid is taken. Each shard then updates its own
columns of the centroids. Only centroids reach the driver: their number and
length are parameters, whatever the number of vectors.

Components are whole numbers, so results do not depend on the order of sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightowl.llm.blocks import flat, lists
from nightowl.session import stored

_EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id, components``: vectors of ``dimensions`` finite components, each scaled and rounded down."""
    value = F.col(vector_column).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(value) == dimensions) & finite)
    return kept.select(F.col(id_column).alias("id"), F.transform(value, lambda x: F.floor(x * scale)).alias("components"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest digests of seed and id: a choice that no order of rows changes."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "components").limit(count).select("components").collect()
    return np.array([r[0] for r in rows], np.int64)


def in_shards(vectors: DataFrame, dimensions: int, shards: int) -> DataFrame:
    """``block, shard, ids, components``: some thousand vectors' components of one shard per row."""
    id_type = vectors.schema["id"].dataType.simpleString()
    widths = np.array_split(np.arange(dimensions), shards)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("components").flatten().to_numpy().reshape(-1, dimensions)
            block = batch.column("part")[0].as_py()
            for shard, own in enumerate(widths):
                # The ids travel with the first shard.
                ids = pa.array([batch.column("id").to_pylist() if shard == 0 else None], pa.list_(batch.schema.field("id").type))
                part = np.ascontiguousarray(values[:, own]).ravel()
                arrays = [pa.array([block]), pa.array([shard], pa.int32()), ids, lists(part, np.array([len(part)]))]
                yield pa.RecordBatch.from_arrays(arrays, names=["block", "shard", "ids", "components"])

    numbered = vectors.withColumn("part", F.monotonically_increasing_id())
    return numbered.mapInArrow(cut, f"block bigint, shard int, ids array<{id_type}>, components array<bigint>")


def partial_distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows, over the columns given."""
    most = float(max(np.abs(values).max(initial=0), np.abs(centroids).max(initial=0)))
    if 4 * most * most * values.shape[1] < _EXACT:
        # Floats hold these sums exactly, and multiply faster.
        values, centroids = values.astype(np.float64), centroids.astype(np.float64)
    found = (values**2).sum(axis=1)[:, None] - 2 * (values @ centroids.T) + (centroids**2).sum(axis=1)
    return found.astype(np.int64)


class ShardedVectors:
    """Vectors in shards, to be assigned to centroids and averaged."""

    def __init__(self, vectors: DataFrame, dimensions: int, shards: int):
        self.columns = np.array_split(np.arange(dimensions), shards)
        self.rows = stored(in_shards(vectors, dimensions, shards))

    def nearest(self, centroids: np.ndarray) -> DataFrame:
        """``block, clusters, distances``: the nearest centroid of every vector, the first of equally near ones."""
        columns, count = self.columns, len(centroids)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    own = columns[batch.column("shard")[row].as_py()]
                    values = batch.column("components")[row].values.to_numpy().reshape(-1, len(own))
                    found = partial_distances(values, centroids[:, own]).ravel()
                    yield pa.RecordBatch.from_arrays([batch.column("block").slice(row, 1), lists(found, np.array([len(found)]))], names=["block", "distances"])

        def choose(shards: pa.Table) -> pa.Table:
            total = flat(shards.column("distances")).reshape(len(shards), -1, count).sum(axis=0)
            clusters = total.argmin(axis=1)
            stops = np.array([len(total)])
            arrays = [shards.column("block").combine_chunks()[:1], lists(clusters.astype(np.int32), stops), lists(total.min(axis=1), stops)]
            return pa.table(arrays, names=["block", "clusters", "distances"])

        parts = self.rows.select("block", "shard", "components").mapInArrow(measure, "block bigint, distances array<bigint>")
        return parts.groupBy("block").applyInArrow(choose, "block bigint, clusters array<int>, distances array<bigint>")

    def averages(self, centroids: np.ndarray) -> np.ndarray:
        """``centroids`` moved to the mean of the vectors nearest to each, rounded down; those without vectors stay."""
        columns, count = self.columns, len(centroids)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {shard: np.zeros((count, len(own) + 1), np.int64) for shard, own in enumerate(columns)}
            for batch in batches:
                for row in range(batch.num_rows):
                    shard = batch.column("shard")[row].as_py()
                    clusters = batch.column("clusters")[row].values.to_numpy()
                    values = batch.column("components")[row].values.to_numpy().reshape(len(clusters), -1)
                    order = np.argsort(clusters, kind="stable")
                    present, starts, sizes = np.unique(clusters[order], return_index=True, return_counts=True)
                    sums[shard][present, :-1] += np.add.reduceat(values[order], starts, axis=0)
                    sums[shard][present, -1] += sizes
            for shard, total in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), lists(total.ravel(), np.array([total.size]))], names=["shard", "sums"])

        def move(parts: pa.Table) -> pa.Table:
            own = columns[parts.column("shard")[0].as_py()]
            total = flat(parts.column("sums")).reshape(len(parts), count, -1).sum(axis=0)
            moved = np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids[:, own])
            return pa.table([parts.column("shard").combine_chunks()[:1], lists(moved.ravel(), np.array([moved.size]))], names=["shard", "slice"])

        assigned = self.rows.select("block", "shard", "components").join(self.nearest(centroids).select("block", "clusters"), "block")
        sums = assigned.mapInArrow(add, "shard int, sums array<bigint>")
        moved = sums.groupBy("shard").applyInArrow(move, "shard int, slice array<bigint>").toArrow().sort_by("shard")
        return np.concatenate([x.values.to_numpy().reshape(count, -1) for x in moved.column("slice").combine_chunks()], axis=1)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = 64,
    scale: int = 256,
    shards: int = 2,
    seed: int = 2,
) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256``: the
    nearest centroid of every vector after ``rounds`` of moving centroids to the
    mean of their vectors.

    ``distance`` is squared; the inertias add it up over the cluster and over all
    vectors. Vectors of another length or with a null or non-finite component are left
    out; repeated rows count as often as they occur. With fewer vectors than
    ``clusters`` each is a centroid at first. An empty table gives no rows. Scaled components
    must stay below 2**27 in size, so that distances fit 64 bits.
    """
    whole = whole_vectors(vectors, id_column, vector_column, dimensions, scale)
    id_type = whole.schema["id"].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, cluster int, distance bigint"
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        empty = vectors.sparkSession.createDataFrame([], schema)
        return empty.selectExpr("*", "distance AS cluster_inertia", "distance AS inertia", "'' AS centroid_sha256")
    sharded = ShardedVectors(whole, dimensions, shards)
    for _ in range(rounds):
        centroids = sharded.averages(centroids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(c).flatten() for c in ("ids", "clusters", "distances")], names=[id_column, "cluster", "distance"])

    ids = sharded.rows.where("shard = 0").select("block", "ids")
    found = stored(ids.join(sharded.nearest(centroids), "block").select("ids", "clusters", "distances").mapInArrow(unpack, schema))
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # At most ``clusters`` rows.
    told = [(k, total, sum(sums.values()), digests[k]) for k, total in sums.items()]
    about = vectors.sparkSession.createDataFrame(told, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
