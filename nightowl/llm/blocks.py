"""Questions that blocks of documents put to the whole corpus.

Documents are dealt into blocks of some megabytes of text. A block sends each
distinct identifier it holds (of a string, an n-gram) once to the bucket that
the identifier hashes to, buckets combine what all blocks sent, and blocks read
their texts again together with the answers. However often an identifier
occurs, its bucket receives it once per block. Numbers travel as arrays, one
row per block and bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_count(docs: DataFrame, per_partition: int) -> int:
    """Blocks that ``docs`` are dealt into: shuffle partitions, and so blocks, follow the data's size."""
    return per_partition * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame, count: int) -> DataFrame:
    """``docs`` with a ``block``, shuffled once; all later uses in a plan share that shuffle."""
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int"))
    return docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, ends)``: the UTF-8 bytes of all texts (null: none) one after
    another, and where each text ends."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts, lengths = [], []
    for chunk in chunks:
        flat = pc.fill_null(chunk, "").cast(pa.large_binary())
        offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
        if len(flat):
            parts.append(np.frombuffer(flat.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]])
            lengths.append(np.diff(offsets))
    if not parts:
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    return np.concatenate(parts), np.cumsum(np.concatenate(lengths))


def lists(values: np.ndarray, stops: np.ndarray) -> pa.Array:
    """``values`` cut into one list per stop."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]), pa.int32()), pa.array(values))


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """All lists of a column one after another."""
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks] or [np.empty(0, np.int64)])


def list_lengths(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy()


def bucket_rows(ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, buckets, stops)``: unsigned ids ordered by their bucket, the
    buckets that have any, and where each ends in that order."""
    own = (ids % np.uint64(count)).astype(np.int32)
    order = np.argsort(own, kind="stable")
    buckets, sizes = np.unique(own, return_counts=True)
    return order, buckets, np.cumsum(sizes)
