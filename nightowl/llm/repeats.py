"""Removal of passages that stand in an earlier document, by bucket-pointer refinement.

Two positions of the corpus belong together if the ``length`` bytes from them
are equal. As in suffix sorting by bucket-pointer refinement, positions start in
buckets of a short q-gram and buckets are split by the bucket identifiers found
at later offsets, so that each level doubles the depth at the cost of one pass;
identifiers of one level serve the next.

Not every position needs to travel. The smallest q-gram inside a string of
``length`` bytes is the same wherever the string occurs, so consecutive strings
that share it form a run with one bucket. A bucket that holds equal runs only
is settled: its smallest document keeps the run. Only buckets that stay mixed
are refined to full depth, string by string.

Documents lie in blocks by growing ``doc_id``. An identifier that an earlier block
holds too is thus repeated, and identifiers travel without their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightowl.llm.blocks import block_count, bucket_rows, flat, list_lengths, lists, text_bytes
from nightowl.llm.text_arrays import mix, row_chunks, schema_with

# Bytes of the first buckets' strings.
GRAM = 26
# Low bits of a run's identifier that tell its bytes; the bits above tell its q-gram.
RUN_BITS = np.uint64(36)
_NO_ID = np.iinfo(np.int64).max
# Bytes of text whose strings are looked at at once; their arrays take about 80 times as much.
_PART_BYTES = 1 << 18


def _joined(ids: np.ndarray, offset: int) -> np.ndarray:
    """Bucket identifiers refined by those ``offset`` later."""
    return mix(ids[:-offset] * np.uint64(0x9E3779B97F4A7C15) + ids[offset:])


def _deepen(ids: np.ndarray, depth: int, wanted: int) -> np.ndarray:
    while depth < wanted:
        step = min(depth, wanted - depth)
        ids, depth = _joined(ids, step), depth + step
    return ids


@dataclass
class Runs:
    """Runs of strings with one smallest q-gram: first and last string start,
    row of the text, bucket of the q-gram, identifier of q-gram and run."""

    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    bucket: np.ndarray
    ids: np.ndarray
    strings: np.ndarray  # identifiers of the strings at every position


def find_runs(data: np.ndarray, ends: np.ndarray, length: int) -> Runs:
    none = np.empty(0, np.int64)
    if len(data) < length:
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(np.uint64))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) - 7, "<u8", padded, strides=(1,)).copy()
    grams = _deepen(eight, 8, GRAM)
    strings = _deepen(grams, GRAM, length)
    # Smallest q-gram of each string, the rightmost of equal ones.
    low = np.uint64(2**32 - 1)
    least, width, size = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64)), length - GRAM + 1, 1
    while size < width:
        step = min(size, width - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    anchor = (low - (least & low)).astype(np.int64)
    rows = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
    inside = np.flatnonzero(rows[: len(anchor)] == rows[length - 1 :])
    if not len(inside):
        return find_runs(data[:0], ends, length)
    own = anchor[inside]
    begins = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (np.diff(inside) > 1)]))
    first, last = inside[begins], inside[np.append(begins[1:], len(inside)) - 1]
    ids = mix(strings[first] * np.uint64(0x9E3779B97F4A7C15) + strings[last] + (last - first).astype(np.uint64))
    bucket = grams[own[begins]]
    # Runs in buckets that fall together here are refined like those of a mixed one.
    ids = (mix(bucket) << RUN_BITS) | (ids >> (np.uint64(64) - RUN_BITS))
    return Runs(first, last, rows[first], bucket, ids, strings)


def _ordered(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending")])  # nulls last


def _doc_ids(part: pa.RecordBatch | pa.Table) -> np.ndarray:
    return part.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()


def _distinct(ids: np.ndarray) -> np.ndarray:
    """Positions of the first of equal ids."""
    return np.unique(ids, return_index=True)[1]


def _of_several(buckets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each entry's bucket has entries of more than one document; entries come by growing document."""
    _, first, back = np.unique(buckets, return_index=True, return_inverse=True)
    several = np.zeros(len(first), bool)
    several[back[docs != docs[first][back]]] = True
    return several[back]


def _questions(block: int, buckets: np.ndarray, ids: np.ndarray, several: np.ndarray, count: int) -> pa.Table:
    """One row per bucket; ``several`` tells the identifiers to send as those of several documents."""
    tables = []
    for name, kept in (("ids", ~several), ("several", several)):
        order, own, stops = bucket_rows(buckets[kept], count)
        none = pa.nulls(len(own), pa.list_(pa.int64()))
        lists_of = {"ids": none, "several": none, name: lists(ids[kept][order].view(np.int64), stops)}
        tables.append(pa.table({"block": pa.array(np.full(len(own), block, np.int32)), "bucket": pa.array(own), **lists_of}))
    return pa.concat_tables(tables)


def _settle(asked: pa.Table, *, low_bits: np.uint64 = np.uint64(0)) -> pa.Table:
    """For each block, the identifiers that an earlier block holds (``repeated``)
    and those of mixed buckets, which need refinement (``mixed``). Identifiers are
    of one bucket if they differ in their ``low_bits`` only."""
    sent = []
    for name in ("ids", "several"):
        some = asked.filter(pc.is_valid(asked.column(name)))
        ids = flat(some.column(name))
        sent.append((ids, np.repeat(some.column("block").to_numpy(), list_lengths(some.column(name))), np.full(len(ids), name == "several")))
    ids, blocks, several = (np.concatenate(x) for x in zip(*sent))
    order = np.lexsort((blocks, ids))
    ids, blocks, several = ids[order], blocks[order], several[order]
    grams = ids.view(np.uint64) >> low_bits
    new_gram = np.concatenate([[True], grams[1:] != grams[:-1]])
    new_id = np.concatenate([[True], ids[1:] != ids[:-1]])
    starts = np.flatnonzero(new_gram)
    unlike = np.add.reduceat(new_id.astype(np.int64), starts) > 1
    unlike &= (np.minimum.reduceat(blocks, starts) < np.maximum.reduceat(blocks, starts)) | np.logical_or.reduceat(several, starts)
    mixed = unlike[np.cumsum(new_gram) - 1]
    repeated = ~mixed & (blocks > blocks[np.flatnonzero(new_id)][np.cumsum(new_id) - 1])
    tables = []
    for name, told in (("repeated", repeated), ("mixed", mixed)):
        at = np.flatnonzero(told)
        at = at[np.argsort(blocks[at], kind="stable")]
        own, sizes = np.unique(blocks[at], return_counts=True)
        none = pa.nulls(len(own), pa.list_(pa.int64()))
        tables.append(pa.table({"block": pa.array(own, pa.int32()), "repeated": none, "mixed": none} | {name: lists(ids[at], np.cumsum(sizes))}))
    return pa.concat_tables(tables)


class _Answers:
    """What other blocks know of a block's identifiers."""

    def __init__(self, told: pa.Table):
        self.repeated, self.mixed = (
            np.sort(flat(told.column(name).filter(pc.is_valid(told.column(name)))).view(np.uint64)) for name in ("repeated", "mixed")
        )


def _among(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each id is one of the ``known``, which are sorted."""
    if not len(known):
        return np.zeros(len(ids), bool)
    return known[np.minimum(np.searchsorted(known, ids), len(known) - 1)] == ids


def _repeated(ids: np.ndarray, rows: np.ndarray, docs: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each id is one of the ``known`` or also stands in a smaller document.

    ``docs`` has the document of every row; ids come by growing document. A
    sixteenth of them is looked at at a time, as sorting takes several times their size.
    """
    found, part = np.zeros(len(ids), bool), (ids >> np.uint64(60)).astype(np.uint8)
    for k in range(16):
        at = np.flatnonzero(part == k)
        own, holders = ids[at], docs[rows[at]]
        _, first, back = np.unique(own, return_index=True, return_inverse=True)
        found[at] = _among(own, known) | (holders[first][back] < holders)
    return found


def _in_ordered_blocks(docs: DataFrame, count: int) -> DataFrame:
    """``docs`` with a ``block``, shuffled by it once. Every document of a block has a
    smaller ``doc_id`` than those of later blocks, and blocks hold about equally much text."""
    doc_id = F.col("doc_id").cast("bigint")
    steps = 8 * count
    cuts = docs.agg(F.percentile_approx(doc_id, [k / steps for k in range(1, steps)], 20 * steps)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def place(bounds: np.ndarray) -> Column:
        @F.pandas_udf("int")
        def number(ids: pd.Series) -> pd.Series:
            # A column with nulls may arrive as floats, which would round large ids.
            return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64)).astype(np.int32))

        return number(F.coalesce(doc_id, F.lit(_NO_ID)))

    sizes = docs.groupBy(place(cuts).alias("range")).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    held = np.zeros(len(cuts) + 1)
    for row in sizes.collect():
        held[row["range"]] = row["size"]
    share = np.floor(np.cumsum(held) / max(held.sum(), 1) * count)
    ends = np.flatnonzero(np.diff(share) > 0) if len(cuts) else np.empty(0, np.int64)
    placed = docs.withColumn("block", place(cuts[ends]))
    return placed.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")


def _parts(block: pa.Table, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Runs]]:
    for batch in _ordered(block).combine_chunks().to_batches():
        for part in row_chunks(batch, "text", _PART_BYTES):
            data, ends = text_bytes(part.column("text"))
            yield part, data, ends, find_runs(data, ends, length)


def _mixed_strings(runs: Runs, answers: _Answers) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, rows)`` of all strings in runs of mixed buckets."""
    mixed = np.flatnonzero(_among(runs.ids, answers.mixed))
    sizes = runs.last[mixed] - runs.first[mixed] + 1
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(runs.first[mixed], sizes) + step, np.repeat(runs.row[mixed], sizes)


def remove_repeated_passages(docs: DataFrame, length: int = 50, keep_text: bool = True) -> DataFrame:
    """``docs`` without the bytes covered by a ``length``-byte string that also
    starts in a document with a smaller ``doc_id``.

    ``text`` becomes what is left (characters that lost a byte go), or is
    absent if not ``keep_text``. New columns: ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the bytes left.
    Strings are compared on the texts as given. A null text counts as empty and
    stays null; rows with equal ``doc_id`` take nothing from each other; a null
    ``doc_id`` counts as larger than all others. ``length`` is 40 at least.
    """
    more = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    count = block_count(docs, 1)
    texts = _in_ordered_blocks(docs.drop(*more), count)
    plain = texts.drop("block") if keep_text else texts.drop("block", "text")
    schema = schema_with(plain, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")

    def ask_runs(block: pa.Table) -> pa.Table:
        found = [(r.bucket, r.ids, _doc_ids(part)[r.row]) for part, _, _, r in _parts(block, length)]
        buckets, ids, own = (np.concatenate(x) for x in zip(*found))
        at = _distinct(ids)
        return _questions(block.column("block")[0].as_py(), buckets[at], ids[at], _of_several(buckets, own)[at], count)

    def settle_runs(asked: pa.Table) -> pa.Table:
        return _settle(asked, low_bits=RUN_BITS)

    def ask_strings(block: pa.Table, told: pa.Table) -> pa.Table:
        answers, strings = _Answers(told), [np.empty(0, np.uint64)]
        if block.num_rows and len(answers.mixed):
            for _, _, _, runs in _parts(block, length):
                strings.append(runs.strings[_mixed_strings(runs, answers)[0]])
        ids = np.unique(np.concatenate(strings))
        number = block.column("block")[0].as_py() if block.num_rows else 0
        return _questions(number, ids, ids, np.zeros(len(ids), bool), count)

    def cut(block: pa.Table, told: pa.Table) -> pa.Table:
        answers = _Answers(told)
        # All runs, and all strings of mixed runs; a text's places and a block's rows fit 32 bits.
        seen, seen_rows, docs_of_rows, parts, count_before = [], [], [], [], 0
        for part, _, ends, runs in _parts(block, length):
            starts, rows = _mixed_strings(runs, answers)
            whole = ~_among(runs.ids, answers.mixed)
            seen.append(np.concatenate([runs.ids[whole], runs.strings[starts]]))
            seen_rows.append((np.concatenate([runs.row[whole], rows]) + count_before).astype(np.int32))
            begin = np.concatenate([runs.first[whole], starts]).astype(np.int32)
            stop = (np.concatenate([runs.last[whole], starts]) + length).astype(np.int32)
            parts.append((part, ends, begin, stop))
            docs_of_rows.append(_doc_ids(part))
            count_before += part.num_rows
        if not parts:
            return pa.table([pa.array([]) for _ in schema.names], names=schema.names)
        repeated = _repeated(*(np.concatenate(x) for x in (seen, seen_rows, docs_of_rows)), answers.repeated)
        del seen, seen_rows
        done, start = [], 0
        for part, ends, begin, stop in parts:
            gone = repeated[start : start + len(begin)]
            start += len(begin)
            done.append(without(part, ends, begin[gone], stop[gone]))
        return pa.Table.from_batches(done)

    def without(part: pa.RecordBatch, ends: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        """The rows of ``part`` once the bytes from each ``begin`` to its ``stop`` are cut."""
        data, _ = text_bytes(part.column("text"))
        depth = np.bincount(begin, minlength=len(data) + 1) - np.bincount(stop, minlength=len(data) + 1)
        removed = np.cumsum(depth[:-1]) > 0
        kept, facts = [], []
        for a, b, null in zip([0, *ends[:-1].tolist()], ends.tolist(), part.column("text").is_null().to_pylist()):
            here = removed[a:b]
            left = data[a:b][~here].tobytes()
            spans = int(np.count_nonzero(here[1:] & ~here[:-1]) + (b > a and here[0]))
            facts.append((b - a, b - a - len(left), spans, hashlib.sha256(left).hexdigest()))
            if keep_text:
                kept.append(None if null else left.decode("utf-8", "ignore"))
        columns = {name: pa.array(x, pa.string() if name == "kept_sha256" else pa.int64()) for name, x in zip(more, zip(*facts))}
        if keep_text:
            columns["text"] = pa.array(kept, pa.string())
        return pa.RecordBatch.from_arrays([columns[n] if n in columns else part.column(n) for n in schema.names], names=schema.names)

    asked = "block int, bucket int, ids array<bigint>, several array<bigint>"
    told = "block int, repeated array<bigint>, mixed array<bigint>"
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = texts.groupBy("block").applyInArrow(ask_runs, asked).groupBy("bucket").applyInArrow(settle_runs, told)
    runs = runs.repartition(partitions, "block")
    strings = texts.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(ask_strings, asked)
    # Both kinds of answers lie by block already, so their union moves neither again.
    strings = strings.groupBy("bucket").applyInArrow(_settle, told).repartition(partitions, "block")
    answers = runs.unionByName(strings).groupBy("block")
    return texts.groupBy("block").cogroup(answers).applyInArrow(cut, schema)
