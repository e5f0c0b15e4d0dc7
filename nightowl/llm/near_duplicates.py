"""Near-duplicate documents by weighted shingles.

A document is the set of its runs of five words, weighted by how often they
occur. The likeness of two documents is the probability Jaccard similarity of
these weights (equal to plain Jaccard where nothing repeats). ProbMinHash (Ertl,
2020) estimates it: every shingle is a Poisson process whose rate is its weight
and whose points fall on random signature slots; a slot keeps the shingle that
arrived first, and a shingle stops once it can no longer be first anywhere.

Documents with equal shingle sets are one representative from the start. Bands
of signature slots bring candidates together. Within a band's group, members
are compared exactly with a centre, not with each other. What a link connects
needs no further look. Documents that are still unconnected are grouped anew by
their rarest shingles, since a passage that many documents quote fills bands with
documents that are not alike. These groups meet in pools of bounded size, where
a document counts what it shares with all others at once. A pool returns only
links that connect something new, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from nightowl.llm.text_arrays import mix, row_chunks, word_runs, words_of_texts
from nightowl.operators.graph import both_ways, connected_components, join_by_node
from nightowl.session import fresh_dir, scratch_tables, stored

SHINGLE_WORDS = 5
# 30 bands of 6 slots bring a pair of likeness 0.8 together with probability 0.9999.
BANDS, BAND_SLOTS = 30, 6
# Shingles of the documents that are compared in one task; a document counts for some more.
POOL_SIZE, DOCUMENT_SIZE = 250_000, 200
# Bits of one bitmap that Spark builds, bits for each document in a set of them, and the most bitmaps for a set (32 MB).
_BITMAP_BITS, _BITS_EACH, _MOST_BITMAPS = 1 << 15, 32, 1 << 13
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _text_id(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").ljust(1, b"\0"), np.uint8).astype(np.uint64)
    return mix(np.array([np.bitwise_xor.reduce(mix(data + np.arange(len(data), dtype=np.uint64) * _GOLDEN))]))


def shingle_weights(texts: list[str | None], words_each: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, weights, rows)`` of each text's distinct shingles, by row and id.

    A text with fewer words has one shingle of all its words; a text without
    words has one that stands for the exact text.
    """
    words, lengths = words_of_texts(texts)
    ids, weights, sizes, start = [], [], [], 0
    for text, length in zip(texts, lengths.tolist()):
        own = words[start : start + length]
        start += length
        runs = word_runs(own, min(words_each, length)) if length else _text_id(text)
        distinct, counts = np.unique(runs, return_counts=True)
        ids.append(distinct)
        weights.append(counts)
        sizes.append(len(distinct))
    return np.concatenate(ids), np.concatenate(weights), np.repeat(np.arange(len(texts)), sizes)


def prob_min_hash(ids: np.ndarray, weights: np.ndarray, rows: np.ndarray, count: int, slots: int) -> np.ndarray:
    """Signatures (``count`` x ``slots``) of weighted sets given as flat arrays."""
    first = np.full(count * slots, np.inf)
    winner = np.zeros(count * slots, np.uint64)
    time, turn = np.zeros(len(ids)), 0
    rates = weights.astype(np.float64)
    while len(ids):
        turn += 1
        random = mix(ids + np.uint64(turn * int(_GOLDEN) % 2**64))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / rates
        at = rows * slots + (mix(random) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = ids[won]
        going = time < first.reshape(count, slots).max(axis=1)[rows]
        ids, rates, rows, time = ids[going], rates[going], rows[going], time[going]
    return winner.reshape(count, slots)


def _signed(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id``, two numbers that identify the weighted shingle set, and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "text"):
                ids, weights, rows = shingle_weights(part.column("text").to_pylist(), words_each)
                slots = prob_min_hash(ids, weights, rows, part.num_rows, BANDS * BAND_SLOTS)
                keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((part.num_rows, 1), np.uint64)
                for k in range(BAND_SLOTS):
                    keys = mix(keys * _GOLDEN + slots[:, k::BAND_SLOTS])
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                each = mix(ids * _GOLDEN + weights.astype(np.uint64))
                sets = [np.add.reduceat(x, starts).view(np.int64) for x in (each, mix(each))]
                bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
                arrays = [part.column("doc_id"), pa.array(sets[0]), pa.array(sets[1]), bands]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, "doc_id bigint, set_a bigint, set_b bigint, bands array<bigint>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """``doc_id`` with its shingles (32 bits of each id suffice within a pair) and
    weights, for the documents in ``wanted`` and few others.

    Documents are looked up in a broadcast bitmap of hashed ids, so no text is shuffled.
    """
    parts = min(max(-(-_BITS_EACH * wanted.count() // _BITMAP_BITS), 1), _MOST_BITMAPS)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(parts * _BITMAP_BITS))
    number, bit = F.floor(place / _BITMAP_BITS).alias("number"), place % _BITMAP_BITS
    bitmaps = wanted.groupBy(number).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "text"):
                ids, weights, rows = shingle_weights(part.column("text").to_pylist(), words_each)
                stops = pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)), pa.int32())
                short = pa.array((ids >> np.uint64(32)).astype(np.uint32).view(np.int32))
                arrays = [part.column("doc_id"), pa.ListArray.from_arrays(stops, short)]
                arrays.append(pa.ListArray.from_arrays(stops, pa.array(weights.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "ids", "weights"])

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    docs = docs.select("*", number).join(F.broadcast(bitmaps), "number").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id bigint, ids array<int>, weights array<int>")


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact likeness of two weighted sets, each ``(ids, weights)``."""
    all_ids, at = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    x = np.bincount(at[: len(a[0])], weights=a[1], minlength=len(all_ids))
    y = np.bincount(at[len(a[0]) :], weights=b[1], minlength=len(all_ids))
    both = (x > 0) & (y > 0)
    ratios, counts = np.unique(x[both] / y[both], return_inverse=True)
    shared = np.bincount(counts, weights=x[both], minlength=len(ratios))
    return float(sum(s / np.maximum(x, r * y).sum() for r, s in zip(ratios, shared)))


def _likeness(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc, centre, distance`` for pairs of documents."""
    left = sets.select(F.col("doc_id").alias("doc"), F.col("ids").alias("ids_a"), F.col("weights").alias("weights_a"))
    right = sets.select(F.col("doc_id").alias("centre"), F.col("ids").alias("ids_b"), F.col("weights").alias("weights_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(c) for c in ("ids_a", "weights_a", "ids_b", "weights_b")]
            found = [
                1 - probability_jaccard((lists[0][k].values.to_numpy(), lists[1][k].values.to_numpy()), (lists[2][k].values.to_numpy(), lists[3][k].values.to_numpy()))
                for k in range(batch.num_rows)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("centre"), pa.array(found, pa.float64())], names=["doc", "centre", "distance"])

    compared = pairs.join(left, "doc").join(right, "centre").mapInArrow(compare, "doc bigint, centre bigint, distance double")
    return compared.groupBy("doc", "centre").agg(F.min("distance").alias("distance"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``doc, label``) after links have joined labels, two steps far:
    every document of a label takes the smallest label that it is linked to."""
    for _ in range(2):
        ends = links.join(labels, "doc").join(labels.select(F.col("doc").alias("centre"), F.col("label").alias("least")), "centre")
        ends = ends.where(F.col("label") != F.col("least")).select("label", "least").distinct()
        told = both_ways(ends, "label", "least").groupBy("label").agg(F.min("least").alias("least"))
        labels = stored(labels.join(told, "label", "left").select("doc", F.least("label", "least").alias("label")))
    return labels


def _by_rare_shingles(docs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``band, doc``: the documents in ``docs`` by shingles of which any two alike ones share at least one.

    Take shingles from rare to common. At most ``1 - similarity`` of a document's
    weight can lie outside of what it shares with one like it, so their rarest
    common shingle comes before more weight than that has passed in either.
    """
    weight = F.aggregate("weights", F.lit(0).cast("bigint"), lambda a, b: a + b)
    # Added up before the rows multiply, not once for each of them.
    own = sets.join(docs, sets.doc_id == docs.doc, "left_semi").withColumn("total", weight)
    own = own.select(F.col("doc_id").alias("doc"), "total", F.explode(F.arrays_zip("ids", "weights")).alias("each"))
    own = own.select("doc", "total", F.col("each.ids").cast("bigint").alias("band"), F.col("each.weights").alias("weight"))
    counts = own.groupBy("band").agg(F.count(F.lit(1)).alias("n")).withColumn("found", F.col("n"))
    passed = F.sum("weight").over(Window.partitionBy("doc").orderBy("found", "band").rowsBetween(Window.unboundedPreceding, -1))
    ordered = join_by_node(own, counts, "band", "doc").withColumn("passed", F.coalesce(passed, F.lit(0)) / F.col("total"))
    return ordered.where((F.col("found") > 1) & (F.col("passed") <= 1 - similarity + 1e-9)).select("band", "doc")


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of groups that hold more than one label."""
    mixed = members.join(labels, "doc").groupBy("band").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
    return stored(members.join(mixed.select("band"), "band", "left_semi"))


def _by_centres(members: DataFrame, sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(links, labels, left)`` after each group's members were compared with its centre.

    Documents that meet the most others are centres: the text that others were
    copied from links most of its copies at once. ``left`` are the members of
    groups in which documents are still unconnected.
    """
    met_by = stored(members.groupBy("doc").agg(F.sum("n").alias("meets")))
    # The centre is an aggregate, so tasks send one row for each of their groups, whatever its size.
    centre = F.max_by("doc", F.struct("meets", -F.col("doc"))).alias("centre")
    members = stored(members.select("band", "doc").join(met_by, "doc"))
    centres = stored(members.groupBy("band").agg(centre, F.count(F.lit(1)).alias("n")))
    met = join_by_node(members, centres, "band", "doc").where(F.col("doc") != F.col("centre"))
    pairs = met.select(F.greatest("doc", "centre").alias("doc"), F.least("doc", "centre").alias("centre")).distinct()
    links = stored(_likeness(pairs, sets).where(F.col("distance") <= 1 - similarity + 1e-9).select("doc", "centre"))
    labels = _merged(met_by.select("doc", F.col("doc").alias("label")), links)
    return links, labels, _unsettled(members.select("band", "doc"), labels)


def _pools(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``doc, pool``: every two documents of a group (``band``) meet in a pool of bounded size.

    Copies of one text share many shingles, and so many groups of nearly the same
    documents. Groups with the same least document are therefore one first.
    Small groups share pools. A large group is dealt into parts, and every two
    parts make a pool.
    """
    least = members.groupBy("band").agg(F.min("doc").alias("least"), F.count(F.lit(1)).alias("n"))
    members = join_by_node(members, least, "band", "doc").select(F.col("least").alias("band"), "doc").distinct()
    members = stored(members.join(sizes, "doc"))
    groups = members.groupBy("band").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.select("band", "n", F.ceil(F.col("total") / POOL_SIZE).alias("parts"), "total"))
    count = groups.agg(F.ceil(F.sum("total") / POOL_SIZE)).first()[0] or 1
    dealt = join_by_node(members, groups, "band", "doc")
    own = F.pmod(F.xxhash64("doc"), F.col("parts"))
    dealt = dealt.select("doc", "band", "parts", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    dealt = dealt.where((F.col("parts") == 1) | (F.col("own") != F.col("other")))
    shared = F.pmod(F.xxhash64("band"), F.lit(count))
    pool = F.when(F.col("parts") == 1, shared).otherwise(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")))
    return dealt.select("doc", pool.alias("pool")).distinct()


def links_in_pool(ids: list[np.ndarray], weights: list[np.ndarray], labels: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links between weighted sets that, with equal ``labels``, connect all that are alike.

    Each set looks up its ids among those of the sets before it, which counts what
    it shares with all of them at once. That is the likeness of sets without
    repeats. Otherwise, with ``d`` ids that only one of two sets has and ``t = d / 2``
    over the larger total weight, it is at most ``(1 - t) / (1 + t)``; pairs that
    this does not rule out are compared in full.
    """
    sizes = np.array([len(x) for x in ids])
    ends = np.cumsum(sizes)
    holder = np.repeat(np.arange(len(ids)), sizes)
    key = np.unique(np.concatenate(ids), return_inverse=True)[1]
    order = np.argsort(key, kind="stable")
    place = np.empty(len(key), np.int64)
    place[order] = np.arange(len(key))
    begin = np.searchsorted(key[order], key)
    holder = holder[order]
    totals = np.array([w.sum() for w in weights], np.float64)
    root = np.unique(labels, return_inverse=True)[1]
    least, links = similarity - 1e-9, []
    for i in range(1, len(ids)):
        own = slice(ends[i] - sizes[i], ends[i])
        before = place[own] - begin[own]
        at = np.repeat(begin[own] - np.cumsum(before) + before, before) + np.arange(before.sum())
        shared = np.bincount(holder[at], minlength=i)[:i]
        union = sizes[:i] + sizes[i] - shared
        plain = (totals[:i] == sizes[:i]) & (totals[i] == sizes[i])
        apart = (union - shared) / 2 / np.maximum(totals[:i], totals[i])
        likeness = np.where(plain, shared / union, (1 - apart) / (1 + apart))
        for j in np.flatnonzero((likeness >= least) & (root[:i] != root[i])).tolist():
            if root[i] != root[j] and (plain[j] or probability_jaccard((ids[i], weights[i]), (ids[j], weights[j])) >= least):
                links.append((i, j))
                root[root == root[j]] = root[i]
    return links


def _links_in_pools(pools: DataFrame, sets: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """``doc, centre`` for links between documents of different labels in a pool."""

    def compare(pool: pa.Table) -> pa.Table:
        docs = pool.column("doc").to_numpy()
        ids, weights = ([x.values.to_numpy() for x in pool.column(c)] for c in ("ids", "weights"))
        found = np.array(links_in_pool(ids, weights, pool.column("label").to_numpy(), similarity), np.int64).reshape(-1, 2)
        return pa.table([pa.array(docs[found[:, 0]]), pa.array(docs[found[:, 1]])], names=["doc", "centre"])

    rows = pools.join(labels, "doc").join(sets.withColumnRenamed("doc_id", "doc"), "doc")
    # A fixed number of partitions, as the work of a pool is larger than its bytes tell.
    rows = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "pool")
    return rows.groupBy("pool").applyInArrow(compare, "doc bigint, centre bigint")


def _links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``a, b`` for links that connect all alike documents. ``members`` has ``band``, ``doc`` and ``n``, the size of the band's group."""
    links, labels, left = _by_centres(members, sets, similarity)
    if not left.isEmpty():
        rare = _unsettled(_by_rare_shingles(left.select("doc").distinct(), sets, similarity), labels)
        sizes = sets.select(F.col("doc_id").alias("doc"), (F.size("ids") + DOCUMENT_SIZE).alias("size"))
        links = links.unionByName(_links_in_pools(_pools(rare, sizes), sets, labels, similarity))
    return links.select(F.col("doc").alias("a"), F.col("centre").alias("b"))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, group_id``: one row per row of ``docs``; ``group_id`` is the
    smallest ``doc_id`` of the documents it is linked to, directly or through others.

    Case, punctuation and white space do not count. Texts without words are
    alike only if equal (null counts as empty). Rows without ``doc_id`` are left
    alone with a null group. Any table may be empty.
    """
    signed = stored(_signed(docs, words_each))
    owners = stored(signed.where("doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("owner")))
    written = fresh_dir(docs.sparkSession, "groups")
    with scratch_tables(docs.sparkSession):
        # Bands of one document per distinct shingle set.
        owned = signed.join(owners, (signed.doc_id == owners.owner) & (signed.set_a == owners.set_a) & (signed.set_b == owners.set_b), "left_semi")
        bands = owned.select(F.col("doc_id").alias("doc"), F.explode("bands").alias("band")).distinct()
        several = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        members = stored(bands.join(several, "band"))
        wanted = members.select(F.col("doc").alias("doc_id")).distinct()
        links = _links(members, stored(_shingle_sets(docs, wanted, words_each)), similarity)
        connected_components(links).select(F.col("node").alias("owner"), "component").write.parquet(written)
    groups = docs.sparkSession.read.schema("owner bigint, component bigint").parquet(written)
    named = signed.select("doc_id", "set_a", "set_b").join(owners, ["set_a", "set_b"], "left")
    named = named.join(groups, "owner", "left").withColumn("owner", F.coalesce("component", "owner"))
    return named.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("owner")).alias("group_id"))
