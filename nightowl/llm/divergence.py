"""How far the sources of a language differ in their words.

Every source of a language is a row of smoothed word shares. Rows are compared as
sparse matrices are multiplied row by row (Gustavson, 1978): a source walks its own
terms through the term-major index of postings and adds what each posting changes to
a dense accumulator with one number per other source. No pair of postings leaves a
task. Terms that a source lacks still have a small share; what these
shares give is added from how often each count occurs, not term by term.

All shares and divergences are whole numbers, in billionths, so that sums are the
same in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightowl.llm.blocks import text_bytes
from nightowl.llm.text_arrays import row_chunks
from nightowl.operators.ranking import top_k_per_group
from nightowl.session import stored

# Bytes of text in which equal terms are counted together before they leave Python.
_COUNTED_BYTES = 4 << 20
# Postings of one language that a task indexes at once, about, and those it expands at once.
_INDEXED, _EXPANDED = 500_000, 1 << 20

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, and the row of each."""
    data, ends = text_bytes(texts)
    inside = _IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = np.concatenate([[0], ends[:-1]])[ends > np.concatenate([[0], ends[:-1]])]
    begins[firsts] = inside[firsts]
    rows = np.searchsorted(ends, np.flatnonzero(begins), side="right")
    starts = np.flatnonzero(begins[inside])
    data = data[inside]
    data = data | (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    stops = np.append(starts, len(data)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(stops), pa.py_buffer(data)])
    return terms.dictionary_encode(), rows


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: how often each term occurs in a source's
    documents of a language, and in how many of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "text", _COUNTED_BYTES):
                terms, rows = _terms(part.column("text"))
                size = len(terms.dictionary)
                if not size:
                    continue
                keys, counts = np.unique(rows * size + terms.indices.to_numpy(), return_counts=True)
                rows, codes = np.divmod(keys, size)
                lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                own = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
                _, first, group = np.unique(own, return_index=True, return_inverse=True)
                keys, back = np.unique(group[rows] * size + codes, return_inverse=True)
                group, codes = np.divmod(keys, size)
                n = np.bincount(back, weights=counts).astype(np.int64)
                arrays = [part.column(c).take(pa.array(first[group])) for c in ("lang", "source")]
                arrays += [terms.dictionary.take(pa.array(codes)).cast(pa.string()), pa.array(n), pa.array(np.bincount(back))]
                yield pa.RecordBatch.from_arrays(arrays, names=["lang", "source", "term", "n", "docs"])

    found = docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / totals)``, a thousandfold at a time so that nothing overflows."""
    whole, rest = 0, counts + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + more
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class _Index:
    """One block of a language's terms with their postings, ordered by term."""

    def __init__(self, postings: pa.Table, peers: pa.Table):
        self.sources = peers.column("sources")[0].values
        self.totals = peers.column("totals")[0].values.to_numpy()
        self.vocabulary = peers.column("vocabulary")[0].as_py()
        terms = postings.column("term").combine_chunks().dictionary_encode()
        self.terms = terms.dictionary if len(postings) else pa.array([], pa.string())
        order = np.argsort(terms.indices.to_numpy(), kind="stable") if len(postings) else np.empty(0, np.int64)
        self.term = terms.indices.to_numpy()[order] if len(postings) else order
        self.source = pc.index_in(postings.column("source").combine_chunks(), self.sources).to_numpy(zero_copy_only=False).astype(np.int64)[order]
        self.n = postings.column("n").to_numpy()[order]
        self.begin = np.searchsorted(self.term, np.arange(len(self.terms) + 1))
        self.share = shares(self.n, self.totals[self.source])
        self.absent = shares(np.zeros_like(self.totals), np.maximum(self.totals, 1))
        # Equal shares of a source count together: few distinct ones, however many terms.
        alike = np.stack([self.source, self.share]) if len(order) else np.empty((2, 0), np.int64)
        (self.some_source, self.some_share), self.times = np.unique(alike, axis=1, return_counts=True)

    def row(self, own: int) -> np.ndarray:
        """What the divergence of source ``own`` from every source adds up to in this block."""
        absent = self.absent[own]
        neither = divergence(absent, self.absent)
        total = len(self.terms) * neither
        # Terms that only one of the two has.
        mine = self.some_source == own
        for share, times in zip(self.some_share[mine].tolist(), self.times[mine].tolist()):
            total += times * (divergence(share, self.absent) - neither)
        np.add.at(total, self.some_source, self.times * (divergence(absent, self.some_share) - neither[self.some_source]))
        # Terms that both have: put right what was added for each alone.
        held = np.flatnonzero(self.source == own)
        sizes = np.diff(self.begin)[self.term[held]]
        for some in np.split(held, np.flatnonzero(np.diff(np.cumsum(sizes) // _EXPANDED)) + 1):
            sizes = np.diff(self.begin)[self.term[some]]
            at = np.arange(sizes.sum()) + np.repeat(self.begin[self.term[some]] - np.cumsum(sizes) + sizes, sizes)
            share, other, peer = np.repeat(self.share[some], sizes), self.share[at], self.source[at]
            single = divergence(share, self.absent[peer]) + divergence(absent, other)
            np.add.at(total, peer, divergence(share, other) - single + neither[peer])
        return total

    def marked_terms(self, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(source, term, value)`` of each source's ``most`` terms that exceed the language's share most."""
        if not len(self.term):
            return self.term, self.term, self.term
        whole = shares(np.add.reduceat(self.n, self.begin[:-1]), self.totals.sum() - (len(self.totals) - 1) * self.vocabulary)[self.term]
        value = divergence(self.share, whole)
        place = np.empty(len(self.terms), np.int64)
        place[pc.sort_indices(self.terms.cast(pa.binary())).to_numpy()] = np.arange(len(self.terms))
        over = np.flatnonzero(self.share > whole)
        over = over[np.lexsort((place[self.term[over]], -value[over], self.source[over]))]
        first = np.searchsorted(self.source[over], self.source[over])
        over = over[np.arange(len(over)) - first < most]
        return self.source[over], self.term[over], value[over]


def _compare(postings: pa.Table, peers: pa.Table, most: int) -> pa.Table:
    index = _Index(postings, peers)
    count = len(index.sources)
    own, other = np.divmod(np.arange(count * count), count)
    values = np.concatenate([index.row(k) for k in range(count)]) if index.vocabulary else np.zeros(count * count, np.int64)
    own, other, values = own[own != other], other[own != other], values[own != other]
    source, term, value = index.marked_terms(most)
    sources = index.sources.take(pa.array(np.concatenate([own, source])))
    items = pa.concat_arrays([index.sources.take(pa.array(other)), index.terms.take(pa.array(term))])
    parts = pa.array(["pair"] * len(own) + ["term"] * len(source), pa.string())
    langs = pa.array([peers.column("lang")[0].as_py()] * len(parts), pa.string())
    return pa.table([langs, sources, parts, items, pa.array(np.concatenate([values, value]))], names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: which sources of a language use
    other words than its other sources, and which words.

    A language's terms are the runs of letters in at least ``least_docs`` of its
    documents. The share of a term is smoothed by one occurrence; the divergence of a
    share p from q is (p - q)**2 / q, rounded down. Part ``pair`` has the
    divergence from every other source, summed over all terms; part ``term`` has up to
    ``most_terms`` terms by which a source exceeds its language most. Ranks start at 1.

    Null texts, languages and sources count as empty. Sources without terms are
    compared too; in a language without terms every value is 0. Every row is a
    document, also a repeated one. An empty table gives no rows.
    """
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    docs = docs.select(*named, "text")
    term = Window.partitionBy("lang", "term")
    counted = count_terms(docs).withColumn("held", F.sum("docs").over(term)).where(F.col("held") >= least_docs)
    first = F.row_number().over(term.orderBy("source")) == 1
    kept = stored(counted.select("lang", "source", "term", "n", first.cast("bigint").alias("first")))

    groups = docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    vocabulary = kept.groupBy("lang").agg(F.sum("first").alias("vocabulary"))
    groups = groups.join(vocabulary, "lang", "left").fillna(0, ["n", "vocabulary"])
    one = F.struct("source", (F.col("n") + F.col("vocabulary")).alias("total"))
    peers = groups.groupBy("lang").agg(F.max("vocabulary").alias("vocabulary"), F.array_sort(F.collect_list(one)).alias("peers"))
    peers = peers.select("lang", "vocabulary", F.col("peers.source").alias("sources"), F.col("peers.total").alias("totals"))

    blocks = 1 + kept.count() // _INDEXED
    postings = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "n")
    peers = peers.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    def compare(postings: pa.Table, peers: pa.Table) -> pa.Table:
        return _compare(postings, peers, most_terms)

    schema = "lang string, source string, part string, item string, value bigint"
    found = stored(postings.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block")).applyInArrow(compare, schema))
    order = [F.desc("value"), F.asc("item")]
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    terms = top_k_per_group(found.where("part = 'term'"), ["lang", "source"], order, most_terms, ["item"])
    return pairs.unionByName(terms)
