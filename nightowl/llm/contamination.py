"""Benchmark passages that leaked into documents, also when reworded.

Words are hashed to terms. A term weighs the less, the more different words it
follows in all documents; copies of a passage repeat its words in the same places,
so a passage's weight stays the same however many documents hold it.

A distributed randomised SVD (Halko, Martinsson and Tropp, 2011) of the benchmark's
weighted passages gives a latent space. Documents are read through overlapping
windows of several widths, and windows that point the same way there as a
passage are candidates. Windows with too few of the benchmark's rarer words to hold
any leak are passed over first. The longest common subsequence of words decides:
most of the passage in order is a leak, and so is a looser paraphrase if it keeps
the passage's answer, its closing words.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightowl.llm.blocks import flat
from nightowl.llm.text_arrays import row_chunks, word_fingerprints, words_of_texts

TERM_BITS = 18
_SLICES = 64
_REGISTERS = 16
# Of an item's rarest words, so many must stand in a window.
_HITS = 5
# Words that are projected at once.
_PROJECTED = 4096


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def term_weights(docs: DataFrame) -> np.ndarray:
    """How rare every term is, from the number of different words it follows.

    The number is estimated from ``_REGISTERS`` registers a term, each with the
    highest rank of the hashes it was given (HyperLogLog; Flajolet et al., 2007).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.zeros(2**TERM_BITS * _REGISTERS, np.uint8)
        for batch in batches:
            for part in row_chunks(batch, "text"):
                words, lengths = words_of_texts(part.column("text").to_pylist())
                before = np.roll(words, 1)
                # A text's first word follows the text's beginning.
                before[(np.cumsum(lengths) - lengths)[lengths > 0]] = _REGISTERS
                rest = before // np.uint64(_REGISTERS)
                zeros = np.bitwise_count(~rest & (rest - np.uint64(1)))
                np.maximum.at(ranks, _terms(words) * _REGISTERS + (before % np.uint64(_REGISTERS)).astype(np.int64), zeros + np.uint8(1))
        parts = [x.tobytes() for x in np.split(ranks, _SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "ranks"])

    def highest(group: pa.Table) -> pa.Table:
        total = np.max([np.frombuffer(x, np.uint8) for x in group.column("ranks").to_pylist()], axis=0)
        return pa.table({"slice": group.column("slice")[:1], "ranks": pa.array([total.tobytes()], pa.binary())})

    schema = "slice int, ranks binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(highest, schema).toArrow()
    if not rows.num_rows:
        return np.ones(2**TERM_BITS)
    ranks = np.frombuffer(b"".join(rows.sort_by("slice").column("ranks").to_pylist()), np.uint8).reshape(-1, _REGISTERS)
    followed = 0.673 * _REGISTERS**2 / np.exp2(-ranks.astype(np.float32)).sum(axis=1)
    unused = (ranks == 0).sum(axis=1)
    few = (followed <= 2.5 * _REGISTERS) & (unused > 0)
    followed[few] = _REGISTERS * np.log(_REGISTERS / unused[few])
    followed = np.maximum(followed, 1)
    return np.log1p(followed.max() / followed)


def word_places(a: np.ndarray) -> dict[int, int]:
    """For each element of ``a`` a number whose set bits are its places."""
    places: dict[int, int] = {}
    for k, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << k
    return places


def common_subsequence(a: np.ndarray, b: np.ndarray, places: dict[int, int] | None = None, least: float = 0) -> int:
    """Length of the longest common subsequence, one machine-word step per element of ``b``.

    ``places`` are those of ``a``, for callers that compare it often. If fewer than
    ``least`` elements of ``a`` are in ``b`` in any order, their number is returned.
    """
    places = word_places(a) if places is None else places
    shared = [x for x in map(places.get, b.tolist()) if x]
    if (most := reduce(or_, shared, 0).bit_count()) < least:
        return most
    every = (1 << len(a)) - 1
    row = every
    for x in shared:
        if found := row & x:
            row = ((row + found) | (row - found)) & every
    return len(a) - row.bit_count()


def _sliced(total: np.ndarray) -> pa.RecordBatch:
    parts = np.array_split(total.ravel(), _SLICES)
    return pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.list_(pa.float64()))], names=["slice", "sums"])


def latent_space(passages: DataFrame, weights: np.ndarray, columns: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """An orthonormal basis (terms of ``columns`` x ``rank``) of the leading
    right singular vectors of the passages' matrix of term weights.

    Tasks multiply their rows of the matrix with the current basis and back;
    only sums of the size of the basis leave them.
    """
    basis = np.random.default_rng(5).standard_normal((len(columns), min(rank, len(columns))))
    for _ in range(rounds + 1):
        basis = np.linalg.qr(basis)[0]

        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    terms, counts = np.unique(_terms(word_fingerprints(text)), return_counts=True)
                    if len(terms):
                        values = counts * weights[terms] / np.linalg.norm(counts * weights[terms])
                        at = np.searchsorted(columns, terms)
                        total[at] += np.outer(values, values @ basis[at])
            yield _sliced(total)

        def add(group: pa.Table) -> pa.Table:
            total = np.sum([x.values.to_numpy() for x in group.column("sums")], axis=0)
            return pa.table({"slice": group.column("slice")[:1], "sums": pa.array([total], pa.list_(pa.float64()))})

        schema = "slice int, sums array<double>"
        rows = passages.select("text").mapInArrow(multiply, schema).groupBy("slice").applyInArrow(add, schema).toArrow()
        basis = flat(rows.sort_by("slice").column("sums")).reshape(basis.shape)
    return np.linalg.qr(basis)[0]


@dataclass
class Passages:
    """The benchmark as tasks need it: words and weights by item, the items'
    directions in latent space, and each term's projection into it."""

    ids: list[int]
    words: list[np.ndarray]
    weights: list[np.ndarray]
    directions: np.ndarray
    places: np.ndarray
    projection: np.ndarray
    rare: np.ndarray
    least_hits: np.ndarray
    widths: list[int]


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _passages(benchmark: DataFrame, weights: np.ndarray, share: float) -> Passages | None:
    """``share``: how much of an item's words a leak holds at least."""
    rows = [(r["item_id"], word_fingerprints(r["text"])) for r in benchmark.select("item_id", "text").collect()]
    rows = [(i, w) for i, w in rows if len(w)]
    if not rows:
        return None
    rare, least_hits = np.zeros(2**TERM_BITS, bool), []
    for _, words in rows:
        # A leak lacks at most ``len(words) - needed`` words, so it has the least hits among the rarest ones.
        needed = max(1, math.ceil(share * len(words) - 1e-9))
        least_hits.append(min(needed, _HITS))
        rarest = np.argsort(-weights[_terms(words)], kind="stable")[: len(words) - needed + least_hits[-1]]
        rare[_terms(words[rarest])] = True
    columns = np.unique(np.concatenate([_terms(w) for _, w in rows]))
    # More items need more dimensions to keep apart.
    basis = latent_space(benchmark, weights, columns, rank=128 + len(rows) // 8)
    projection = np.vstack([basis * weights[columns][:, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
    places = np.full(2**TERM_BITS, -1, np.int32)
    places[columns] = np.arange(len(columns))
    vectors = np.array([projection[places[_terms(w)]].sum(axis=0) for _, w in rows])
    lengths = [len(w) for _, w in rows]
    widths = [min(lengths)]
    while widths[-1] < max(lengths):
        widths.append(int(widths[-1] * 1.3) + 1)
    masses = [weights[_terms(w)] ** 2 for _, w in rows]
    return Passages([i for i, _ in rows], [w for _, w in rows], masses, _directions(vectors), places, projection, rare, np.array(least_hits), widths)


def _candidates(words: np.ndarray, p: Passages, cosine: float) -> Iterator[tuple[int, int, int]]:
    """``(item, start, stop)`` of windows that point the same way as an item in latent space."""
    terms = _terms(words)
    hits = np.concatenate([[0], np.cumsum(p.rare[terms])])
    sizes = np.array([len(w) for w in p.words])
    groups = []
    for narrower, width in zip([0, *p.widths], p.widths):
        items = np.flatnonzero((sizes > narrower) & (sizes <= width))
        if len(items):
            # The nearest window may miss an eighth of a leak at one end.
            groups.append((items, -(-width // 4), max(1, int(p.least_hits[items].min() * 0.8)), p.directions[items].T))
    # Words that no item uses, and places after the text, have the empty last row.
    places = np.concatenate([p.places[terms], np.full(5 * max(step for _, step, _, _ in groups), -1, np.int32)])
    for begin in range(0, len(words), _PROJECTED):
        projected = None
        for items, step, least, directions in groups:
            # Windows begin every ``step`` words and consist of four steps, each added up once.
            start = np.arange(-(-begin // step) * step, min(begin + _PROJECTED, len(words)), step)
            kept = np.flatnonzero(hits[np.minimum(start + 4 * step, len(words))] - hits[start] >= least)
            if not len(kept):
                continue
            if projected is None:
                projected = p.projection[places[begin : begin + _PROJECTED + len(places) - len(words)]]
            steps = projected[start[0] - begin :][: (len(start) + 3) * step].reshape(len(start) + 3, step, -1).sum(axis=1)
            vectors = (steps[:-3] + steps[1:-2] + steps[2:-1] + steps[3:])[kept]
            least_product = cosine * np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)
            for row, k in zip(*(x.tolist() for x in np.nonzero(vectors @ directions >= least_product[:, None]))):
                yield int(items[k]), int(start[kept[row]]), int(start[kept[row]]) + 4 * step


def find_leaks(docs: DataFrame, benchmark: DataFrame, verbatim: float = 0.7, reworded: float = 0.6, cosine: float = 0.5) -> DataFrame:
    """``doc_id, item_id, cosine, overlap, answer_overlap``: benchmark items found in documents.

    ``overlap`` is the share of the item's words that stand in the document in
    order and close together. From ``verbatim`` on it is a leak; from ``reworded``
    on it is one if at least four fifths of the item's last quarter, its answer,
    stand there in order too. Candidates have a cosine of at least ``cosine`` with the
    item in latent space. The ``cosine`` returned is that of the item and those of its
    words that stand there, weighted by rarity (1 for a copy); it keeps out places that share
    only common words. Items are the query set: they are held by every task. Null or empty
    texts neither leak nor match; an item or document that occurs in several
    rows gives a result for each.
    """
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    weights = term_weights(docs)
    known = _passages(benchmark, weights, min(verbatim, reworded))
    schema = f"doc_id {id_type}, item_id bigint, cosine double, overlap double, answer_overlap double"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [word_places(w) for w in known.words] if known else []
        for batch in batches:
            for part in row_chunks(batch, "text") if known else ():
                words, lengths = words_of_texts(part.column("text").to_pylist())
                ends = np.cumsum(lengths).tolist()
                begins = [0, *ends]
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for item, start, stop in _candidates(words, known, cosine):
                    # Windows may touch several documents; each is judged by its own words.
                    for row in range(bisect_right(ends, start), bisect_right(ends, min(stop, len(words)) - 1) + 1):
                        if best.get((row, item), (0, 0, 0))[1] == 1:
                            continue
                        reach = (stop - start) // 2
                        wanted, here = known.words[item], words[max(start - reach, begins[row]) : min(stop + reach, ends[row])]
                        overlap = common_subsequence(wanted, here, places[item], min(verbatim, reworded) * len(wanted) - 1e-9) / len(wanted)
                        if overlap < min(verbatim, reworded):
                            continue
                        answer = wanted[-max(1, len(wanted) // 4) :]
                        kept = common_subsequence(answer, here) / len(answer)
                        mass = known.weights[item]
                        likeness = math.sqrt(mass[np.isin(wanted, here)].sum() / mass.sum())
                        if likeness >= cosine and (overlap >= verbatim or overlap >= reworded and kept >= 0.8):
                            best[row, item] = max(best.get((row, item), (0, 0, 0)), (likeness, overlap, kept), key=lambda x: x[1])
                rows = pa.array([row for row, _ in best], pa.int64())
                arrays = [part.column("doc_id").take(rows), pa.array([known.ids[item] for _, item in best], pa.int64())]
                arrays += [pa.array([x[k] for x in best.values()], pa.float64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "cosine", "overlap", "answer_overlap"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)
