"""Language-model scores with stupid backoff (Brants et al., 2007).

The model is the corpus itself: counts of all runs of one to three words. Blocks
of documents send their distinct n-grams with local counts to hash buckets,
which add them up and answer in the order asked; each block then joins the
totals to its exploded n-grams and sums word scores per document. A document is
scored by what all other documents hold: its own occurrences are taken off every
count, so a word run found nowhere else backs off.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightowl.llm.blocks import block_count, bucket_rows, flat, in_blocks, lists
from nightowl.llm.text_arrays import mix, schema_with, words_of_texts

ORDER = 3
BACKOFF = 0.4
# Within a bucket, n-grams are told apart by this many bytes of their
# fingerprint. Buckets grow in number with the corpus, not in size.
STAMP_BYTES = 5
# Stands for any word, so that its count is the size of the corpus in words.
_ANY_WORD = np.uint64(0)


_MANY = 255


def _packed(counts: np.ndarray, stops: np.ndarray) -> list[pa.Array]:
    """Counts, most of them small, as one byte each per row; counts of 255 or
    more follow in a list."""
    small = np.minimum(counts, _MANY).astype(np.uint8).tobytes()
    cuts = [0, *stops.tolist()]
    many = counts >= _MANY
    large = lists(counts[many].astype(np.int64), np.append(0, np.cumsum(many))[stops])
    return [pa.array([small[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()), large]


def _unpacked(small: pa.ChunkedArray, large: pa.ChunkedArray) -> np.ndarray:
    counts = np.frombuffer(b"".join(small.to_pylist()), np.uint8).astype(np.int64)
    counts[counts == _MANY] = flat(large)
    return counts


def _ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """``(words per text, first word of each text, n-grams by order)``. An
    n-gram stands at the place of its last word; places without one hold 0."""
    words, lengths = words_of_texts(block.column("text").to_pylist())
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(words)) - np.repeat(first, lengths)
    grams = [mix(words + np.uint64(1))]
    for n in range(2, ORDER + 1):
        longer = np.zeros(len(words), np.uint64)
        longer[1:] = mix(grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
        longer[place < n - 1] = 0
        grams.append(longer)
    return lengths, first, grams


def _distinct(grams: list[np.ndarray], count: int) -> tuple[np.ndarray, ...]:
    """Distinct n-grams of a block, their counts, where each n-gram of
    ``grams`` stands among them, and their order by bucket."""
    ids, back, counts = np.unique(np.concatenate([*grams, [_ANY_WORD]]), return_inverse=True, return_counts=True)
    counts[0] = len(grams[0])
    order, buckets, stops = bucket_rows(ids, count)
    return ids, counts, back[:-1].reshape(len(grams), -1), order, buckets, stops


def _count_all(asked: pa.Table) -> pa.Table:
    """Corpus counts of the n-grams of one bucket, for each block in the order it asked."""
    data = np.frombuffer(b"".join(asked.column("stamps").to_pylist()), np.uint8).reshape(-1, STAMP_BYTES)
    stamps = np.zeros((len(data), 8), np.uint8)
    stamps[:, :STAMP_BYTES] = data
    _, back = np.unique(stamps.view(np.uint64).ravel(), return_inverse=True)
    counts = _unpacked(asked.column("counts"), asked.column("large"))
    totals = np.bincount(back, weights=counts).astype(np.int64)[back]
    answers = _packed(totals, np.cumsum(pc.binary_length(asked.column("counts")).to_numpy()))
    return pa.table([asked.column("block"), asked.column("bucket"), *answers], names=["block", "bucket", "totals", "large"])


def _word_scores(total: np.ndarray, own: np.ndarray, corpus: int) -> np.ndarray:
    """Natural logarithms of a document's word scores. ``total`` and ``own``
    count the n-grams that end at each word, in the corpus and in the document."""
    other = total - own
    size = max(corpus - total.shape[1], 1)
    score = np.maximum(other[0], 1) / size
    for n in range(1, ORDER):
        found = np.zeros(total.shape[1], bool)
        found[n:] = other[n, n:] > 0
        context = np.ones(total.shape[1])
        context[1:] = np.maximum(other[n - 1, :-1], 1)
        score = np.where(found, np.minimum(other[n] / context, 1), np.where(np.arange(len(score)) >= n, BACKOFF, 1) * score)
    return np.log(score)


def score_fluency(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with ``n_words``, ``log_score`` (natural
    logarithm, summed over words) and ``word_score`` (its mean per word).

    A word scores the share of its one- or two-word context that it follows,
    times 0.4 for each order it backs off; a word found in no other document
    counts as seen once. A null or empty text has 0 words, ``log_score`` 0 and a
    null ``word_score``. Repeated rows count as documents of their own.
    """
    count = block_count(docs, 2)
    docs = in_blocks(docs.drop("n_words", "log_score", "word_score"), count)
    schema = schema_with(docs.drop("block", "text"), "n_words bigint, log_score double, word_score double")

    def ask(block: pa.Table) -> pa.Table:
        ids, counts, _, order, buckets, stops = _distinct(_ngrams(block)[2], count)
        stamps = (ids[order] // np.uint64(count)).view(np.uint8).reshape(-1, 8)[:, :STAMP_BYTES].tobytes()
        cuts = [0, *(stops * STAMP_BYTES).tolist()]
        number = np.full(len(buckets), block.column("block")[0].as_py(), np.int32)
        data = pa.array([stamps[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
        asked = [pa.array(number), pa.array(buckets), data, *_packed(counts[order], stops)]
        return pa.table(asked, names=["block", "bucket", "stamps", "counts", "large"])

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        lengths, first, grams = _ngrams(block)
        ids, _, back, order, _, _ = _distinct(grams, count)
        totals = np.empty(len(ids), np.int64)
        told = told.sort_by("bucket")
        totals[order] = _unpacked(told.column("totals"), told.column("large"))
        sums = np.zeros(len(lengths))
        for k, (start, size) in enumerate(zip(first.tolist(), lengths.tolist())):
            if size:
                at = back[:, start : start + size]
                _, place, own = np.unique(at, return_inverse=True, return_counts=True)
                sums[k] = _word_scores(totals[at], own[place.reshape(at.shape)], int(totals[0])).sum()
        means = pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
        new = {"n_words": pa.array(lengths), "log_score": pa.array(sums), "word_score": means}
        return pa.table([new[c] if c in new else block.column(c) for c in schema.names], names=schema.names)

    asked = docs.groupBy("block").applyInArrow(ask, "block int, bucket int, stamps binary, counts binary, large array<bigint>")
    told = asked.groupBy("bucket").applyInArrow(_count_all, "block int, bucket int, totals binary, large array<bigint>")
    return docs.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, schema)
