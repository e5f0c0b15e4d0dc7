"""Texts as flat numpy arrays: the form in which tasks hash characters and words.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters of the
lower-cased text. Words are known by 64-bit fingerprints, equal in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text that are turned into arrays at once; arrays take about 40 times as much.
CHUNK_BYTES = 2 << 20
# Characters of short texts that are cut into words at once.
_JOINED_CHARS = 1 << 16

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_POWER = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def row_chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the columns that ``more`` declares."""
    return StructType(df.schema.fields + StructType.fromDDL(more).fields)


def _fingerprints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' fingerprints, and where in ``data`` each begins."""
    inside = _IS_WORD[data]
    at = np.flatnonzero(inside)
    if not len(at):
        return np.empty(0, np.uint64), at
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_VALUE[data[at]] * _POWER[place & 255] + place.astype(np.uint64), first)), at[first]


def word_fingerprints(text: str | None) -> np.ndarray:
    """The 64-bit fingerprints of a text's words, in order."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) <= CHUNK_BYTES:
        return _fingerprints(data)[0]
    parts, start = [], 0
    while start < len(data):
        stop = min(start + CHUNK_BYTES, len(data))
        while stop < len(data) and _IS_WORD[data[stop]]:
            stop += 1
        parts.append(_fingerprints(data[start:stop])[0])
        start = stop
    return np.concatenate(parts)


def words_of_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(words, lengths)``: the fingerprints of all texts' words one after
    another, and how many words each text has."""
    each, lengths, start = [np.empty(0, np.uint64)], np.zeros(len(texts), np.int64), 0
    while start < len(texts):
        stop, size = start + 1, len(texts[start] or "")
        while stop < len(texts) and (size := size + len(texts[stop] or "") + 1) <= _JOINED_CHARS:
            stop += 1
        joined = "\0".join(t or "" for t in texts[start:stop])
        if stop - start > 1 and joined.count("\0") == stop - start - 1:
            # No word goes over a separator, and texts are lower-cased as they would be alone.
            data = np.frombuffer(joined.lower().encode("utf-8", "surrogatepass"), np.uint8)
            words, first = _fingerprints(data)
            each.append(words)
            ends = np.append(np.flatnonzero(data == 0), len(data))
            lengths[start:stop] = np.diff(np.searchsorted(first, ends), prepend=0)
        else:
            own = [word_fingerprints(t) for t in texts[start:stop]]
            each.extend(own)
            lengths[start:stop] = [len(x) for x in own]
        start = stop
    return np.concatenate(each), lengths


def word_runs(words: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of every ``n`` consecutive words (none if there are fewer)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    run = words[:count].copy()
    for k in range(1, n):
        run = mix(run * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count])
    return run
