"""Texts as pieces that a word-end BPE vocabulary encodes on their own.

Such vocabularies drop white space and cut texts into runs of letters, single
digits and runs of other characters before any merge. A corpus repeats the same
pieces over and over, so a task finds them with array operations, encodes each
distinct one once and remembers it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from nightowl.llm.blocks import text_bytes

# Bytes that one worker's remembered pieces may take; it starts anew beyond that.
REMEMBERED_BYTES = 96 << 20
# A remembered piece takes this much besides its own bytes and ids.
_ENTRY_BYTES = 200

_SPACE, _LETTER, _DIGIT, _OTHER, _WHOLE = range(5)
_KIND = np.full(256, _WHOLE, np.uint8)
_KIND[:128] = _OTHER
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[ord("'")] = _WHOLE

# Bytes of lower-case ASCII and Latin-1 letters.
_LOWER_BYTES = bytes([*range(97, 123), 0xC3, 0x9F, *(set(range(0xA0, 0xC0)) - {0xB7})])


def is_lower_letters(piece: bytes) -> bool:
    """Whether normalising and lower-casing leave ``piece`` as it is, one run of letters."""
    return not piece.translate(None, _LOWER_BYTES)


def byte_symbols() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte:
    itself if printable in Latin-1, else the next character from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _kinds(data: np.ndarray) -> np.ndarray:
    """What every byte is. Letters are those of ASCII and Latin-1 (two bytes from
    0xC3 on, but for the signs of multiplication and division)."""
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    # Special tokens, such as <|endoftext|>, are not cut.
    kind[:-1][(data[:-1] == ord("<")) & (data[1:] == ord("|"))] = _WHOLE
    return kind


def split_pieces(texts: pa.Array | pa.ChunkedArray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """``(distinct, places, counts)``: the distinct pieces of all texts, the piece
    at every place in order, and how many places each text has (null: none).

    Pieces of plain letters are in lower case. What stands between spaces and
    holds an apostrophe, a special token or a character that is neither ASCII nor a
    Latin-1 letter is one piece as it stands, to be cut by whoever encodes it.
    """
    data, ends = text_bytes(texts)
    if not len(data):
        return [], np.empty(0, np.int64), np.zeros(len(ends), np.int64)
    kind = _kinds(data)
    kept = kind != _SPACE
    begins = kept.copy()
    begins[1:] &= ~kept[:-1]
    firsts = np.concatenate([[0], ends[:-1]])
    firsts = firsts[firsts < len(data)]
    begins[firsts] = kept[firsts]
    data, kind, begins = data[kept], kind[kept], begins[kept]
    if not len(data):
        return [], np.empty(0, np.int64), np.zeros(len(ends), np.int64)
    chunks = np.flatnonzero(begins)
    cut = np.repeat(np.maximum.reduceat(kind, chunks) < _WHOLE, np.diff(chunks, append=len(kind)))
    letter = cut & (kind == _LETTER) & (data != 0xC3) & (data != 0x9F)
    begins[1:] |= cut[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT))
    starts = np.flatnonzero(begins)
    lower = data | (letter.astype(np.uint8) << 5)
    stops = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(stops), pa.py_buffer(lower)]).dictionary_encode()
    before = np.concatenate([[0], np.cumsum(kept)])[ends]
    return pieces.dictionary.to_pylist(), pieces.indices.to_numpy(), np.diff(np.searchsorted(starts, before), prepend=0)


class PieceMemory:
    """Encodes texts with ``encode``, which turns pieces into ids (little-endian
    unsigned 32-bit numbers as bytes) and is asked once for each piece remembered."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self.encode = encode
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def ids(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: the ids of all texts one after another, and where each text's end."""
        distinct, places, counts = split_pieces(texts)
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        found = list(map(self.known.get, distinct))
        new = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(new, self.encode([distinct[k] for k in new])):
            found[k] = self.known[distinct[k]] = ids
            self.size += len(distinct[k]) + len(ids) + _ENTRY_BYTES
        every = np.frombuffer(b"".join(found), "<u4")
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        own = lengths[places]
        stops = np.cumsum(own)
        at = np.arange(len(every) and own.sum()) + np.repeat((np.cumsum(lengths) - lengths)[places] - stops + own, own)
        return every[at], np.concatenate([[0], stops])[np.cumsum(counts)]
