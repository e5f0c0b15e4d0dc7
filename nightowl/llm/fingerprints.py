"""Winnowed fingerprints of texts (Schleimer, Wilkerson and Aiken, 2003).

Every run of ``gram_words`` words is hashed; of each ``window`` neighbouring
hashes the smallest is kept, the rightmost of equal ones, with its position. Two
texts that share ``gram_words + window - 1`` words in a row therefore share a
kept hash. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW = 6
_POSITION_BITS = 24
# Everything in ASCII but letters and digits separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def winnow(text: Column, gram_words: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """The fingerprint: an array of kept ``(hash, position)`` numbers in text order.

    Equal texts have equal fingerprints; so have texts that differ only in case,
    ASCII punctuation or spacing. A text with fewer words than a run is one run;
    a text without words is known by its exact characters; null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.lower(text), _SEPARATORS), lambda w: w != "")
    words = F.when(F.size(words) > 0, words).otherwise(F.array(text))
    last = F.lit(2**_POSITION_BITS - 1)

    def run(word: Column, at: Column, hashes: Column) -> Column:
        # Hash above, position below and falling, so that the least number is the rightmost of equal hashes.
        whole = F.xxhash64(word, *[F.get(hashes, at + k) for k in range(1, gram_words)])
        high = F.shiftleft(F.shiftrightunsigned(whole, _POSITION_BITS + 1), _POSITION_BITS)
        return high + last - F.pmod(at, last)

    def runs(hashes: Column) -> Column:
        whole = F.slice(hashes, 1, F.greatest(F.size(hashes) - (gram_words - 1), F.lit(1)))
        return F.transform(whole, lambda word, at: run(word, at, hashes))

    def kept(packed: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(packed) - (window - 1), F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda at: F.array_min(F.slice(packed, at, window))))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), runs), kept)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def kept_hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, _POSITION_BITS)))


def kept_positions(fingerprint: Column) -> Column:
    """The number of the first word of each kept run, from 0."""
    last = 2**_POSITION_BITS - 1
    return F.transform(fingerprint, lambda x: F.lit(last) - x.bitwiseAND(F.lit(last)))


def fingerprint_text(hashes: Column) -> Column:
    """Hashes as one string of hexadecimal numbers."""
    return F.array_join(F.transform(hashes, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of either text that both have (0 to 1)."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)
