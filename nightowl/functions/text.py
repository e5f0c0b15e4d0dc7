"""Column expressions that follow Java string semantics.

Dump files were produced and first analysed by JVM tools, so the rules for what
counts as blank, what a token is and what parses as a number follow
``String.trim``, ``String.split("\\s+")`` and ``Integer.parseInt``. Spark's own
``trim`` and ``cast`` differ in small ways (tabs survive ``trim``; ``cast``
accepts trailing control characters and rejects non-ASCII digits), so every
rule here is spelled out with built-in expressions that stay inside
whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by Java's String.trim(): every code point from U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Characters matched by the Java regex class \s: space, TAB, LF, VT, FF and CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Line separators that the Java regex '.' does not match besides LF and CR.
UNMATCHED_BY_DOT = "\u0085\u2028\u2029"

BYTE_ORDER_MARK = "\ufeff"


def _decimal_digit_table() -> tuple[str, str]:
    """Every Basic Multilingual Plane decimal digit (Unicode category Nd) and
    its ASCII value, built by rule from the Unicode database.

    ``Integer.parseInt`` reads UTF-16 units, so digits outside the BMP (which
    are surrogate pairs) are not digits to it and are left out here too.
    """
    source, target = [], []
    for cp in range(0x10000):
        ch = chr(cp)
        if cp < 0x80 or unicodedata.category(ch) != "Nd":
            continue
        source.append(ch)
        target.append(str(unicodedata.digit(ch)))
    return "".join(source), "".join(target)


NON_ASCII_DIGITS, ASCII_VALUES = _decimal_digit_table()


def jtrim(col: Column | str) -> Column:
    """Java ``String.trim()``: strip U+0000-U+0020 from both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(TRIM_CHARS))


def is_blank(col: Column | str) -> Column:
    """True when the text is empty after Java trimming."""
    return jtrim(col) == F.lit("")


def tokens(trimmed: Column) -> Column:
    """Split already-trimmed text on runs of Java whitespace (``split("\\s+")``)."""
    return F.split(trimmed, WHITESPACE_CLASS + "+", -1)


# One character that is not Java regex whitespace.
NON_WHITESPACE_CLASS = r"[^ \t\n\x0B\f\r]"


def leading_token(trimmed: Column, n: int) -> Column:
    """The n-th (1-based) whitespace token of already-trimmed text, or null
    when it has fewer tokens.

    Same result as ``tokens(trimmed)[n - 1]`` but the regex only reads the
    first n tokens, so a long content line costs no more than a short one.
    """
    skip = f"(?:{NON_WHITESPACE_CLASS}+{WHITESPACE_CLASS}+){{{n - 1}}}" if n > 1 else ""
    found = F.regexp_extract(trimmed, rf"\A{skip}({NON_WHITESPACE_CLASS}+)", 1)
    return F.nullif(found, F.lit(""))


def java_parse_int(text: Column) -> Column:
    """``Integer.parseInt`` semantics, null where Java would throw.

    Accepts an optional sign and decimal digits of any script, within the
    signed 32-bit range. Anything else (empty, a lone sign, spaces, control
    characters, fractions, overflow) gives null.
    """
    ascii_text = F.translate(text, NON_ASCII_DIGITS, ASCII_VALUES)
    return F.when(ascii_text.rlike(r"\A[+-]?[0-9]+\z"), ascii_text.try_cast("int"))


def lower_root(col: Column) -> Column:
    """Lower-case by Unicode rules, independent of locale."""
    return F.lower(col)


def hour_label(hour: Column) -> Column:
    """Hour bucket label ``HH:00 - HH:59``, zero-padded to at least two digits."""
    return F.format_string("%02d:00 - %02d:59", hour, hour)
