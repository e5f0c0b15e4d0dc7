"""Matching post contents against a list of watch keywords.

Watch-list keywords are normalised like a single keyword parameter: trimmed
of U+0000-U+0020 and lower-cased; null and empty results are ignored, and
spellings that normalise alike are one keyword.

A match is a literal substring test by built-in expressions, for lists of any
length: the distinct keywords, which analysts type by hand, become one array in
the plan, and each content is tested against it. There is no join and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightowl.functions.text import jtrim, lower_root


def normalized_keywords(watch_keywords: DataFrame) -> DataFrame:
    """Distinct normalised keywords: ``keyword``."""
    k = lower_root(jtrim(F.col("keyword")))
    return watch_keywords.select(k.alias("keyword")).where(
        F.col("keyword").isNotNull() & (F.col("keyword") != "")
    ).distinct()


def keyword_list(keywords: DataFrame) -> list[str]:
    """The normalised keywords as a sorted Python list."""
    return sorted(r.keyword for r in keywords.collect())


def matching_keywords(content: Column, words: list[str]) -> Column:
    """The keywords of ``words`` contained in ``content`` (an array)."""
    listed = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    return F.filter(listed, lambda w: F.contains(content, w))
