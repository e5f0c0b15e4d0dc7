"""Watch lists of any length match like their keywords one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from nightowl.operators.keywords import keyword_list, matching_keywords, normalized_keywords


def test_long_list_matches_like_single_keywords(spark):
    # Made-up keywords and contents.
    words = [f"word{k}" for k in range(300)] + [" Sleep ", "sleep", "", None]
    listed = keyword_list(normalized_keywords(spark.createDataFrame([(w,) for w in words], "keyword string")))
    assert len(listed) == 301
    contents = ["no match", "word7 and word77", "asleep at word299", None]
    rows = spark.createDataFrame([(c,) for c in contents], "content string")
    got = {r.content: r.hits for r in rows.withColumn("hits", matching_keywords(F.col("content"), listed)).collect()}
    assert got == {c: [] if c is None else [w for w in listed if w in c] for c in contents}
