"""Licence mentions in texts: fixed phrases and a set-similarity join with notices.

The join finds every line that holds at least ``threshold`` of a notice's
distinct words, in any order, and every notice wrapped over lines: as many words in
a row as the notice has, taken across line ends. Words of the notices are ranked by how many lines
have them, the rarest first. A line can only reach the threshold if it has one
of a notice's few rarest words (prefix filter), enough known words with those around it (length
filter) and enough of both left after the first common word (positional filter);
only such pairs are compared. All of it is column expressions and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightowl.session import shared_dir

# A word: ASCII letters and digits and everything outside ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary one-line notices and the licence that each one grants.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu lesser general public license version 3": "lgpl-3.0",
    "licensed under the gnu affero general public license version 3": "agpl-3.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "released under the bsd 3 clause license": "bsd-3-clause",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0",
    "this is free and unencumbered software released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}


def words_of(text: Column) -> Column:
    """The lower-cased words of a text. Lower-casing more than A-Z changes no
    word into one of a phrase, as none of them has a k."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({_WORD})"), F.lit(1))


def _starts(words: Column, phrase: list[str]) -> Column:
    """Where the words of a phrase stand in a row."""
    wanted = F.array(*map(F.lit, phrase))

    def start(word: Column, at: Column) -> Column:
        return F.when((word == phrase[0]) & (F.slice(words, at + 1, len(phrase)) == wanted), at)

    return F.filter(F.transform(words, start), lambda at: at.isNotNull())


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words, places, notice_words``: ``places`` has the ``label`` and first word
    (``at``, from 0) of every place where a phrase's words stand in a row, ``notice_words`` the words that notices use."""
    alone = "|".join(f"{_GAP}+".join(p.split()) for p in phrases)
    any_phrase = rf"(?i)(^|{_GAP})({alone})({_GAP}|$)"
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", words_of(text).alias("words"), text.rlike(any_phrase).alias("any"))

    def places(words: Column) -> Column:
        found = []
        for phrase, label in phrases.items():
            place = F.struct(F.lit(label).alias("label"), F.lit(0).cast("bigint").alias("at"))
            found.append(F.transform(_starts(words, phrase.split()), lambda at: place.withField("at", at.cast("bigint"))))
        return F.concat(*found)

    none = F.array().cast("array<struct<label:string,at:bigint>>")
    here = F.when(F.col("any"), F.get(F.transform(F.array("words"), places), F.lit(0))).otherwise(none)
    used = F.array_intersect("words", F.array(*[F.lit(w) for w in sorted({w for n in NOTICES for w in n.split()})]))
    return docs.select("doc_id", F.size("words").cast("bigint").alias("n_words"), here.alias("places"), used.alias("notice_words"))


def matching_notices(docs: DataFrame, frequency: dict[str, int], threshold: float = 0.8, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id, line, label, words, containment``: every line of a text that
    holds at least ``threshold`` of a notice's distinct words (``words`` of
    them), alone or in a run of words with the lines around it. Lines without
    words do not count. ``frequency`` tells how common the notices' words are in all texts."""
    sets = {notice: set(notice.split()) for notice in notices}
    rank = {w: k for k, w in enumerate(sorted(set().union(*sets.values()), key=lambda w: (frequency.get(w, 0), w)))}
    rules, rare = [], set()
    for notice, words in sets.items():
        order, least = sorted(words, key=rank.get), math.ceil(threshold * len(words) - 1e-9)
        for place, word in enumerate(order[: len(order) - least + 1]):
            rules.append((rank[word], place, [rank[w] for w in order], least, len(notice.split()), notices[notice]))
            rare.add(word)
    rules = docs.sparkSession.createDataFrame(rules, "word int, place int, notice array<int>, least int, length int, label string")
    any_rare_word = rf"(^|{_GAP})({'|'.join(sorted(rare))})({_GAP}|$)"
    any_rare = F.lower("text").rlike(any_rare_word)
    around = max(len(notice.split()) for notice in notices) - 1
    first_words = rf"^(?:{_GAP}*+{_WORD}+){{0,{around}}}"

    def head(text: Column) -> Column:
        return F.regexp_extract(text, first_words, 0)

    def with_neighbours(text: Column, at: Column) -> Column:
        before = F.slice("lines", F.greatest(at - around, F.lit(0)) + 1, F.least(at, F.lit(around)))
        before = F.reverse(head(F.reverse(F.array_join(F.transform(before, lambda x: F.reverse(head(F.reverse(x)))), "\n"))))
        after = head(F.array_join(F.transform(F.slice("lines", at + 2, around), head), "\n"))
        return F.when(text.rlike(any_rare_word), F.struct(at.alias("line"), text.alias("text"), F.concat_ws("\n", before, text, after).alias("block")))

    texts = docs.where(any_rare).select("doc_id", F.filter(F.split(F.lower("text"), "\n"), lambda x: x.rlike(_WORD)).alias("lines"))
    lines = texts.select("doc_id", F.explode(F.filter(F.transform("lines", with_neighbours), lambda x: x.isNotNull())).alias("at")).select("doc_id", "at.*")
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])

    def ranked(text: str) -> Column:
        return F.transform(words_of(F.col(text)), lambda w: F.coalesce(F.try_element_at(ranks, w), F.lit(-1)))

    lines = lines.select("doc_id", "line", ranked("text").alias("own"), ranked("block").alias("run"))
    lines = lines.withColumn("words", F.array_sort(F.array_remove(F.array_distinct("run"), -1)))
    met = lines.select("*", F.posexplode("words").alias("own_place", "word")).join(F.broadcast(rules), "word")
    left = F.least(F.size("notice") - F.col("place"), F.size("words") - F.col("own_place"))
    common = F.array_intersect("notice", "words")
    # A pair that meets at several words counts once, at the rarest.
    met = met.where(left >= F.col("least")).where((F.size(common) >= F.col("least")) & (F.get(common, F.lit(0)) == F.col("word")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("run") - F.col("length") + 1, F.lit(1)))
    in_a_row = F.array_max(F.transform(starts, lambda at: F.size(F.array_intersect("notice", F.slice("run", at, F.col("length"))))))
    met = met.withColumn("n", F.greatest(F.size(F.array_intersect("notice", "own")), in_a_row)).where("n >= least")
    return met.select("doc_id", "line", "label", F.col("n").alias("words"), (F.col("n") / F.size("notice")).alias("containment"))


def scan_licenses(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_words, places, notice_labels, score``: one row per document.

    ``places`` are those of ``phrase_places``. Of the notices that a line
    matches, alone or with its neighbours, the one it holds most of names the licence (the longer of equal
    ones); ``notice_labels`` has these, and ``score`` is the highest share of a
    phrase or notice found (0 if none). A null text counts as empty. Rows that
    share a ``doc_id`` share their notices.
    """
    shared_dir(docs.sparkSession)
    found = phrase_places(docs).checkpoint()
    frequency = found.select(F.explode("notice_words").alias("word")).groupBy("word").count()
    matches = matching_notices(docs, dict(frequency.collect()), threshold)
    best = matches.groupBy("doc_id", "line").agg(F.max(F.struct("containment", "words", "label")).alias("best"))
    notices = best.groupBy(F.col("doc_id").alias("own_id")).agg(
        F.collect_set("best.label").alias("notice_labels"), F.max("best.containment").alias("score")
    )
    found = found.drop("notice_words").join(notices, F.col("doc_id").eqNullSafe(F.col("own_id")), "left").drop("own_id")
    phrase = F.when(F.size("places") > 0, 1.0).otherwise(0.0)
    return found.withColumn("score", F.greatest(phrase, F.coalesce("score", F.lit(0.0)))).withColumn(
        "notice_labels", F.coalesce("notice_labels", F.array().cast("array<string>"))
    )
