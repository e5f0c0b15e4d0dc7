"""Source divergence against a brute-force statement of its rules."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from nightowl.llm import divergence
from nightowl.llm.divergence import shares, source_divergence


def brute_force(rows: list[tuple], least_docs: int = 3, most: int = 200) -> set[tuple]:
    counts: dict = defaultdict(lambda: defaultdict(Counter))
    held: dict = defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or ""][source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang, groups in counts.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]

        def share(count: Counter, kept=kept) -> dict:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        own = {g: share(c) for g, c in groups.items()}
        whole = share(sum(groups.values(), Counter()))
        for g, p in own.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), h) for h, q in own.items() if h != g]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if groups[g][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, g, part, item, value, k + 1) for k, (value, item) in enumerate(ranked) if part == "pair" or k < most}
    return out


@pytest.mark.parametrize("blocks_of", [500_000, 7])
def test_divergence_equals_brute_force(spark, monkeypatch, blocks_of):
    monkeypatch.setattr(divergence, "_INDEXED", blocks_of)
    # Made-up texts: null and empty ones, a source without terms, repeated rows, ties, a language without terms.
    rows = [("Aa bb, aa ÉÉ x1x", "en", s) for s in ("web", "web", "news", None)] + [("bb cc bb", "en", "books")] * 4
    rows += [("dd dd aa Éé", "en", "news"), (None, "en", "mail"), ("", "en", None), ("aa", None, "web"), ("once", "fr", "a"), ("12", "fr", "b")]
    table = spark.createDataFrame([(*r, 5, 7) for r in rows], "text string, lang string, source string, n int, total int")
    got = source_divergence(table)
    assert {tuple(r) for r in got.collect()} == brute_force(rows) and got.count() == len(brute_force(rows))
    assert source_divergence(table.limit(0)).count() == 0


def test_divergence_of_a_whole_table(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    got = [tuple(r) for r in source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_shares_are_exact_for_large_counts():
    counts, total = [0, 5, 10**12, 7 * 10**11 + 3], 10**13 + 7
    assert shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]
