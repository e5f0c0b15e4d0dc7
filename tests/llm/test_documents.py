"""Document jobs against brute-force statements of their rules, on small
made-up tables with nulls, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nightowl.llm.contamination import common_subsequence, find_leaks
from nightowl.llm.fingerprints import kept_hashes, kept_positions, likeness, winnow
from nightowl.llm.fluency import score_fluency
from nightowl.llm.languages import identify_languages, train_language_model
from nightowl.llm.licenses import scan_licenses
from nightowl.llm.near_duplicates import links_in_pool, near_duplicate_groups, probability_jaccard
from nightowl.llm.packing import pack_documents, plan_sequences
from nightowl.llm.repeats import _in_ordered_blocks, _repeated, remove_repeated_passages
from nightowl.llm.text_arrays import word_fingerprints, words_of_texts
from nightowl.session import shared_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sö") for b in ("na", "pi", "do", "s", "x", "vem")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 120)
    return {
        1: base,
        2: base,
        3: base.replace(" ", "  ", 3) + " end",
        4: prose(2, 80) + " " + base[100:260] + " " + prose(3, 40),
        5: None,
        6: "",
        7: "??!",
        8: prose(4, 3),
        9: "ö" * 120,
        10: "a" + "ö" * 120,
        11: prose(5, 4000),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "block" and "n_words" clash with names that jobs use themselves.
    return spark.createDataFrame([(i, t, 0, "own") for i, t in texts.items()], "doc_id long, text string, n_words int, source string")


def test_repeated_passages_equal_brute_force(docs, texts):
    first: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i, b in data.items():
        for p in range(len(b) - 49):
            first.setdefault(b[p : p + 50], i)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == len(texts)
    for i, b in data.items():
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(x for x, y in zip(b, gone) if not y)
        assert (got[i].n_bytes, got[i].n_removed) == (len(b), sum(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[i].text == (None if texts[i] is None else kept.decode("utf-8", "ignore"))


def test_near_duplicates(docs):
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11}


def test_near_duplicates_leave_only_tables_that_the_result_reads(spark, docs):
    folder = shared_dir(spark).removeprefix("file://")
    before = set(os.listdir(folder))
    groups = near_duplicate_groups(docs)
    assert len([x for x in set(os.listdir(folder)) - before if x.startswith(("stored", "groups"))]) == 3
    assert groups.count() == 11


def test_corpus_steps_keep_one_result(spark, docs, monkeypatch):
    folder, seen = shared_dir(spark).removeprefix("file://"), []
    before = set(os.listdir(folder))

    def stage(spark, docs, _):
        seen.append(len([x for x in set(os.listdir(folder)) - before if x.startswith("corpus")]))
        return docs.withColumn("n_words", F.col("n_words") + 1)

    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: docs)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("one", stage), ("two", stage), ("three", stage), ("four", stage)])
    assert {r.n_words for r in corpus_pipeline.run(spark, "").collect()} == {4}
    # Each step finds the result before it and no older one.
    assert seen == [0, 1, 1, 1]
    assert len([x for x in set(os.listdir(folder)) - before if x.startswith("corpus")]) == 1


def test_near_duplicates_among_texts_that_quote_one_passage(spark):
    passage = prose(20, 60).split()
    texts = {}
    for k in range(80):
        own = prose(100 + k % 40, 12 + k % 9).split()
        words = passage + own
        if k >= 40:
            words[random.Random(k).randrange(60)] = f"edit{k}"
        texts[k] = " ".join(words)
    parent = dict.fromkeys(texts)

    def shingles(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    sets = {k: shingles(t) for k, t in texts.items()}
    for k in texts:
        parent[k] = k
    for a in texts:
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(table).collect()} == parent


def test_probability_jaccard_is_jaccard_for_plain_sets():
    a, b = (np.arange(10), np.ones(10)), (np.arange(5, 20), np.ones(15))
    assert probability_jaccard(a, b) == pytest.approx(5 / 20)
    assert probability_jaccard(a, (a[0], 3 * a[1])) == pytest.approx(1)


def test_fluency_prefers_known_runs(docs):
    got = {r.doc_id: r for r in score_fluency(docs).collect()}
    assert got[5].n_words == 0 and got[5].word_score is None and got[5].log_score == 0
    assert got[1].word_score > got[8].word_score
    assert got[1].log_score == pytest.approx(got[2].log_score)


def test_languages_on_held_out_texts(spark):
    # Two made-up languages with different syllables.
    def text(k: int) -> str:
        pick = random.Random(k)
        return " ".join(pick.choice(("tha", "wen", "ough") if k % 2 else ("sch", "ung", "keit")) + pick.choice("aeiou") for _ in range(20))

    rows = [(k, text(k), "one" if k % 2 else "two") for k in range(80)] + [(90, None, "one"), (91, "123 ?", "two"), (92, text(3), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs, F.col("doc_id") < 40, landmarks_per_language=5)
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(got[k].lang_pred == got[k].lang and 0.5 < got[k].score <= 1 for k in range(40, 80))
    assert [got[k].lang_pred for k in (90, 91, 92)] == ["und", "und", "one"]
    assert train_language_model(docs.limit(0)) is None


def test_packing_keeps_every_token(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, capacity=256).collect()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 256))
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + 256].tobytes()) for r in own]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256


def test_plan_fills_gaps_exactly():
    plan = plan_sequences({6: 2, 3: 2, 1: 3, 2: 1, 4: 1, 10: 5}, 10)
    assert sum(copies for _, copies in plan) == 8
    assert plan_sequences({}, 10) == []


def test_leaks_word_by_word_and_reworded(spark):
    item = prose(50, 30)
    words = item.split()
    reworded = " ".join(w for k, w in enumerate(words) if k % 10)
    rows = [(1, f"{prose(60, 200)} {item} {prose(61, 90)}"), (2, prose(62, 50) + " " + reworded), (3, prose(63, 300)), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == {(1, 7), (2, 7)}
    assert find_leaks(docs, bench.limit(0)).count() == 0 and find_leaks(docs.limit(0), bench).count() == 0


def test_every_copy_is_found_with_many_items(spark):
    # Made-up words, so that items share some of them as items in one language do.
    pick = random.Random(80)
    common = [f"w{k}" for k in range(30000)]
    items = [" ".join(pick.choice(common[: pick.choice((300, 3000, 30000))]) for _ in range(30)) for _ in range(2000)]
    filler = [" ".join(pick.choice(common) for _ in range(40)) for _ in range(2000)]
    docs = spark.createDataFrame([(k, f"{filler[k]} {item} {filler[-k]}") for k, item in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()) == [(k, k) for k in range(2000)]


def test_passage_that_a_third_of_the_documents_share(spark):
    # Made-up words; the second item has other words in some places.
    passage = [f"p{k}" for k in range(30)]
    edited = [w if k % 10 else f"new{k}" for k, w in enumerate(passage)]
    texts = [f"{prose(2 * k, 40)} {' '.join(passage) if k % 3 == 0 else ''} {prose(2 * k + 1, 40)}" for k in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(edited))], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect())
    assert found == [(k, i) for k in range(0, 900, 3) for i in (1, 2)]


def test_common_subsequence():
    assert common_subsequence(np.array([1, 2, 3, 4, 2]), np.array([2, 9, 3, 2])) == 3
    # Two elements are shared, which is too few to look at their order.
    assert common_subsequence(np.array([1, 2, 3, 4]), np.array([3, 2, 9]), least=3) == 2


def test_words_of_many_texts_are_those_of_each():
    texts = ["ΟΔΟΣ", "Σ", None, "", "a-b C", "İx ΑΣ.", "end", "x" * 70_000, "a\0b", "last one"]
    words, lengths = words_of_texts(texts)
    each = [word_fingerprints(t) for t in texts]
    assert lengths.tolist() == [len(x) for x in each]
    assert words.tolist() == np.concatenate(each).tolist()


def test_fingerprints(spark):
    base = prose(70, 60)
    rows = [(1, base), (2, base.upper()), (3, prose(71, 30) + " " + " ".join(base.split()[10:20])), (4, prose(72, 60)), (5, None), (6, "")]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", winnow(F.col("text")).alias("f"))
    found = found.select("doc_id", kept_hashes(F.col("f")).alias("h"), kept_positions(F.col("f")).alias("at"))
    pairs = found.alias("a").join(found.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", likeness(F.col("a.h"), F.col("b.h"))).collect()}
    assert near[1, 2] == 1 and near[5, 6] == 1 and near[1, 3] > 0 and near[1, 5] == 0
    at = {r.doc_id: r["at"] for r in found.collect()}[1]
    # Neighbouring kept runs are never further apart than a window.
    assert all(0 < b - a <= 6 for a, b in zip(at, at[1:]))


def test_licenses(spark):
    # Made-up texts around customary notices.
    rows = [
        (1, "Intro.\nThis work is licensed under the GNU General\nPublic License, version 3."),
        (2, "Licensed under CC BY-NC 4.0.\nApache-license! _MIT_ License"),
        (3, "omit license, licence by"),
        (4, None),
    ]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.label, p["at"]) for p in got[1].places] == [("gpl", 7)]
    assert sorted((p.label, p["at"]) for p in got[2].places) == [("apache", 7), ("cc-by", 2), ("mit", 9)]
    assert got[2].notice_labels == ["cc-by-nc-4.0"]
    assert got[3].places == [] and got[4].n_words == 0
    assert got[2].n_words == len(re.findall(r"[a-z0-9]+", rows[1][1].lower()))


def test_notices_wrapped_over_lines(spark):
    rows = [
        (1, " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"),
        (2, "/* This Source Code Form is subject to the terms of the Mozilla Public\n\n * License, v. 2.0. If a copy of the MPL was not"),
        (3, "All of it.\nThe rights of others are\nwell known and reserved."),
    ]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k].notice_labels for k in (1, 2, 3)] == [["bsd"], ["mpl-2.0"], []]
    assert got[1].score == got[2].score == 1


def test_corpus_without_language_labels_is_kept(spark):
    from corpus_pipeline import keep_known_languages

    rows = [(1, prose(90, 20), None), (2, "Ünï", None), (3, None, None), (4, "12 ?!", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 2]


@pytest.mark.parametrize("changed, least", [(0.1, 0.97), (0.2, 0.9)])
def test_leaks_with_many_words_changed(spark, changed, least):
    # Made-up words; in every copy some are replaced at random.
    pick = random.Random(81)
    common = [f"w{k}" for k in range(8000)]

    def some(n: int) -> list[str]:
        return [pick.choice(common[: pick.choice((80, 800, 8000))]) for _ in range(n)]

    items = [some(pick.randint(25, 60)) for _ in range(300)]
    texts = [" ".join(some(60) + [pick.choice(common) if pick.random() < changed else w for w in item] + some(60)) for item in items]
    texts += [" ".join(some(200)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()]
    assert all(d == i for d, i in found) and len(found) >= least * len(items)


def test_pool_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**31), 2**31, 120)
    ids, weights = [], []
    for size in rng.integers(85, 120, 150):
        ids.append(np.unique(np.append(rng.choice(base, size, replace=False), rng.integers(-(2**31), 2**31, 4))).astype(np.int32))
        weights.append(rng.integers(1, 3, len(ids[-1])).astype(np.int32) if size % 2 else np.ones(len(ids[-1]), np.int32))

    def groups(links):
        root = list(range(len(ids)))
        for i, j in links:
            root = [root[i] if r == root[j] else r for r in root]
        return {frozenset(k for k, r in enumerate(root) if r == own) for own in root}

    sets = list(zip(ids, weights))
    alike = [(i, j) for i in range(len(ids)) for j in range(i) if probability_jaccard(sets[i], sets[j]) >= 0.8]
    found = links_in_pool(ids, weights, np.arange(len(ids)), 0.8)
    assert 1 < len(groups(alike)) < len(ids)
    assert groups(found) == groups(alike)
    assert len(found) < len(ids)


def test_blocks_of_passages_follow_document_ids(spark):
    """Texts are made up; late documents are ten times as long, one has no id."""
    rows = [(k if k < 4000 else None, "x" * (10 if k < 2000 else 100)) for k in range(4001)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    blocks = _in_ordered_blocks(docs, 8).groupBy("block").agg(
        F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("first"), F.max(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("last"), F.sum(F.length("text")).alias("size")
    ).orderBy("block").collect()
    assert 7 <= len(blocks) <= 9
    assert all(a["last"] < b["first"] for a, b in zip(blocks, blocks[1:]))
    assert max(b["size"] for b in blocks) < 2 * 220000 / 8


def test_repeated_strings_are_found_in_little_memory():
    random = np.random.default_rng(3)
    ids = random.integers(0, 100_000, 300_000, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows = np.sort(random.integers(0, 900, len(ids))).astype(np.int32)
    docs = np.arange(900) // 2  # two rows have the same document
    known = np.sort(ids[:50])
    tracemalloc.start()
    found = _repeated(ids, rows, docs, known)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    first: dict[int, int] = {}
    told = set(known.tolist())
    assert found.tolist() == [i in told or first.setdefault(i, d) < d for i, d in zip(ids.tolist(), docs[rows].tolist())]
    assert most < 2 * ids.nbytes
