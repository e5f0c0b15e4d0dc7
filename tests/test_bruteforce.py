"""Spark jobs against the plain-Python statement of the rules, over the whole
``odd`` tables (nulls, repeated rows, repeated keys, every dirty line shape)."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from nightowl.plans import hourly, record_jobs
from nightowl.sources.tables import table_path


@pytest.fixture(scope="module")
def odd_rows(odd_dir):
    t = pq.read_table(table_path(odd_dir, "dump_lines"), columns=["file_id", "line_no", "line"])
    return list(zip(*(t.column(c).to_pylist() for c in ("file_id", "line_no", "line"))))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_posts_per_hour(spark, odd_dir, odd_rows):
    df = hourly.posts_per_hour(spark, odd_dir)
    rows = df.collect()
    assert [r.hour_bucket for r in rows] == sorted(r.hour_bucket for r in rows)
    assert {r.hour_bucket: r.n for r in rows} == bf.posts_per_hour(odd_rows)


def test_keyword_posts_per_hour(spark, odd_dir, odd_rows):
    got = as_dict(hourly.keyword_posts_per_hour(spark, odd_dir), "hour_bucket", "n")
    assert got == bf.keyword_posts_per_hour(odd_rows)


def test_dump_records(spark, odd_dir, odd_rows):
    got = {
        (r.file_id, r.line_no, r.seq): (r.n_lines, r.record)
        for r in record_jobs.dump_records(spark, odd_dir).collect()
    }
    want = {
        (f, ln, sq): (len(rec), "".join(x + "\n" for x in rec)) for f, ln, sq, rec in bf.all_records(odd_rows)
    }
    assert got == want


def _posts(odd_rows):
    return bf.valid_posts(odd_rows)


def test_top_mentioned_handles(spark, odd_dir, odd_rows):
    from nightowl.plans import text_jobs

    got = [(r.rank, r.handle, r.n_posts) for r in text_jobs.top_mentioned_handles(spark, odd_dir).orderBy("rank").collect()]
    c = Counter()
    for _, _, _, content, _, _ in _posts(odd_rows):
        for h in bf.mentions(content):
            c[h] += 1
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    assert got == [(i + 1, h, n) for i, (h, n) in enumerate(ranked)]


def test_mention_graph_components(spark, odd_dir, odd_rows):
    from nightowl.plans import text_jobs

    got = {r.node: (r.component, r.component_size) for r in text_jobs.mention_graph_components(spark, odd_dir).collect()}
    edges = []
    for _, _, _, content, _, user in _posts(odd_rows):
        if user is None:
            continue
        u = user.lower()
        edges += [(u, h) for h in bf.mentions(content) if h != u]
    root = bf.components(edges)
    sizes = Counter(root.values())
    assert got == {n: (r, sizes[r]) for n, r in root.items() if sizes[r] >= 2}


def test_deduplicated_posts_per_hour(spark, odd_dir, odd_rows):
    from nightowl.plans import record_jobs as rj

    got = {r.hour_bucket: r.n for r in rj.deduplicated_posts_per_hour(spark, odd_dir).collect()}
    distinct = {}
    for _, time_line, user_line, content, hour, _ in _posts(odd_rows):
        distinct.setdefault(bf.label(hour), set()).add((time_line, user_line, content))
    assert got == {b: len(s) for b, s in distinct.items()}


def test_keyword_share_per_hour(spark, odd_dir, odd_rows):
    from nightowl.plans import record_jobs as rj

    got = {r.hour_bucket: (r.n_posts, r.n_keyword, r.share) for r in rj.keyword_share_per_hour(spark, odd_dir).collect()}
    n, k = Counter(), Counter()
    for _, _, _, content, hour, _ in _posts(odd_rows):
        n[bf.label(hour)] += 1
        k[bf.label(hour)] += "sleep" in content
    assert got == {b: (n[b], k[b], k[b] / n[b]) for b in n}


def test_cross_file_duplicate_posts(spark, odd_dir, odd_rows):
    from nightowl.plans import record_jobs as rj

    got = {
        (r.time_line, r.user_line, r.content): (r.n_files, r.n_copies)
        for r in rj.cross_file_duplicate_posts(spark, odd_dir).collect()
    }
    files, copies = {}, Counter()
    for (file_id, _, _), time_line, user_line, content, _, _ in _posts(odd_rows):
        key = (time_line, user_line, content)
        files.setdefault(key, set()).add(file_id)
        copies[key] += 1
    assert got == {key: (len(f), copies[key]) for key, f in files.items() if len(f) >= 2}


def test_approx_post_length_quantiles_rank_error(spark, odd_dir, odd_rows):
    from nightowl.plans import text_jobs

    rows = text_jobs.approx_post_length_quantiles_per_hour(spark, odd_dir).collect()
    lengths = {}
    for _, _, _, content, hour, _ in _posts(odd_rows):
        lengths.setdefault(bf.label(hour), []).append(len(content))
    assert {r.hour_bucket: r.n_posts for r in rows} == {b: len(v) for b, v in lengths.items()}
    for r in rows:
        vals = lengths[r.hour_bucket]
        n = len(vals)
        for q, est in ((0.5, r.p50_est), (0.9, r.p90_est)):
            assert est in vals
            assert sum(v < est for v in vals) / n <= q + 0.01
            assert sum(v <= est for v in vals) / n >= q - 0.01


def test_approx_top_terms_per_hour(spark, odd_dir, odd_rows):
    from nightowl.plans import text_jobs

    got = {(r.hour_bucket, r.term): r.n_est for r in text_jobs.approx_top_terms_per_hour(spark, odd_dir).collect()}
    counts = {}
    for _, _, _, content, hour, _ in _posts(odd_rows):
        c = counts.setdefault(bf.label(hour), Counter())
        c.update(t for t in re.split(r"[\x00-\x20]+", content) if t)
    for label, c in counts.items():
        total = sum(c.values())
        for term, n in c.items():
            if n >= 0.01 * total:
                assert abs(got[(label, term)] - n) <= 0.05 * n
            if n < 0.005 * total:
                assert (label, term) not in got


def test_rejected_records(spark, odd_dir, odd_rows):
    from nightowl.plans import record_jobs as rj

    got = {(r.file_id, r.line_no, r.seq): (r.reason, r.record) for r in rj.rejected_records(spark, odd_dir).collect()}
    want = {}
    for f, ln, sq, rec in bf.all_records(odd_rows):
        if len(rec) < 3:
            reason = "short"
        elif not (bf.jtrim(rec[0]).startswith("T") and bf.jtrim(rec[2]).startswith("W")):
            reason = "tags"
        elif bf.hour_of(bf.jtrim(rec[0])) is None:
            reason = "hour"
        else:
            continue
        want[(f, ln, sq)] = (reason, "".join(x + "\n" for x in rec))
    assert got == want


def _counted_time_lines(odd_rows):
    """{(file_id, line_no, seq): (time_line, hour)} of lines posts_per_hour counts."""
    out = {}
    for file_id, lines in bf.true_lines(odd_rows).items():
        for line_no, seq, line in lines:
            t = bf.jtrim(line)
            if bf.is_time_line(t) and bf.hour_of(t) is not None:
                out[(file_id, line_no, seq)] = (t, bf.hour_of(t))
    return out


@pytest.fixture(scope="module")
def odd_files(odd_dir):
    t = pq.read_table(table_path(odd_dir, "dump_files"))
    return t.to_pylist()


def test_swallowed_time_lines(spark, odd_dir, odd_rows):
    from nightowl.plans import record_jobs as rj

    got = {
        (r.file_id, r.line_no, r.seq): (r.time_line, r.hour, r.record_line_no, r.record_seq)
        for r in rj.swallowed_time_lines(spark, odd_dir).collect()
    }
    counted = _counted_time_lines(odd_rows)
    want = {}
    for file_id, lines in bf.true_lines(odd_rows).items():
        # Walk the file's records with their line keys.
        keyed = {}
        for (line_no, seq), rec in bf.records(lines):
            keyed[(line_no, seq)] = len(rec)
        order = [(ln, sq) for ln, sq, _ in lines]
        pos = {k: i for i, k in enumerate(order)}
        starts = sorted(keyed, key=lambda k: pos[k])
        members = {}
        for start in starts:
            i, taken = pos[start], 0
            while taken < keyed[start]:
                ln, sq, line = lines[i]
                if bf.jtrim(line) != "":
                    members[(ln, sq)] = start
                    taken += 1
                i += 1
        for (ln, sq), start in members.items():
            key = (file_id, ln, sq)
            if key in counted and (ln, sq) != start:
                want[key] = counted[key] + start
    assert got == want


def test_dump_file_audit(spark, odd_dir, odd_rows, odd_files):
    from nightowl.plans import record_jobs as rj

    got = {r.file_id: tuple(r)[1:] for r in rj.dump_file_audit(spark, odd_dir).collect()}
    lines = bf.true_lines(odd_rows)
    counted = Counter(k[0] for k in _counted_time_lines(odd_rows))
    recs, posts = Counter(), Counter()
    for f, _, _, rec in bf.all_records(odd_rows):
        recs[f] += 1
        posts[f] += bf.post_of(rec) is not None
    manifest = {r["file_id"] for r in odd_files}
    want = {}
    for f in set(lines) | manifest:
        want[f] = (
            f in manifest, f in lines, len(lines.get(f, [])), recs[f], counted[f], posts[f], recs[f] - posts[f]
        )
    assert got == want


def test_keyword_posts_per_date_hour(spark, odd_dir, odd_rows):
    from nightowl.plans import record_jobs as rj

    got = {(r.post_date, r.hour_bucket): r.n for r in rj.keyword_posts_per_date_hour(spark, odd_dir).collect()}
    want = Counter()
    for _, time_line, _, content, hour, _ in _posts(odd_rows):
        d = bf.post_date(time_line)
        if d is not None and "sleep" in content:
            want[(d, bf.label(hour))] += 1
    assert got == dict(want)


def test_keyword_exceeds_all_buckets(spark, odd_dir, odd_rows):
    from nightowl.plans import record_jobs as rj

    got = {r.hour_bucket: (r.n_all, r.n_keyword) for r in rj.keyword_exceeds_all_buckets(spark, odd_dir).collect()}
    every, kw = bf.posts_per_hour(odd_rows), bf.keyword_posts_per_hour(odd_rows)
    want = {b: (every.get(b, 0), n) for b, n in kw.items() if n > every.get(b, 0)}
    assert got == want


def test_relanded_file_diff(spark, odd_dir, odd_rows, odd_files):
    from nightowl.plans import record_jobs as rj

    got = {r.file_id: (r.path, r.previous_file_id, r.n_kept, r.n_added, r.n_removed)
           for r in rj.relanded_file_diff(spark, odd_dir).collect()}
    posts = {}
    for (f, _, _), time_line, user_line, content, _, _ in _posts(odd_rows):
        posts.setdefault(f, Counter())[(time_line, user_line, content)] += 1
    by_path = {}
    for r in odd_files:
        by_path.setdefault(r["path"].encode("utf-8"), []).append(r)
    want = {}
    for deliveries in by_path.values():
        deliveries.sort(key=lambda r: (r["landed_at"], r["file_id"]))
        for prev, cur in zip(deliveries, deliveries[1:]):
            a, b = posts.get(prev["file_id"], Counter()), posts.get(cur["file_id"], Counter())
            kept = sum((a & b).values())
            want[cur["file_id"]] = (cur["path"], prev["file_id"], kept, sum((b - a).values()), sum((a - b).values()))
    assert got == want


@pytest.fixture(scope="module")
def odd_labels(odd_dir):
    return pq.read_table(table_path(odd_dir, "post_labels")).to_pylist()


def _tagged_heads(odd_rows):
    """{(file_id, line_no): content} of tagged records whose first line is piece 0."""
    out = {}
    for f, ln, sq, rec in bf.all_records(odd_rows):
        if sq != 0 or len(rec) < 3:
            continue
        t, c = bf.jtrim(rec[0]), bf.jtrim(rec[2])
        if t.startswith("T") and c.startswith("W"):
            out.setdefault((f, ln), []).append(bf.jtrim(c[1:]).lower())
    return out


def test_keyword_label_agreement(spark, odd_dir, odd_rows, odd_labels):
    from nightowl.plans import label_jobs

    got = {(r.keyword_match, r.about_sleep): r.n_labels for r in label_jobs.keyword_label_agreement(spark, odd_dir).collect()}
    heads = _tagged_heads(odd_rows)
    want = Counter()
    for lab in odd_labels:
        if lab["about_sleep"] is None:
            continue
        for content in heads.get((lab["file_id"], lab["line_no"]), []):
            want[("sleep" in content, lab["about_sleep"])] += 1
    assert got == dict(want)


def test_watch_keyword_label_precision(spark, odd_dir, odd_rows, odd_labels):
    from nightowl.plans import label_jobs

    got = {r.keyword: (r.tp, r.fp, r.fn) for r in label_jobs.watch_keyword_label_precision(spark, odd_dir).collect()}
    words = {bf.jtrim(k["keyword"]).lower() for k in pq.read_table(table_path(odd_dir, "watch_keywords")).to_pylist()
             if k["keyword"] is not None and bf.jtrim(k["keyword"]) != ""}
    votes = {}
    for lab in odd_labels:
        if lab["about_sleep"] is not None:
            t, f = votes.get((lab["file_id"], lab["line_no"]), (0, 0))
            votes[(lab["file_id"], lab["line_no"])] = (t + lab["about_sleep"], f + (not lab["about_sleep"]))
    heads = _tagged_heads(odd_rows)
    want = {w: [0, 0, 0] for w in words}
    for key, (t, f) in votes.items():
        if t == f:
            continue
        for content in heads.get(key, []):
            for w in words:
                if w in content:
                    want[w][0 if t > f else 1] += 1
                elif t > f:
                    want[w][2] += 1
    assert got == {w: tuple(v) for w, v in want.items()}


def test_keyword_cooccurring_terms(spark, odd_dir, odd_rows):
    from nightowl.plans import text_jobs

    got = {(r.hour_bucket, r.rank): (r.term, r.n_posts) for r in text_jobs.keyword_cooccurring_terms(spark, odd_dir).collect()}
    per = {}
    for _, _, _, content, hour, _ in _posts(odd_rows):
        if "sleep" not in content:
            continue
        terms = {t for t in re.split(r"[\x00-\x20]+", content) if t and "sleep" not in t}
        per.setdefault(bf.label(hour), Counter()).update(terms)
    want = {}
    for label, c in per.items():
        for i, (term, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]):
            want[(label, i + 1)] = (term, n)
    assert got == want
