"""Plain-Python statement of the dump rules, written as the obvious loops.

The Spark jobs reduce the record rules to prefix sums and windows; these
functions follow the rules literally, one line at a time, so tests can compare
the two on small inputs.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WS = re.compile(r"[ \t\n\x0b\f\r]+")
TIME_LINE = re.compile("T[ \t\n\x0b\f\r][^\x85\u2028\u2029]*", re.S)


def jtrim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] <= " ":
        i += 1
    while j > i and s[j - 1] <= " ":
        j -= 1
    return s[i:j]


def java_split_ws(s: str) -> list[str]:
    parts = WS.split(s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_int(s: str):
    if not s:
        return None
    body = s[1:] if s[0] in "+-" else s
    if not body:
        return None
    digits = []
    for ch in body:
        if ord(ch) < 0x10000 and ch.isdecimal():
            digits.append(str(int(ch)))
        else:
            return None
    v = int("".join(digits))
    if s[0] == "-":
        v = -v
    if v < -(2**31) or v > 2**31 - 1:
        return None
    return v


def hour_of(trimmed: str):
    toks = java_split_ws(trimmed)
    if len(toks) < 3:
        return None
    pieces = toks[2].split(":")
    while pieces and pieces[-1] == "":
        pieces.pop()
    if not pieces:
        return None
    return parse_int(pieces[0])


def is_time_line(trimmed: str) -> bool:
    return bool(TIME_LINE.fullmatch(trimmed)) and len(java_split_ws(trimmed)) >= 3


def label(h: int) -> str:
    s = "%02d" % h
    return f"{s}:00 - {s}:59"


def cr_pieces(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split("\r")
    if line.endswith("\r"):
        parts = parts[:-1]
    return parts


def true_lines(rows) -> dict:
    """{file_id: [(line_no, seq, line), ...]} in file order."""
    by_key = {}
    for file_id, line_no, line in rows:
        by_key[(file_id, line_no)] = line
    files = defaultdict(list)
    for (file_id, line_no), line in sorted(by_key.items()):
        files[file_id].append((line_no, line))
    out = {}
    for file_id, rws in files.items():
        lines = []
        for idx, (line_no, line) in enumerate(rws):
            for seq, piece in enumerate(cr_pieces(line)):
                if idx == 0 and seq == 0 and piece.startswith("\ufeff"):
                    piece = piece[1:]
                lines.append((line_no, seq, piece))
        out[file_id] = lines
    return out


def records(lines):
    """Records of one file's lines: list of (line_no, seq, [lines])."""
    out = []
    cur, key, pending = [], None, False
    for line_no, seq, line in lines:
        if pending:
            if jtrim(line) != "":
                cur.append(line)
            out.append((key, cur))
            cur, key, pending = [], None, False
            continue
        if jtrim(line) == "":
            if cur:
                out.append((key, cur))
                cur, key = [], None
            continue
        if not cur:
            key = (line_no, seq)
        cur.append(line)
        if line.startswith("W"):
            pending = True
    if cur:
        out.append((key, cur))
    return out


def all_records(rows):
    """[(file_id, line_no, seq, [lines])] over all files."""
    res = []
    for file_id, lines in true_lines(rows).items():
        for (line_no, seq), rec in records(lines):
            res.append((file_id, line_no, seq, rec))
    return res


def posts_per_hour(rows) -> dict:
    c = Counter()
    for file_id, lines in true_lines(rows).items():
        for _, _, line in lines:
            t = jtrim(line)
            if is_time_line(t):
                h = hour_of(t)
                if h is not None:
                    c[label(h)] += 1
    return dict(c)


def post_of(rec):
    """(time_line, user_line, content, hour) of a valid post, else None."""
    if len(rec) < 3:
        return None
    t, c = jtrim(rec[0]), jtrim(rec[2])
    if not (t.startswith("T") and c.startswith("W")):
        return None
    h = hour_of(t)
    if h is None:
        return None
    return t, jtrim(rec[1]), jtrim(c[1:]).lower(), h


def keyword_posts_per_hour(rows, keyword="sleep") -> dict:
    c = Counter()
    for _, _, _, rec in all_records(rows):
        p = post_of(rec)
        if p and keyword.lower() in p[2]:
            c[label(p[3])] += 1
    return dict(c)


def records_with_keys(rows):
    """{(file_id, line_no, seq): [lines]} of every record."""
    return {(f, ln, sq): rec for f, ln, sq, rec in all_records(rows)}


def user_of(rec):
    t = jtrim(rec[1])
    if not t.startswith("U"):
        return None
    u = jtrim(t[1:])
    return u or None


def valid_posts(rows):
    """[(key, time_line, user_line, content, hour, user)] of valid posts."""
    out = []
    for f, ln, sq, rec in all_records(rows):
        p = post_of(rec)
        if p:
            out.append(((f, ln, sq), p[0], p[1], p[2], p[3], user_of(rec)))
    return out


ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
CLOCK = re.compile(r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?")


def post_date(time_line):
    import datetime

    toks = java_split_ws(time_line)
    if len(toks) < 2 or not ISO_DATE.fullmatch(toks[1]):
        return None
    try:
        return datetime.date.fromisoformat(toks[1])
    except ValueError:
        return None


def post_time(time_line):
    import datetime

    d = post_date(time_line)
    toks = java_split_ws(time_line)
    if d is None or len(toks) < 3:
        return None
    m = CLOCK.fullmatch(toks[2])
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return datetime.datetime(d.year, d.month, d.day, h, mi, s)


def sessions(user_times, gap_seconds=1800):
    """{(user, start): (end, n)} from (user, datetime) pairs."""
    by_user = defaultdict(list)
    for u, t in user_times:
        by_user[u].append(t)
    out = {}
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if (t - prev).total_seconds() > gap_seconds:
                out[(u, start)] = (prev, n)
                start, n = t, 0
            n += 1
            prev = t
        out[(u, start)] = (prev, n)
    return out


MENTION = re.compile(r"@([a-z0-9_]+)")


def mentions(content):
    return set(MENTION.findall(content))


def components(edges):
    """{node: least node of its component} by union-find."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted([ra, rb], key=lambda s: s.encode("utf-8"))
            parent[hi] = lo
    return {x: find(x) for x in list(parent)}
