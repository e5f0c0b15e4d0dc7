"""Raw dump files give the same lines however they are split for reading."""

from __future__ import annotations

import gzip
import os

import pytest

from nightowl.sources.text_dumps import numbered_lines

# Made up: every line end, a byte-order mark, malformed bytes, blank lines, a last line without an end.
FILES = {
    "lf.txt": "one\n\n two\t\nthree".encode(),
    "crlf.txt": "﻿one\r\n\r\ntwo\r\n".encode(),
    "cr.txt": "one\r\rtwo\rthree four five six\r".encode(),
    "mixed.txt": b"caf\xe9 \xe9\xe9\n\xff\xfe x\r\n\n\r\ry",
    "mark inside.txt": "a\n﻿b\n".encode(),
    "long.txt": b"x" * 900 + b"\r\n" + b"y\n" * 50,
    "empty.txt": b"",
    "packed.txt.gz": gzip.compress("﻿one\r\ntwo\rthree\n".encode()),
}
WANT = {
    "lf.txt": ["one", "", " two\t", "three"],
    "crlf.txt": ["one", "", "two"],
    "cr.txt": ["one", "", "two", "three four five six"],
    "mixed.txt": ["caf� ��", "�� x", "", "", "", "y"],
    "mark inside.txt": ["a", "﻿b"],
    "long.txt": ["x" * 900, *["y"] * 50],
    "packed.txt.gz": ["one", "two", "three"],
}


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 7, 1 << 20])
def test_lines_at_any_split_size(spark, tmp_path, split_bytes):
    for name, data in FILES.items():
        os.makedirs(tmp_path / "day=3", exist_ok=True)
        (tmp_path / "day=3" / name).write_bytes(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: r.line_no):
        got.setdefault(os.path.basename(r.path).replace("%20", " "), []).append((r.line_no, r.line))
        assert r.day == 3
    assert got == {name: list(enumerate(lines, 1)) for name, lines in WANT.items()}
