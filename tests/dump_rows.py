"""Small dump tables written as text."""

from __future__ import annotations


def rows_of_text(text: str, file_id: int = 1, start: int = 1, step: int = 1):
    """Dump-table rows of one file's text, split on LF like the loader does
    (a final LF ends the last line and adds no empty row)."""
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces.pop()
    return [(file_id, start + i * step, p) for i, p in enumerate(pieces)]


def lines_df(spark, rows):
    from nightowl.sources.tables import DUMP_LINES_SCHEMA

    return spark.createDataFrame(rows, DUMP_LINES_SCHEMA)
