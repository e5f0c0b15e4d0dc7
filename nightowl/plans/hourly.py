"""The two headline jobs: posts per hour of day, and keyword posts per hour.

``posts_per_hour`` counts *time lines*: every line of every dump that looks
like ``T<whitespace>date clock`` and whose clock yields an hour. It works line
by line, so it also counts time lines that are not at the head of a post.

``keyword_posts_per_hour`` counts *posts*: it groups lines into multi-line
records first and validates whole records (time tag on line 1, content tag on
line 3), then tests the content for the keyword. The two jobs validate input
differently on purpose, so on dirty input the keyword count for an hour can
exceed the all-posts count.

Both merge all dates into labels ``HH:00 - HH:59`` sorted by label bytes, and
both can save the histogram as a ``label<TAB>n`` report file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightowl.functions.text import ASCII_VALUES, NON_ASCII_DIGITS
from nightowl.operators.histogram import count_by_bucket, sort_buckets, write_report
from nightowl.operators.lines import time_line_hours
from nightowl.operators.post_facts import hourly_posts
from nightowl.operators.posts import DEFAULT_KEYWORD
from nightowl.operators.records import DEFAULT_CHUNK_LINES
from nightowl.sources import tables


def hour_histogram(dump_lines: DataFrame) -> DataFrame:
    """``hour_bucket, n``: counted time lines per hour label, sorted."""
    return sort_buckets(count_by_bucket(time_line_hours(dump_lines, keep_text=False)))


def keyword_hour_histogram(
    dump_lines: DataFrame, keyword: str = DEFAULT_KEYWORD, chunk_lines: int = DEFAULT_CHUNK_LINES
) -> DataFrame:
    """``hour_bucket, n``: posts whose content contains ``keyword``, per hour label, sorted."""
    return sort_buckets(count_by_bucket(hourly_posts(dump_lines, keyword, chunk_lines=chunk_lines).where("has_keyword")))


def posts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Time lines per hour of day over all dumps in ``folder``."""
    return hour_histogram(tables.dump_lines(spark, folder))


def keyword_posts_per_hour(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Posts containing ``keyword`` (default 'sleep') per hour of day."""
    return keyword_hour_histogram(tables.dump_lines(spark, folder), keyword)


def _duckdb_chars(text: str) -> str:
    """A DuckDB expression for ``text`` built from ``chr()`` calls, so control
    and non-ASCII characters need no escaping in the SQL text."""
    return " || ".join(f"chr({ord(c)})" for c in text)


_WS = r"[ \t\n\x0B\f\r]"
_NON_WS = r"[^ \t\n\x0B\f\r]"

# posts_per_hour stated in DuckDB SQL over a ``dump_lines`` view, as an
# independent statement of the line and time-line rules for tests.
POSTS_PER_HOUR_SQL = rf"""
WITH raw AS (
    SELECT DISTINCT ON (file_id, line_no) file_id, line_no, line FROM dump_lines
),
firsts AS (
    SELECT file_id, min(line_no) AS first_line_no FROM dump_lines GROUP BY file_id
),
parts AS (
    SELECT file_id, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN suffix(line, chr(13)) THEN list_slice(string_split(line, chr(13)), 1, len(string_split(line, chr(13))) - 1)
                ELSE string_split(line, chr(13)) END AS pieces
    FROM raw
),
lines AS (
    SELECT p.file_id, p.line_no,
           unnest(generate_series(0, len(p.pieces) - 1)) AS seq,
           unnest(p.pieces) AS piece
    FROM parts p
),
clean AS (
    SELECT l.file_id, l.line_no, l.seq,
           trim(CASE WHEN l.seq = 0 AND l.line_no = f.first_line_no AND starts_with(l.piece, chr(65279))
                     THEN substr(l.piece, 2) ELSE l.piece END,
                {_duckdb_chars("".join(chr(c) for c in range(0x21)))}) AS t
    FROM lines l JOIN firsts f USING (file_id)
),
timed AS (
    SELECT t, translate(regexp_extract(t, '^T{_WS}+{_NON_WS}+{_WS}+([^ \t\n\x0B\f\r:]*)', 1),
                        {_duckdb_chars(NON_ASCII_DIGITS)}, '{ASCII_VALUES}') AS token
    FROM clean
    WHERE regexp_matches(t, '^T{_WS}+{_NON_WS}+{_WS}+{_NON_WS}')
      AND NOT regexp_matches(t, '[\x{{85}}\x{{2028}}\x{{2029}}]')
),
hours AS (
    SELECT CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER) END AS hour
    FROM timed
)
SELECT printf('%02d:00 - %02d:59', hour, hour) AS hour_bucket, count(*) AS n
FROM hours WHERE hour IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
