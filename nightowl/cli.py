"""Command line for the two report jobs.

    spark-submit -m nightowl.cli posts-per-hour INPUT OUTPUT
    spark-submit -m nightowl.cli keyword-posts-per-hour INPUT OUTPUT [--keyword WORD]

INPUT is a dump-lines Parquet table (``file_id, line_no, line``), or, with
``--text``, a folder of raw dump text files. OUTPUT must not exist yet; it
receives one text file of ``label<TAB>n`` lines sorted by label. The exit
status is 0 on success, 2 on wrong arguments and 1 when the job fails.
"""

from __future__ import annotations

import argparse
import sys

from nightowl.operators.histogram import write_report
from nightowl.operators.posts import DEFAULT_KEYWORD
from nightowl.plans.hourly import hour_histogram, keyword_hour_histogram
from nightowl.session import get_session
from nightowl.sources import tables
from nightowl.sources.text_dumps import read_dump_text


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="nightowl", description="Hour-of-day histograms of post dumps.")
    sub = p.add_subparsers(dest="job", required=True)
    for name, help_text in (
        ("posts-per-hour", "time lines per hour of day"),
        ("keyword-posts-per-hour", "posts containing a keyword per hour of day"),
    ):
        job = sub.add_parser(name, help=help_text)
        job.add_argument("input", help="dump-lines Parquet table, or a folder of dump text files with --text")
        job.add_argument("output", help="report folder to create; must not exist")
        job.add_argument("--text", action="store_true", help="read raw dump text files instead of a table")
        if name == "keyword-posts-per-hour":
            job.add_argument("--keyword", default=DEFAULT_KEYWORD, help="keyword to look for (default: sleep)")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = get_session("nightowl-" + args.job)
    try:
        if args.text:
            lines = read_dump_text(spark, args.input)
        else:
            lines = spark.read.schema(tables.DUMP_LINES_SCHEMA).parquet(args.input)
        if args.job == "posts-per-hour":
            report = hour_histogram(lines)
        else:
            report = keyword_hour_histogram(lines, args.keyword)
        write_report(report, args.output)
    except Exception as exc:
        print(f"nightowl: {args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
