"""Small dump files with known hour histograms.

Each case is one file's text, the number of records it holds, and the
histograms of time lines (``q1``) and of posts containing 'sleep' (``q2``) as
``[hour, n]`` pairs in report order. The texts are made up for the tests; the
'd' token stands in for a date, which neither histogram looks at.
"""

GOLDEN = [
    {"name": "basic", "text": "T\t2009-06-01 00:05:00\nU\tu1\nW\tcannot SLEEP\n\nT\t2009-06-02 00:59:59\nU\tu2\nW\tcoffee\n\nT\t2009-06-02 23:10:00\nU\tu3\nW\tfell asleep, so sleepy\n\n", "records": 3, "q1": [[0, 2], [23, 1]], "q2": [[0, 1], [23, 1]]},
    {"name": "empty", "text": "", "records": 0, "q1": [], "q2": []},
    {"name": "no_final_newline", "text": "T d 07:00\nU u\nW sleep", "records": 1, "q1": [[7, 1]], "q2": [[7, 1]]},
    {"name": "crlf", "text": "T d 07\r\nU u\r\nW sleep\r\n\r\nT d 08\r\nU u\r\nW sleep\r\n", "records": 2, "q1": [[7, 1], [8, 1]], "q2": [[7, 1], [8, 1]]},
    {"name": "bare_cr", "text": "T d 07\rU u\rW sleep\r\rT d 08\rU u\rW sleep\r", "records": 2, "q1": [[7, 1], [8, 1]], "q2": [[7, 1], [8, 1]]},
    {"name": "blank_runs", "text": "\n\nT d 07\nU u\nW sleep\n\n\nT d 08\nU u\nW sleep\n \t\nT d 09\nU u\nW sleep\n", "records": 3, "q1": [[7, 1], [8, 1], [9, 1]], "q2": [[7, 1], [8, 1], [9, 1]]},
    {"name": "duplicates", "text": "T d 07\nU u\nW sleep\n\nT d 07\nU u\nW sleep\n\n", "records": 2, "q1": [[7, 2]], "q2": [[7, 2]]},
    {"name": "keyword_on_line_2", "text": "T d 07\nU sleep\nW x\n", "records": 1, "q1": [[7, 1]], "q2": []},
    {"name": "keyword_on_line_4", "text": "T d 07\nU u\nW x\nsleep\n", "records": 1, "q1": [[7, 1]], "q2": []},
    {"name": "two_lines_only", "text": "T d 07\nW sleep\n\n", "records": 1, "q1": [[7, 1]], "q2": []},
    {"name": "two_w_lines", "text": "T d 07\nW x\nW sleep\n", "records": 1, "q1": [[7, 1]], "q2": [[7, 1]]},
    {"name": "attached_header", "text": "total:1\nT d 07\nU u\nW sleep\n", "records": 1, "q1": [[7, 1]], "q2": []},
    {"name": "no_separators", "text": "T d 07\nU u\nW sleep\nT d 08\nU u\nW sleep\nT d 09\nU u\nW sleep\n", "records": 3, "q1": [[7, 1], [8, 1], [9, 1]], "q2": [[7, 1]]},
    {"name": "junk_separator", "text": "T d 07\nU u\nW sleep\n--\nT d 08\nU u\nW sleep\n", "records": 2, "q1": [[7, 1], [8, 1]], "q2": [[7, 1], [8, 1]]},
    {"name": "loose_tags", "text": "Time d 07\nanything\nWsleep\n", "records": 1, "q1": [], "q2": [[7, 1]]},
    {"name": "indented", "text": " T d 07\n U u\n\tW sleep\n\n", "records": 1, "q1": [[7, 1]], "q2": [[7, 1]]},
    {"name": "blank_inside", "text": "T d 07\n\nU u\nW sleep\n", "records": 2, "q1": [[7, 1]], "q2": []},
    {"name": "lowercase_tags", "text": "t d 07\nu u\nw sleep\n", "records": 1, "q1": [], "q2": []},
    {"name": "stray_t_line", "text": "T d 07\nU u\nW x\nT minus 10\n", "records": 1, "q1": [[7, 1], [10, 1]], "q2": []},
    {"name": "odd_hours", "text": "T d 99:00\nT d -5:00\nT d +7:00\nT d 007\nT d 123:00\n", "records": 1, "q1": [[-5, 1], [7, 2], [123, 1], [99, 1]], "q2": []},
    {"name": "bad_hours", "text": "T d\nT d :30\nT d :\nT d 7.5:00\nT d 7pm\nT d 7\u0001:00\nT d 2147483648:00\nT 2009-06-01T07:00:00\n", "records": 1, "q1": [], "q2": []},
    {"name": "unicode_digits", "text": "T d \u0660\u0667:00\nU u\nW sleep\n", "records": 1, "q1": [[7, 1]], "q2": [[7, 1]]},
    {"name": "unicode_line_break", "text": "T d 07:00\u2028\nU u\nW sleep\n", "records": 1, "q1": [], "q2": [[7, 1]]},
]


def label(hour: int) -> str:
    s = "%02d" % hour
    return f"{s}:00 - {s}:59"


def expected(pairs):
    return [(label(h), n) for h, n in pairs]
