"""Jobs that use the hand labels and the analysts' watch lists.

Hand labels say whether a post is about sleep. A label points at a post by
``(file_id, line_no)`` of its time line; it matches the record whose first
line is that line (``seq`` 0). Labels with a null value (annotator unsure)
are ignored everywhere. Labels are small next to the dumps, but nothing here
assumes it: labels and posts meet in a shuffle join on the line key, which
spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightowl.operators import posts as post_ops
from nightowl.operators.post_facts import watch_keyword_hits
from nightowl.operators.histogram import count_by
from nightowl.operators.keywords import keyword_list, matching_keywords, normalized_keywords
from nightowl.operators.posts import DEFAULT_KEYWORD, contains_keyword
from nightowl.sources import tables


def known_labels(post_labels: DataFrame) -> DataFrame:
    return post_labels.where(F.col("about_sleep").isNotNull())


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled posts with at least one true and one false label."""
    labels = known_labels(tables.post_labels(spark, folder))
    return (
        labels.groupBy("file_id", "line_no")
        .agg(
            F.count_if(F.col("about_sleep")).alias("n_true"),
            F.count_if(~F.col("about_sleep")).alias("n_false"),
            F.array_sort(F.collect_set("annotator")).alias("annotators"),
        )
        .where((F.col("n_true") > 0) & (F.col("n_false") > 0))
    )


def majority_labels(post_labels: DataFrame) -> DataFrame:
    """``file_id, line_no, gold, n_labels``: majority of a post's labels, null on a tie."""
    labels = known_labels(post_labels)
    t = F.count_if(F.col("about_sleep"))
    f = F.count_if(~F.col("about_sleep"))
    return labels.groupBy("file_id", "line_no").agg(
        F.when(t > f, F.lit(True)).when(f > t, F.lit(False)).alias("gold"),
        F.count(F.lit(1)).alias("n_labels"),
    )


def label_majority_vote(spark: SparkSession, folder: str) -> DataFrame:
    """One gold label per hand-labelled post by majority vote."""
    return majority_labels(tables.post_labels(spark, folder))


def labelled_posts(tagged: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels joined to the tagged post whose first line they point at."""
    heads = tagged.where(F.col("seq") == 0)
    return labels.join(heads, ["file_id", "line_no"])


def keyword_label_agreement(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Counts of labels by (literal keyword match, human label)."""
    tagged = post_ops.tagged_posts(tables.dump_lines(spark, folder)).select(
        "file_id", "line_no", "seq", contains_keyword(F.col("content"), keyword).alias("keyword_match")
    )
    labels = known_labels(tables.post_labels(spark, folder)).select("file_id", "line_no", "about_sleep")
    return count_by(labelled_posts(tagged, labels), "keyword_match", "about_sleep", name="n_labels")


def watch_keyword_posts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword hour histogram of every distinct watch keyword, in one pass."""
    words = keyword_list(normalized_keywords(tables.watch_keywords(spark, folder)))
    hits = watch_keyword_hits(tables.dump_lines(spark, folder), words)
    return count_by(hits, "keyword", "hour_bucket")


def watch_keyword_label_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each watch keyword's literal match as a sleep
    detector, against majority-vote gold labels."""
    keywords = normalized_keywords(tables.watch_keywords(spark, folder))
    words = keyword_list(keywords)
    gold = majority_labels(tables.post_labels(spark, folder)).where(F.col("gold").isNotNull())
    tagged = post_ops.tagged_posts(tables.dump_lines(spark, folder))
    scored = labelled_posts(tagged, gold.select("file_id", "line_no", "gold")).select(
        "gold", matching_keywords(F.col("content"), words).alias("hits")
    )
    # One number: the matched gold posts labelled true.
    n_true = scored.agg(F.count_if(F.col("gold"))).first()[0]
    per_kw = (
        scored.select("gold", F.explode("hits").alias("keyword"))
        .groupBy("keyword")
        .agg(F.count_if(F.col("gold")).alias("tp"), F.count_if(~F.col("gold")).alias("fp"))
    )
    zero = F.lit(0).cast("long")
    tp = F.coalesce(F.col("tp"), zero)
    fp = F.coalesce(F.col("fp"), zero)
    return (
        keywords.join(per_kw, "keyword", "left")
        .select("keyword", tp.alias("tp"), fp.alias("fp"), (F.lit(n_true).cast("long") - tp).alias("fn"))
        .withColumn("precision", F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))))
        .withColumn("recall", F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))))
    )


# label_majority_vote stated in DuckDB SQL over a ``post_labels`` view.
LABEL_MAJORITY_VOTE_SQL = """
SELECT file_id, line_no,
       CASE WHEN count_if(about_sleep) > count_if(NOT about_sleep) THEN true
            WHEN count_if(NOT about_sleep) > count_if(about_sleep) THEN false END AS gold,
       count(*) AS n_labels
FROM post_labels WHERE about_sleep IS NOT NULL
GROUP BY file_id, line_no
"""

# label_conflicts stated in DuckDB SQL over a ``post_labels`` view.
LABEL_CONFLICTS_SQL = """
SELECT file_id, line_no,
       count_if(about_sleep) AS n_true, count_if(NOT about_sleep) AS n_false,
       list_sort(list_distinct(list(annotator))) AS annotators
FROM post_labels WHERE about_sleep IS NOT NULL
GROUP BY file_id, line_no
HAVING count_if(about_sleep) > 0 AND count_if(NOT about_sleep) > 0
"""
