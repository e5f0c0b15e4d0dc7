"""Jobs over post contents: mentions, terms, lengths and distinct posts.

TERMS of a post are its normalised content split on runs of U+0000-U+0020,
empty pieces dropped; punctuation stays attached. A MENTION is a maximal run
of ASCII ``a-z``, ``0-9`` or ``_`` directly after an ``@`` in the content.

Term and handle counts aggregate partially in every task before shuffling, so
a hot term or handle costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightowl.operators import posts as post_ops
from nightowl.operators.graph import connected_components, join_by_node, with_component_sizes
from nightowl.operators.histogram import count_by
from nightowl.operators.posts import DEFAULT_KEYWORD, contains_keyword
from nightowl.operators.ranking import top_k, top_k_per_group
from nightowl.plans.record_jobs import post_identity
from nightowl.plans.user_jobs import user_posts
from nightowl.session import stored
from nightowl.sources import tables

_TERM_SEPARATORS = r"[\x00-\x20]+"


def terms_of(content: Column) -> Column:
    """Terms of normalised content, in order, repeats kept."""
    return F.filter(F.split(content, _TERM_SEPARATORS, -1), lambda t: t != F.lit(""))


def mentions_of(content: Column) -> Column:
    """Distinct handles mentioned in normalised content."""
    return F.array_distinct(F.regexp_extract_all(content, F.lit("@([a-z0-9_]+)"), 1))


def top_mentioned_handles(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k handles mentioned in the most valid posts (ties by handle)."""
    posts = post_ops.valid_posts(tables.dump_lines(spark, folder))
    handles = posts.select(F.explode(mentions_of(F.col("content"))).alias("handle"))
    counts = count_by(handles, "handle", name="n_posts")
    ranked = top_k(counts, [F.col("n_posts").desc(), F.col("handle").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "handle", "n_posts")


def mention_edges(dump_lines: DataFrame) -> DataFrame:
    """Distinct links ``a`` (lower-cased user) to ``b`` (mentioned handle)."""
    posts = user_posts(dump_lines)
    links = posts.select(
        F.lower(F.col("user")).alias("a"), F.explode(mentions_of(F.col("content"))).alias("b")
    )
    return links.where(F.col("a") != F.col("b")).distinct()


def mention_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of users and handles linked by mentions (size >= 2)."""
    comps = with_component_sizes(connected_components(mention_edges(tables.dump_lines(spark, folder))))
    return comps.where(F.col("component_size") >= 2).select("node", "component", "component_size")


def term_counts_per_hour(posts: DataFrame) -> DataFrame:
    """``hour_bucket, term, n``: term occurrences per hour label."""
    terms = posts.select("hour_bucket", F.explode(terms_of(F.col("content"))).alias("term"))
    return count_by(terms, "hour_bucket", "term")


def approx_top_terms_per_hour(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Frequent terms of each hour label: every term with at least
    ``min_share`` of the label's term occurrences, with its count.

    Counts are exact: the per-(label, term) aggregation is combined inside each
    task before the shuffle, so its cost follows the number of distinct terms.
    """
    counts = term_counts_per_hour(post_ops.valid_posts(tables.dump_lines(spark, folder)))
    totals = counts.groupBy("hour_bucket").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("n"))
    return (
        join_by_node(counts, totals, "hour_bucket", "term")
        .where(F.col("n") >= F.col("total") * F.lit(min_share))
        .select("hour_bucket", "term", F.col("n").cast("double").alias("n_est"))
    )


def distinctive_terms(posts: DataFrame, min_posts: int = 20, min_lift: float = 2) -> DataFrame:
    """``hour_bucket, term, n_posts, lift`` of the terms that mark an hour label.

    ``lift`` is the share of the label's posts that have the term, divided by
    the share of all posts that have it. A post also counts under the null term,
    which gives the number of posts in the same pass. The threshold is compared
    in whole numbers, so a lift of exactly ``min_lift`` counts.
    """
    terms = F.array_append(F.array_distinct(terms_of(F.col("content"))), F.lit(None).cast("string"))
    counts = stored(count_by(posts.select("hour_bucket", F.explode(terms).alias("term")), "hour_bucket", "term", name="n_posts"))
    hours = counts.where("term is null").select("hour_bucket", F.col("n_posts").alias("hour_posts"))
    n_all = F.lit(hours.agg(F.sum("hour_posts")).first()[0] or 0)
    found = counts.where("term is not null")
    per_term = found.groupBy("term").agg(F.sum("n_posts").alias("term_posts"))
    # Few terms of an hour reach min_posts, so only those meet the other counts.
    joined = found.where(F.col("n_posts") >= min_posts).join(per_term, "term").join(hours, "hour_bucket")
    n, term, hour, every = (c.cast("decimal(17,0)") for c in (F.col("n_posts"), F.col("term_posts"), F.col("hour_posts"), n_all))
    lift = F.col("n_posts").cast("double") * n_all / (F.col("hour_posts").cast("double") * F.col("term_posts"))
    return joined.where(n * every >= term * hour * F.lit(Decimal(str(min_lift)))).select("hour_bucket", "term", "n_posts", lift.alias("lift"))


def distinctive_terms_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Terms at least twice as common in an hour's posts as in all posts."""
    return distinctive_terms(post_ops.valid_posts(tables.dump_lines(spark, folder)))


def approx_post_length_quantiles_per_hour(
    spark: SparkSession, folder: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of content length (code points)
    per hour label, with exact post counts.

    ``percentile_approx`` keeps a bounded summary per label; its rank error is
    at most 1/accuracy and it always returns a length that occurs.
    """
    posts = post_ops.valid_posts(tables.dump_lines(spark, folder))
    q = F.percentile_approx(F.length("content"), [0.5, 0.9], accuracy)
    return (
        posts.groupBy("hour_bucket")
        .agg(F.count(F.lit(1)).alias("n_posts"), q.alias("q"))
        .select(
            "hour_bucket", "n_posts",
            F.col("q")[0].cast("int").alias("p50_est"),
            F.col("q")[1].cast("int").alias("p90_est"),
        )
    )


def approx_distinct_posts_per_hour(spark: SparkSession, folder: str, lg_nom_entries: int = 16) -> DataFrame:
    """Distinct valid posts per hour label from one pass of theta sketches
    over post-identity digests (exact below 2^lg_nom_entries posts)."""
    posts = post_ops.valid_posts(tables.dump_lines(spark, folder))
    return posts.groupBy("hour_bucket").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(post_identity(), lg_nom_entries))
        .cast("double")
        .alias("n_est")
    )


def keyword_cooccurring_terms(
    spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD, k: int = 10
) -> DataFrame:
    """The k terms found in the most keyword posts of each hour label, leaving
    out terms that contain the keyword."""
    kw = F.lower(F.lit(keyword))
    posts = post_ops.valid_posts(tables.dump_lines(spark, folder)).where(
        contains_keyword(F.col("content"), keyword)
    )
    terms = posts.select(
        "hour_bucket",
        F.explode(F.array_distinct(terms_of(F.col("content")))).alias("term"),
    ).where(~F.contains(F.col("term"), kw))
    counts = count_by(terms, "hour_bucket", "term", name="n_posts")
    ranked = top_k_per_group(
        counts, ["hour_bucket"], [F.col("n_posts").desc(), F.col("term").asc()], k, salt_cols=["term"]
    )
    return ranked.select("hour_bucket", F.col("rank").cast("int").alias("rank"), "term", "n_posts")
