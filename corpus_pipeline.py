"""A corpus from raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)``, works on
all that the step before it kept and returns documents with the columns it was
given; the last returns their places in training sequences. ``run`` writes every
step's result as Parquet below the shared folder and reads it for the next, so a
lost executor costs one step's tasks at most. A result goes once the next is written.

Run it with ``spark-submit corpus_pipeline.py FOLDER OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightowl.llm.contamination import find_leaks
from nightowl.llm.jobs import default_tokenizer
from nightowl.llm.languages import UNKNOWN, identify_languages, train_language_model
from nightowl.llm.near_duplicates import near_duplicate_groups
from nightowl.llm.packing import pack_documents
from nightowl.llm.repeats import remove_repeated_passages
from nightowl.session import fresh_dir, get_session, scratch_tables
from nightowl.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without letters."""
    model = train_language_model(docs)
    if model is None:
        # No document has a ``lang`` to learn from.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicate_groups(docs, similarity=0.8)
    return docs.join(groups.where("doc_id != group_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that stand in an earlier document, and
    drop documents of which nothing but white space is left."""
    found = remove_repeated_passages(docs, length=50)
    found = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return found.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(n_chars)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word by word or reworded."""
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_documents(docs, default_tokenizer(), capacity=4096, end_id=1)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; the packed result."""
    written = fresh_dir(spark, "corpus")
    _write_stages(spark, read_table(spark, folder, "documents"), folder, [stage for _, stage in STAGES], written)
    return spark.read.parquet(written)


def _write_stages(spark: SparkSession, docs: DataFrame, folder: str, stages: list, written: str) -> None:
    """Write what the last of ``stages`` returns; what the others wrote is removed as soon as it was read."""
    *before, last = stages
    with scratch_tables(spark):
        if before:
            between = fresh_dir(spark, "corpus")
            _write_stages(spark, docs, folder, before, between)
            docs = spark.read.parquet(between)
        last(spark, docs, folder).write.parquet(written)


if __name__ == "__main__":
    run(get_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
