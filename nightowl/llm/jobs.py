"""The text-preparation jobs over a folder's tables, one function of
``(spark, folder)`` each. Every job reads whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightowl.llm.byte_pairs import encoding_digests
from nightowl.llm.centroids import cluster_vectors
from nightowl.llm.contamination import find_leaks
from nightowl.llm.divergence import source_divergence
from nightowl.llm.fluency import score_fluency
from nightowl.llm.languages import identify_languages, train_language_model
from nightowl.llm.licenses import scan_licenses
from nightowl.llm.main_text import extract_main_text
from nightowl.llm.near_duplicates import near_duplicate_groups
from nightowl.llm.packing import pack_documents
from nightowl.llm.repeats import remove_repeated_passages
from nightowl.sources.tables import read_table


def default_tokenizer() -> str:
    """The word-end BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: the language of every document.

    A fifth of the documents (``held_out``, by a checksum of the id) is never
    learned from, so their ``lang`` measures the accuracy.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_language_model(docs, ~held_out)
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: every
    document's place in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer(), capacity=4096, end_id=1)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: every document
    without passages of 50 bytes or more that stand in an earlier document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, length=50, keep_text=False)


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_words, log_score, word_score``: how expected each document's
    words are after the two words before them, judged by all other documents."""
    return score_fluency(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, group_id``: documents whose runs of five words are alike by 0.8
    or more share the smallest ``doc_id`` of their group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), similarity=0.8)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, item_id, cosine, overlap, answer_overlap``: documents that hold
    a benchmark item, word by word or reworded."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``:
    licences that documents name by phrase (``base``) or grant by a notice."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    at, named = F.col("places.at"), F.col("places.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("notice_labels"))), ",").alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every web page."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every document as token
    ids and decoded again, as digests to compare with another tokenizer's."""
    return encoding_digests(read_table(spark, folder, "documents"), default_tokenizer())


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source's words differ
    from those of the language's other sources, and the words that set it apart."""
    return source_divergence(read_table(spark, folder, "documents"), least_docs=3, most_terms=200)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``:
    the nearest of 40 centroids for every embedding of 64 finite components."""
    return cluster_vectors(read_table(spark, folder, "embeddings"), clusters=40, rounds=5)
