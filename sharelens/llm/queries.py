"""The operators applied to the tables of a folder.

Every function takes (spark, folder) and returns one row for each row or
piece of its table, whole texts included.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.llm import (
    chat_format, decontamination, exact_dedup, filter_audit, importance_sampling, language_id, packing, pseudonyms,
    simhash_dedup, substring_dedup, token_counts, toxicity,
)
from sharelens.llm.common import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, its group's size and its text's digest."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its SimHash and the smallest id among its near copies."""
    return simhash_dedup.near_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a classifier learned from the folder's labels."""
    docs = read_table(spark, folder, "documents")
    return toxicity.classify(docs, read_table(spark, folder, "labels")).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents")
    return packing.pack(docs, tokenizer, with_ids=False).withColumnRenamed("id", "doc_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back; ``turns`` has conv_id, turn, role, text."""
    events = turns.select(
        "conv_id", F.col("turn").alias("message"), F.lit(0).alias("sequence"), F.lit("message").alias("kind"), "role", "text"
    )
    return chat_format.read_back(chat_format.format_chats(events))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language and the mixture behind it."""
    return language_id.identify(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether the quality sample keeps it."""
    docs = read_table(spark, folder, "documents")
    return importance_sampling.sample(docs, read_table(spark, folder, "labels")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many repeat an earlier document, and a digest of the rest."""
    return substring_dedup.remove_repeats(read_table(spark, folder, "documents")).drop("removed").withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, under the key in ``sharelens.pseudonym.key``.

    Without that setting every run has a key of its own that nobody knows:
    values stay linked within the run, and no pseudonym can be undone.
    """
    key = spark.conf.get("sharelens.pseudonym.key", None) or token_hex(32)
    return pseudonyms.replace_personal_data(read_table(spark, folder, "documents"), key.encode()).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = read_table(spark, folder, "documents")
    return decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer).withColumnRenamed("id", "doc_id")
