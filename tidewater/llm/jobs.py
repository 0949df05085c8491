"""Corpus jobs: each applies one operator to a whole table and returns a row per record.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, filter_audit, hyperminhash, language_filters, mixing, page_text, recurrent_lm, repeated_spans, sequence_packing, spot_signatures, vector_dedup
from tidewater.llm.batches import crc_share
from tidewater.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def mix_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    return mixing.plan_mix(read_table(spark, base_dir, "documents"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text that these decode to.

    Reads the tokenizer file from the folder that TOKENIZER_DIR names.
    """
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, vocabulary).drop("text"), vocabulary)
    return coded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % in common."""
    return hyperminhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, percent=85)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc_share(F.col("doc_id"), 3) == 1
    filters = language_filters.fit(docs.where(~held_out))
    return language_filters.identify(docs.select("doc_id", "text", held_out.alias("held_out")), filters).select("doc_id", "held_out", "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that another document, or the same one, has earlier."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeats(docs).select("doc_id", "n_removed", F.length("text").alias("n_chars"), "text")


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every document by a language model of four fifths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = crc_share(F.col("doc_id"), 5) == 1
    scored = recurrent_lm.score(docs.withColumn("held_out", held_out), docs.where(~held_out))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is 0.95 or more."""
    return vector_dedup.near_vectors(read_table(spark, base_dir, "embeddings"))


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and their likeness to an edited text and to the next document."""
    return spot_signatures.compare_with_edits(read_table(spark, base_dir, "documents"))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, forms, comments and the like."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    texts = page_text.extract(pages, page_text.train()).drop("html")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the pieces of all documents lie in training sequences of 4,096 tokens.

    Reads the tokenizer file from the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, base_dir, "documents")
    pieces = sequence_packing.cut_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return sequence_packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order they can run in."""
    return filter_audit.audit(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
