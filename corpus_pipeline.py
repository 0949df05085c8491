"""A corpus pipeline: raw documents in, a deduplicated, mixed and tokenized training set out.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written
and read again before the next stage; sf_dir is the folder of the raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, hyperminhash, language_filters, mixing, repeated_spans
from tidewater.session import run_dir
from tidewater.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
LEAST_SCORE = 0.2
BATCH_BYTES = "1m"


def bound_batches(spark: SparkSession) -> None:
    """Let Python tasks take texts by their size, not by their number, so that long ones need no more memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or hardly a known letter run.

    Null and empty texts go; repeated rows are judged each.
    """
    bound_batches(spark)
    filters = language_filters.fit(docs)
    judged = language_filters.identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), filters)
    return judged.where((F.col("lang_pred") != language_filters.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, 80 % in common.

    Null and blank texts are no copies of each other; of repeated rows one stays.
    """
    bound_batches(spark)
    groups = hyperminhash.near_duplicates(docs)
    kept = groups.where("kept").select("doc_id").distinct()
    # Rows with an id meet by plain equality, so that one shuffle of the texts serves both the join and the repeated rows.
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    blank = kept.where("doc_id is null").toDF("blank_id")
    nameless = docs.where("doc_id is null").join(blank, F.col("doc_id").eqNullSafe(F.col("blank_id")), "left_semi").dropDuplicates(["text"])
    return named.unionByName(nameless)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; n_chars follows the new text.

    Every row stays, with an empty text if all of it is repeated; a null text stays null.
    """
    bound_batches(spark)
    cut = repeated_spans.remove_repeats(docs).drop("n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weights 5, 2, 1 in turn; a document comes as often as the mix takes it.

    Documents without words take no part; a null source is a source of its own.
    """
    return mixing.mix(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked to decode to its text; a null or empty text has none."""
    bound_batches(spark)
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    coded = bpe.decode(bpe.encode(docs.select("doc_id", "source", "text"), vocabulary), vocabulary)
    return coded.select("doc_id", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of sf_dir; results between them lie in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
