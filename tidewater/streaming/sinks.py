"""Idempotent streaming sinks built on ``foreachBatch``.

Each micro-batch writes into its own folder ``_batch=<id>`` with overwrite,
so a batch replayed after a failure replaces its earlier output instead of
adding to it. A versioned change log is read back as the current table by
keeping the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "_batch"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def versioned_log(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch's changed rows as a new version."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        write_batch(rows, path, batch_id)

    return sink


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All versions written so far, with the ``_batch`` number of each."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} long")
    return reader.parquet(path)


def current_table(log: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The latest version of each key (highest batch, then the given order within a batch)."""
    ranking = [F.col(BATCH).desc()] + [F.col(c).desc() for c in (order or [])]
    w = Window.partitionBy(*keys).orderBy(*ranking)
    latest = log.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1)
    return latest.drop("_v", BATCH)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The rows written under ``path`` so far, or None before the first batch has written any."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
