"""Parquet tables of the sensor, click-log and payroll workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column order of each raw table as the jobs receive it.
READING_COLUMNS = ["id", "gateway", "var1", "var2", "var3", "flag", "rowtime", "proctime"]
# A reading's identity: a relay through another gateway repeats these fields.
READING_IDENTITY = ["id", "rowtime", "var1", "var2", "var3", "flag"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections push down into the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
