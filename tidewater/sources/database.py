"""Reading tables from a relational database over JDBC, split into parallel id ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_by_id_ranges(
    spark: SparkSession,
    url: str,
    query: str,
    id_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Rows of ``query`` read in ``partitions`` parallel id ranges.

    Each task reads ``lower <= id < upper`` slices of the query's result (the
    first and last ranges are open-ended), so no row is lost or read twice
    whatever the bounds. ``query`` is wrapped as a derived table, for example
    ``SELECT id, name FROM staff``; the driver class comes from ``properties``.
    """
    return spark.read.jdbc(
        url=url,
        table=f"({query}) AS src",
        column=id_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write rows to a database table over JDBC."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})
