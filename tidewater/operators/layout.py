"""Data layout: hash, range, round-robin and rule-based partitioning, sorted exports.

Each function returns the rows placed in their partitions together with a
``part`` column naming the partition, so the layout can be checked and
written out one folder per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame, least: int | None = None, rows: int = ROWS_PER_TASK) -> int:
    """So many tasks that each gets about ``rows`` rows at most, and ``least`` (by default one per task slot) in any case."""
    return max(least or df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def hash_part(key: Column, n: int) -> Column:
    """A partition number in 0..n-1 that depends only on the key's value."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def by_hash(df: DataFrame, key: str, n: int) -> DataFrame:
    """All rows of a key in one of ``n`` partitions (partition index = ``part``)."""
    staged = df.withColumn("part", hash_part(F.col(key), n))
    return staged.repartitionById(n, F.col("part"))


def by_rule(df: DataFrame, part: Column, n: int, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Rows placed by a user rule that computes the partition number.

    Where the ``n`` partitions would get more than ``rows`` rows on average, each is laid out in
    several pieces, so that no task has to take a whole one. A piece holds rows of one partition only.
    """
    pieces = -(-tasks_for(df, n, rows) // n)
    piece = F.pmod(F.xxhash64(*df.columns), F.lit(pieces)).cast("int")
    return df.withColumn("part", part.cast("int")).repartitionById(n * pieces, F.col("part") * pieces + piece)


def by_range(df: DataFrame, col: str, n: int) -> DataFrame:
    """``n`` partitions of ordered, non-overlapping ranges of ``col`` (sampled bounds; nulls first)."""
    return df.repartitionByRange(n, F.col(col).asc_nulls_first()).withColumn("part", F.spark_partition_id())


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Rows dealt evenly over ``n`` partitions regardless of any key (undoes skew)."""
    return df.repartition(n).withColumn("part", F.spark_partition_id())


def clustered_sorted(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """Rows of a key together, each partition sorted by ``order``, without a total order.

    ``pos`` is the 1-based position inside the partition, taken from the
    record counter of the task that writes the sorted partition.
    """
    placed = by_hash(df, key, n).sortWithinPartitions(*order)
    offset = F.col("part").cast("long") * F.lit(1 << 33).cast("long")
    return placed.withColumn("pos", F.monotonically_increasing_id() - offset + 1)
