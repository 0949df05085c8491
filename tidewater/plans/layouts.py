"""Readings laid out for downstream readers: sorted, hashed, ranged, rebalanced, rule-placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.layout import by_hash, by_range, by_rule, clustered_sorted, hash_part, round_robin, tasks_for
from tidewater.operators.scan import Agg, running
from tidewater.sources.tables import READING_COLUMNS, read_table


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings").select(*READING_COLUMNS)


def export_order() -> list:
    """Newest event first (nulls last), then id, proctime and gateway."""
    rest = ["id", "proctime", "gateway", "var1", "var2", "var3", "flag"]
    return [F.col("rowtime").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def readings_sorted_export(spark: SparkSession, base: str) -> DataFrame:
    """All readings in one total order, newest first, with their 1-based position.

    Positions come from an ordered scan over quantile ranges of the sort key,
    not from a window over the whole table. ``sinks.write_sorted`` writes the
    files in that order.
    """
    r = _readings(spark, base)
    key = F.coalesce(-F.unix_micros("rowtime"), F.lit((1 << 62)).cast("long"))
    staged = r.withColumn("_key", key)
    order = [F.col("_key")] + export_order()[1:]
    out = running(staged, [], order, "_key", [Agg("pos", "count", F.lit(1))])
    return out.select(*READING_COLUMNS, "pos")


READINGS_SORTED_EXPORT_SQL = """
SELECT id, gateway, var1, var2, var3, flag, rowtime, proctime,
       row_number() OVER (ORDER BY rowtime DESC NULLS LAST, id NULLS FIRST, proctime NULLS FIRST, gateway NULLS FIRST,
                          var1 NULLS FIRST, var2 NULLS FIRST, var3 NULLS FIRST, flag NULLS FIRST) AS pos
FROM sensor_readings
"""


def readings_sorted_within_partitions(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Readings clustered by sensor into partitions, each sorted by (id, rowtime), without a total order.

    There are 16 partitions, or more where they would get over a million rows each.
    """
    r = _readings(spark, base)
    order = [F.col("id"), F.col("rowtime").asc_nulls_first(), F.col("proctime"), F.col("gateway")]
    return clustered_sorted(r, "id", order, partitions or tasks_for(r, 16))


def readings_hash_layout(spark: SparkSession, base: str, partitions: int = 64) -> DataFrame:
    """Readings in 64 partitions; all rows of a sensor share one, chosen by the id alone."""
    return by_hash(_readings(spark, base), "id", partitions)


def readings_range_layout(spark: SparkSession, base: str, partitions: int = 16) -> DataFrame:
    """Readings in 16 partitions of ordered, non-overlapping event-time ranges (nulls in the first)."""
    return by_range(_readings(spark, base), "rowtime", partitions)


def readings_rebalance(spark: SparkSession, base: str, partitions: int = 32) -> DataFrame:
    """Readings dealt evenly over 32 partitions regardless of sensor."""
    return round_robin(_readings(spark, base), partitions)


def readings_custom_partition(spark: SparkSession, base: str, partitions: int = 8) -> DataFrame:
    """Readings placed by a rule: ids containing 'x' go to partition 0, other ids to 1..7 by a hash of the id."""
    rule = F.when(F.col("id").contains("x"), F.lit(0)).otherwise(F.lit(1) + hash_part(F.col("id"), partitions - 1))
    return by_rule(_readings(spark, base), rule, partitions)
