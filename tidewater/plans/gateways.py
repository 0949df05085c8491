"""Set operations between the readings relayed by two gateways.

Rows compare on the reading's identity (id, rowtime, var1, var2, var3, flag),
with nulls equal to nulls, as Spark's set operators do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import READING_IDENTITY, read_table

FIRST, SECOND = "gw-north", "gw-south"


def _two(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    r = read_table(spark, base, "sensor_readings")
    a = r.where(F.col("gateway") == FIRST).select(*READING_IDENTITY)
    b = r.where(F.col("gateway") == SECOND).select(*READING_IDENTITY)
    return a, b


def gateway_union_all(spark: SparkSession, base: str) -> DataFrame:
    a, b = _two(spark, base)
    return a.unionAll(b)


def gateway_union_distinct(spark: SparkSession, base: str) -> DataFrame:
    a, b = _two(spark, base)
    return a.union(b).distinct()


def gateway_intersect(spark: SparkSession, base: str) -> DataFrame:
    a, b = _two(spark, base)
    return a.intersect(b)


def gateway_intersect_all(spark: SparkSession, base: str) -> DataFrame:
    a, b = _two(spark, base)
    return a.intersectAll(b)


def gateway_minus(spark: SparkSession, base: str) -> DataFrame:
    a, b = _two(spark, base)
    return a.subtract(b)


def gateway_minus_all(spark: SparkSession, base: str) -> DataFrame:
    a, b = _two(spark, base)
    return a.exceptAll(b)


def _set_sql(op: str) -> str:
    cols = ", ".join(READING_IDENTITY)
    return (f"SELECT {cols} FROM sensor_readings WHERE gateway = '{FIRST}' {op} "
            f"SELECT {cols} FROM sensor_readings WHERE gateway = '{SECOND}'")


GATEWAY_UNION_ALL_SQL = _set_sql("UNION ALL")
GATEWAY_UNION_DISTINCT_SQL = _set_sql("UNION")
GATEWAY_INTERSECT_SQL = _set_sql("INTERSECT")
GATEWAY_INTERSECT_ALL_SQL = _set_sql("INTERSECT ALL")
GATEWAY_MINUS_SQL = _set_sql("EXCEPT")
GATEWAY_MINUS_ALL_SQL = _set_sql("EXCEPT ALL")
