"""Writers: text lines, routed folders, sorted files, registered tables, CSV sinks, message topics.

Writers that produce files take the output folder as an argument; nothing is
written to a machine-local default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """One text line per row (``mode='overwrite'`` replaces an existing folder)."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def write_routes(df: DataFrame, path: str, route_col: str = "route", fmt: str = "parquet") -> None:
    """Each route to its own sub-folder ``route=<name>`` in a single pass over the data."""
    df.write.mode("overwrite").partitionBy(route_col).format(fmt).save(path)


def write_parts(df: DataFrame, path: str, part_col: str = "part") -> None:
    """One folder per layout partition (``part=<n>``), keeping the rows' placement."""
    df.write.mode("overwrite").partitionBy(part_col).parquet(path)


def write_sorted(df: DataFrame, path: str, order: list) -> None:
    """Rows in one total order; part files read in name order give that order."""
    df.orderBy(*order).write.mode("overwrite").parquet(path)


def write_per_partition(df: DataFrame, path: str) -> None:
    """One file per partition, each keeping its in-partition order."""
    df.write.mode("overwrite").parquet(path)


def register_csv_table(spark: SparkSession, name: str, schema_ddl: str, path: str, sep: str = ",") -> None:
    """A named, typed CSV table at ``path`` that later results are inserted into."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING csv OPTIONS (path '{path}', sep '{sep}', header 'false')"
    )


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    df.write.insertInto(name, overwrite=overwrite)


def write_clicks_csv(spark: SparkSession, clicks: DataFrame, path: str, table: str = "click_sink") -> None:
    """Write (user, cTime, url) as comma-delimited CSV through a registered table sink."""
    register_csv_table(spark, table, "user STRING, cTime TIMESTAMP, url STRING", path)
    insert_into(clicks.select("user", "cTime", "url"), table, overwrite=True)


def as_topic_messages(df: DataFrame, key_col: str = "msg_key", value_col: str = "value") -> DataFrame:
    """Key and value encoded as UTF-8 bytes, the shape the Kafka sink expects."""
    return df.select(F.encode(F.col(key_col), "UTF-8").alias("key"), F.encode(F.col(value_col), "UTF-8").alias("value"))


def publish_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed text messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    as_topic_messages(df).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def published_messages(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The keyed text messages that a Kafka topic holds now, as (msg_key, value)."""
    rows = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic).load()
    return rows.select(F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))


def unpublished(messages: DataFrame, published: DataFrame) -> DataFrame:
    """The messages that are not among the published ones, so that a job stopped while sending can run again."""
    same = messages["msg_key"].eqNullSafe(published["msg_key"]) & messages["value"].eqNullSafe(published["value"])
    return messages.join(published, same, "left_anti")


def write_table(df: DataFrame, name: str, path: str | None = None, mode: str = "append") -> None:
    """Land rows in a named table (at ``path`` when given, else in the session's warehouse)."""
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
