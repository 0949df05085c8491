"""Runners that write job results to their destinations; each takes the output path as an argument."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewater.plans import clicks, exports, layouts, patterns, readings, text, watermarks
from tidewater.sources import sinks


def export_word_counts(spark: SparkSession, base: str, path: str) -> None:
    """Word counts as ``(word,count)`` text lines, replacing an existing folder."""
    sinks.write_lines(text.word_count_text_export(spark, base), path, mode="overwrite")


def export_running_word_counts(spark: SparkSession, base: str, path: str) -> None:
    """Running word counts as ``(word,running_count)`` text lines."""
    sinks.write_lines(text.running_word_count_lines(spark, base), path)


def export_sensor_counts(spark: SparkSession, base: str, path: str) -> None:
    """Per-sensor counts as ``id<TAB>count`` text lines."""
    sinks.write_lines(readings.key_value_text_export(spark, base), path)


def export_parity_routes(spark: SparkSession, base: str, path: str) -> None:
    """Readings routed by var1 parity, one folder per route, written in one pass."""
    sinks.write_routes(readings.reading_route_split(spark, base), path)


def export_late_routes(spark: SparkSession, base: str, path: str) -> None:
    """Readings routed to on_time, late and too_late folders in one pass."""
    sinks.write_routes(watermarks.late_reading_routing(spark, base), path)


def export_hash_layout(spark: SparkSession, base: str, path: str) -> None:
    """Readings in 64 hash partitions, one folder per part."""
    sinks.write_parts(layouts.readings_hash_layout(spark, base), path)


def export_sorted_readings(spark: SparkSession, base: str, path: str) -> None:
    """All readings newest first; files read in name order give that order."""
    sinks.write_sorted(layouts.readings_sorted_export(spark, base), path, [F.col("pos")])


def export_sensor_clustered(spark: SparkSession, base: str, path: str) -> None:
    """Readings clustered by sensor, one file per partition, each sorted by (id, rowtime)."""
    sinks.write_per_partition(layouts.readings_sorted_within_partitions(spark, base), path)


def export_user_clicks_csv(spark: SparkSession, base: str, path: str, rejects_path: str, user: str = "Marisol") -> None:
    """One user's clicks as ','-delimited CSV through a registered table sink, and all lines that do not parse."""
    sinks.write_clicks_csv(spark, clicks.click_filter_to_csv(spark, base, user), path)
    clicks.clicks_and_rejects(spark, base)[1].write.mode("overwrite").parquet(rejects_path)


def land_export_csv(spark: SparkSession, base: str, path: str) -> dict[str, int]:
    """Write the typed export rows as a Parquet table; return how many lines were kept and dropped."""
    kept = exports.csv_dialect_ingest(spark, base)
    kept.write.mode("overwrite").parquet(path)
    return {"kept": spark.read.parquet(path).count(), "dropped": exports.csv_dialect_dropped(spark, base).count()}


def count_tab_tokens(spark: SparkSession, base: str) -> dict[str, int]:
    """How many tab-separated tokens were integers and how many were set aside."""
    return {"values": exports.tab_primitive_values(spark, base).count(),
            "rejected": exports.tab_rejected_tokens(spark, base).count()}


def land_alerts(spark: SparkSession, base: str, table: str, path: str) -> None:
    """Temperature alert matches landed as a named table."""
    sinks.write_table(patterns.temperature_alert_patterns(spark, base), table, path=path, mode="overwrite")


def publish_alerts(spark: SparkSession, base: str, servers: str, topic: str) -> None:
    """Publish temperature alerts to a Kafka topic, each once: what the topic holds already is not sent again."""
    alerts = patterns.alert_topic_publish(spark, base)
    sinks.publish_topic(sinks.unpublished(alerts, sinks.published_messages(spark, servers, topic)), servers, topic)
