import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, rows_of_spark
from tidewater.plans import outputs as X
from tidewater.sources import sinks
from tidewater.plans import layouts, patterns, readings, text
from tidewater.sources import sinks


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def _lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_text_exports_round_trip(spark, base, tmp_path):
    X.export_word_counts(spark, base, str(tmp_path / "wc"))
    X.export_word_counts(spark, base, str(tmp_path / "wc"))  # a second run replaces the folder
    assert _lines(spark, str(tmp_path / "wc")) == sorted(r.line for r in text.word_count_text_export(spark, base).collect())
    X.export_sensor_counts(spark, base, str(tmp_path / "kv"))
    assert _lines(spark, str(tmp_path / "kv")) == sorted(r.line for r in readings.key_value_text_export(spark, base).collect())
    X.export_running_word_counts(spark, base, str(tmp_path / "run"))
    assert len(_lines(spark, str(tmp_path / "run"))) == text.file_running_word_count(spark, base).count()


def test_route_and_layout_exports(spark, base, tmp_path):
    X.export_parity_routes(spark, base, str(tmp_path / "routes"))
    even = spark.read.parquet(str(tmp_path / "routes" / "route=even"))
    assert even.where(F.pmod("var1", F.lit(2)) != 0).count() == 0
    X.export_late_routes(spark, base, str(tmp_path / "late"))
    assert {d for d in os.listdir(tmp_path / "late") if d.startswith("route=")} <= {"route=on_time", "route=late", "route=too_late"}
    X.export_hash_layout(spark, base, str(tmp_path / "hash"))
    parts = spark.read.parquet(str(tmp_path / "hash"))
    assert parts.groupBy("id").agg(F.countDistinct("part").alias("c")).where(F.col("c") > 1).count() == 0
    X.export_sorted_readings(spark, base, str(tmp_path / "sorted"))
    files = sorted(f for f in os.listdir(tmp_path / "sorted") if f.endswith(".parquet"))
    pos = [r.pos for f in files for r in spark.read.parquet(str(tmp_path / "sorted" / f)).select("pos").collect()]
    assert pos == sorted(pos) and len(pos) == layouts.readings_sorted_export(spark, base).count()
    X.export_sensor_clustered(spark, base, str(tmp_path / "clustered"))
    assert spark.read.parquet(str(tmp_path / "clustered")).count() == len(pos)


def test_landing_jobs(spark, base, tmp_path):
    counts = X.land_export_csv(spark, base, str(tmp_path / "export"))
    assert counts["kept"] > 0 and counts["dropped"] > 0
    tokens = X.count_tab_tokens(spark, base)
    assert tokens["values"] > 0 and tokens["rejected"] > 0
    X.land_alerts(spark, base, "alerts", str(tmp_path / "alerts"))
    assert_same_rows(rows_of_spark(spark.table("alerts")), rows_of_spark(patterns.temperature_alert_patterns(spark, base)))
    X.export_user_clicks_csv(spark, base, str(tmp_path / "clicks"), str(tmp_path / "rejects"))
    assert spark.read.parquet(str(tmp_path / "rejects")).columns == ["file_name", "line_no", "line"]
    back = spark.read.schema("user string, cTime timestamp, url string").csv(str(tmp_path / "clicks"))
    assert back.where(F.col("user") != "Marisol").count() == 0 and back.count() > 0


def test_alerts_sent_before_a_stop_are_not_sent_again(spark, base, tmp_path):
    topic = str(tmp_path / "topic")  # a folder that stands in for the topic
    alerts = patterns.alert_topic_publish(spark, base)
    ordered = sorted(rows_of_spark(alerts))
    spark.createDataFrame(ordered[: len(ordered) // 2], alerts.schema).write.parquet(topic)
    for _ in range(2):
        rest = sinks.unpublished(alerts, spark.read.parquet(topic)).collect()
        spark.createDataFrame(rest, alerts.schema).write.mode("append").parquet(topic)
    assert sorted(rows_of_spark(spark.read.parquet(topic))) == ordered
