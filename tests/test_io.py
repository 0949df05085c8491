import os

from pyspark.sql import functions as F

from tidewater.sources import sinks
from tidewater.sources.files import parse_clicks, read_lines


def test_text_lines_round_trip(spark, tmp_path):
    # Made-up click lines for the test, including an unparsable one.
    lines = ["Ann,03/03/2025 10:00:00,./home", "Bob ,31/02/2025 10:00:00,./cart", "", "Cy,03/03/2025 10:01:00,./prod?id=1"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = str(tmp_path / "lines")
    sinks.write_lines(df, out)
    back = read_lines(spark, out).where(F.col("line") != "").select("line").collect()
    assert sorted(r.line for r in back) == sorted(x for x in lines if x)
    clicks, rejects = parse_clicks(read_lines(spark, out))
    assert sorted(r.user for r in clicks.collect()) == ["Ann", "Cy"]
    assert rejects.where(F.col("line") != "").count() == 1


def test_routes_written_in_one_pass(spark, tmp_path):
    df = spark.createDataFrame([(1, "even"), (2, "odd"), (3, "even")], "v int, route string")
    out = str(tmp_path / "routes")
    sinks.write_routes(df, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=even", "route=odd"]
    assert spark.read.parquet(f"{out}/route=even").count() == 2


def test_click_csv_sink_through_registered_table(spark, tmp_path):
    clicks = spark.createDataFrame([("Ann", "./home")], "user string, url string").withColumn(
        "cTime", F.to_timestamp(F.lit("2025-03-03 10:00:00")))
    out = str(tmp_path / "csv")
    sinks.write_clicks_csv(spark, clicks, out)
    back = spark.read.schema("user string, cTime timestamp, url string").csv(out).collect()
    assert [(r.user, r.url) for r in back] == [("Ann", "./home")]


def test_topic_messages_are_utf8_key_value(spark):
    df = spark.createDataFrame([("dev-1", "1,2,3")], "msg_key string, value string")
    row = sinks.as_topic_messages(df).collect()[0]
    assert bytes(row.key) == b"dev-1" and bytes(row.value) == b"1,2,3"


def test_parsed_times_are_utc_in_any_session_zone(spark):
    import datetime as dt
    # A made-up click line for the test.
    lines = spark.createDataFrame([("f", 1, "Ann,03/03/2025 10:00:00,./home")], "file_name string, line_no long, line string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = parse_clicks(lines)[0].select(F.unix_micros("cTime").alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2025, 3, 3, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_sorted_files_read_back_in_order(spark, tmp_path):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    out = str(tmp_path / "sorted")
    sinks.write_sorted(df, out, [F.col("v").desc()])
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    values = [r.v for f in files for r in spark.read.parquet(f"{out}/{f}").collect()]
    assert values == sorted(values, reverse=True) and len(values) == 5000


def test_parts_and_named_table(spark, tmp_path):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "v int, part int")
    out = str(tmp_path / "parts")
    sinks.write_parts(df, out)
    assert spark.read.parquet(f"{out}/part=1").count() == 2
    sinks.write_table(df, "landed_rows", path=str(tmp_path / "table"), mode="overwrite")
    assert spark.table("landed_rows").count() == 3
