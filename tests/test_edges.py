"""Boundary cases of the operators, on small hand-built inputs (times in milliseconds)."""

from pyspark.sql import functions as F

from tidewater.operators.joins import interval_join
from tidewater.operators.scan import Agg, running
from tidewater.operators.windows import floor_time, session_starts, us
from tidewater.plans.patterns import next_event, number_events, with_successors


def _timed(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("ts", F.timestamp_millis("t"))


def test_window_edge_is_half_open(spark):
    df = _timed(spark, [(0,), (9,), (10,)], "t long")
    got = sorted((r.w, r.n) for r in df.groupBy(F.unix_millis(floor_time(F.col("ts"), us(10, "ms"))).alias("w"))
                 .count().withColumnRenamed("count", "n").collect())
    assert got == [(0, 2), (10, 1)]


def test_touching_sessions_and_dynamic_gap(spark):
    df = _timed(spark, [("a", 0), ("a", 10), ("a", 21)], "k string, t long")
    s = session_starts(df, ["k"], "ts", F.lit(us(10, "ms")).cast("long"), n_buckets=2)
    got = sorted((r.t, r.s) for r in s.select("t", F.unix_millis("session_start").alias("s")).collect())
    assert got == [(0, 0), (10, 0), (21, 21)]
    dyn = _timed(spark, [("a", 0, 100), ("a", 10, 5), ("a", 50, 5)], "k string, t long, g long")
    s2 = session_starts(dyn, ["k"], "ts", F.col("g") * F.lit(1000), n_buckets=2)
    agg = s2.groupBy("session_start").agg(F.max("_span_end").alias("end")).collect()
    assert len(agg) == 1 and agg[0].end == 100_000


def test_interval_bounds_are_inclusive(spark):
    left = _timed(spark, [("a", 10)], "k string, t long")
    right = _timed(spark, [("a", 7), ("a", 8), ("a", 11), ("a", 12)], "k2 string, t long").withColumnRenamed("ts", "rts")
    pairs = interval_join(left, right.withColumnRenamed("t", "rt"), "k", "k2", "ts", "rts", -us(2, "ms"), us(1, "ms"))
    assert sorted(r.rt for r in pairs.collect()) == [8, 11]


def test_range_and_rows_frames_differ_on_ties(spark):
    df = spark.createDataFrame([("a", 1, 1, 1), ("a", 1, 2, 2), ("a", 2, 3, 4)], "k string, t long, seq long, v long")
    rng = running(df, ["k"], [F.col("t")], "t", [Agg("s", "sum", F.col("v"))], peers_col="t", n_buckets=2)
    rows = running(df, ["k"], [F.col("t"), F.col("seq")], "t", [Agg("s", "sum", F.col("v"))], n_buckets=2)
    assert sorted(r.s for r in rng.collect()) == [3, 3, 7]
    assert sorted(r.s for r in rows.collect()) == [1, 3, 7]


def test_integer_average_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-3,), (-4,)], "v long")
    assert df.agg(F.expr("sum(v) div count(1)").alias("a")).first().a == -3


def test_strict_next_against_relaxed(spark):
    # Events A, X, B1, B2 of one device: a strict next after A is X (not a B); the first later B is B1.
    ev = spark.createDataFrame(
        [("d", 1, 1, "A"), ("d", 2, 2, "X"), ("d", 3, 3, "B"), ("d", 4, 4, "B")],
        "device_id string, event_id long, t long, name string",
    ).withColumn("ts", F.timestamp_millis("t"))
    nxt = next_event(ev, "_n", ["name", "event_id"])
    rel = next_event(ev, "_b", ["event_id"], F.col("name") == "B")
    a = nxt.where(F.col("name") == "A").first()
    b = rel.where(F.col("name") == "A").first()
    assert a._n["name"] == "X" and b._b["event_id"] == 3


def test_repeats_count_matches(spark):
    ev = spark.createDataFrame([("d", i, i) for i in range(1, 5)], "device_id string, event_id long, t long") \
        .withColumn("ts", F.timestamp_millis("t"))
    runs = with_successors(number_events(ev), 3, ["event_id"]).collect()
    exact = [r for r in runs if len(r.seq) == 4]
    ranged = sum(min(len(r.seq), 4) - 1 for r in runs if len(r.seq) >= 2)
    assert len(exact) == 1 and ranged == 6


def test_plain_decimal_has_no_exponent(spark):
    from tidewater.functions.text import plain_decimal
    values = [1000.0, 1529.23, -12.5, 1e7, 12345678.5, 0.0001, 0.0]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "v double")
           .select(plain_decimal(F.col("v")).alias("t")).collect()]
    assert got == ["1000.0", "1529.23", "-12.5", "10000000.0", "12345678.5", "0.0001", "0.0"]
