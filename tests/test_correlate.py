import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duck
from tidewater.operators.joins import window_pairs_sliding
from tidewater.plans import correlate as J

CASES = [
    (J.reading_event_tumbling_join, J.READING_EVENT_TUMBLING_JOIN_SQL),
    (J.reading_event_sliding_join, J.READING_EVENT_SLIDING_JOIN_SQL),
    (J.reading_event_interval_join, J.READING_EVENT_INTERVAL_JOIN_SQL),
    (J.reading_event_session_join, J.READING_EVENT_SESSION_JOIN_SQL),
    (J.reading_latest_calibration, J.READING_LATEST_CALIBRATION_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), duck(base), sql, tol=1e-9, what=job.__name__)


def test_rows_are_not_copied_to_their_windows_before_they_meet(spark, capsys):
    side = spark.createDataFrame([("a", t) for t in (0, 3, 9, 14)], "k string, t long").withColumn("ts", F.timestamp_micros("t"))
    left, right = side.select("k", F.col("ts").alias("lt")), side.select(F.col("k").alias("rk"), F.col("ts").alias("rt"))
    pairs = window_pairs_sliding(left, right, "k", "rk", "lt", "rt", 10, 2)
    got = sorted((r.l, r.r, r.w) for r in pairs.select(*[F.unix_micros(c).alias(n) for c, n in (("lt", "l"), ("rt", "r"), ("window_start", "w"))]).collect())
    times = (0, 3, 9, 14)
    assert got == sorted((a, b, w) for a in times for b in times for w in range(-10, 16, 2) if w <= min(a, b) and max(a, b) < w + 10)
    pairs.explain()
    plan = capsys.readouterr().out
    assert "_window" in plan[:plan.index("Join")]  # the plan lists its last step first


def test_only_rows_that_may_meet_are_put_into_sessions(spark, tmp_path, monkeypatch):
    hour, ms = 3_600_000_000, 1000
    # Made-up times: a chain through rows of either side, one over the edge of an hour, readings that repeat, and rows far from the other side.
    readings = [("a", 0), ("a", 10 * ms), ("a", 30 * ms), ("b", hour - 4 * ms), ("b", hour + 5 * ms), ("b", hour + 5 * ms),
                ("c", 7 * hour // 2), ("c", 7 * hour // 2), ("c", 9 * hour // 2), (None, hour // 2), ("d", None), ("e", -5 * ms)]
    events = [("a", 1, 20 * ms), ("a", 2, 40 * ms + 1), ("b", 3, hour - 14 * ms), ("c", 4, 5 * hour // 2), (None, 5, hour // 2), ("d", 6, None), ("e", 7, 5 * ms)]
    r = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(readings)], "id string, t long, var1 long")
    r.select("id", F.timestamp_micros("t").alias("rowtime"), F.timestamp_micros("t").alias("proctime"), F.lit("g").alias("gateway"), "var1").coalesce(1).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    e = spark.createDataFrame(events, "device_id string, event_id long, t long")
    e.select("device_id", "event_id", F.timestamp_micros("t").alias("ts")).coalesce(1).write.parquet(f"{tmp_path}/pattern_events.parquet")
    placed, whole = [], J.session_starts
    monkeypatch.setattr(J, "session_starts", lambda rows, *args: placed.append(rows.count()) or whole(rows, *args))
    joined = J.reading_event_session_join(spark, str(tmp_path))
    assert sorted((x.id, x.var1, x.event_id) for x in joined.collect()) == [
        ("a", 0, 1), ("a", 1, 1), ("a", 2, 1), ("b", 3, 3), ("b", 4, 3), ("b", 5, 3), ("e", 11, 7)]
    assert placed == [10]
