"""Time-based joins between readings, device events and the calibration feed.

Window sizes and bounds suit readings that arrive every few hundred
milliseconds per sensor: 1 s windows, 200 ms slides, -200/+100 ms bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import asof_latest, interval_join, may_share_session, window_pairs_sliding, window_pairs_tumbling
from tidewater.operators.windows import session_starts, us
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table

READING_SIDE = ["id", "rowtime", "proctime", "gateway", "var1"]


def _two(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    r = read_table(spark, base, "sensor_readings").where(F.col("rowtime").isNotNull()).select(*READING_SIDE)
    e = read_table(spark, base, "pattern_events").select("device_id", "event_id", F.col("ts").alias("event_ts"))
    return r, e


def reading_event_tumbling_join(spark: SparkSession, base: str, size_us: int = us(1, "s")) -> DataFrame:
    """Readings and events of the same sensor in the same 1 s tumbling window."""
    r, e = _two(spark, base)
    j = window_pairs_tumbling(r, e, "id", "device_id", "rowtime", "event_ts", size_us)
    return j.select("id", "window_start", "rowtime", "proctime", "gateway", "var1", "event_id", "event_ts")


READING_EVENT_TUMBLING_JOIN_SQL = """
SELECT r.id, (make_timestamp((epoch_us(r.rowtime) // 1000000) * 1000000) AT TIME ZONE 'UTC') AS window_start, r.rowtime, r.proctime,
       r.gateway, r.var1, e.event_id, e.ts AS event_ts
FROM sensor_readings r JOIN pattern_events e
  ON r.id = e.device_id AND epoch_us(r.rowtime) // 1000000 = epoch_us(e.ts) // 1000000
WHERE r.rowtime IS NOT NULL
"""


def reading_event_sliding_join(spark: SparkSession, base: str, size_us: int = us(1, "s"),
                               slide_us: int = us(200, "ms")) -> DataFrame:
    """Readings and events of the same sensor, once for every 1 s window (sliding 200 ms) holding both."""
    r, e = _two(spark, base)
    j = window_pairs_sliding(r, e, "id", "device_id", "rowtime", "event_ts", size_us, slide_us)
    return j.select("id", "window_start", "rowtime", "proctime", "gateway", "var1", "event_id", "event_ts")


READING_EVENT_SLIDING_JOIN_SQL = """
WITH r AS (SELECT *, epoch_us(rowtime) // 200000 - k AS w FROM sensor_readings, range(5) t(k) WHERE rowtime IS NOT NULL),
e AS (SELECT *, epoch_us(ts) // 200000 - k AS w FROM pattern_events, range(5) t(k))
SELECT r.id, (make_timestamp(r.w * 200000) AT TIME ZONE 'UTC') AS window_start, r.rowtime, r.proctime, r.gateway, r.var1,
       e.event_id, e.ts AS event_ts
FROM r JOIN e ON r.id = e.device_id AND r.w = e.w
"""


def reading_event_interval_join(spark: SparkSession, base: str, lower_us: int = -us(200, "ms"),
                                upper_us: int = us(100, "ms")) -> DataFrame:
    """Each reading with the same sensor's events from 200 ms before to 100 ms after it (bounds included)."""
    r, e = _two(spark, base)
    j = interval_join(r, e, "id", "device_id", "rowtime", "event_ts", lower_us, upper_us)
    label = F.concat(F.col("var1").cast("string"), F.lit(":"), F.col("event_id").cast("string"))
    return j.select("id", "rowtime", "proctime", "gateway", "var1", "event_id", "event_ts", label.alias("label"))


READING_EVENT_INTERVAL_JOIN_SQL = """
SELECT r.id, r.rowtime, r.proctime, r.gateway, r.var1, e.event_id, e.ts AS event_ts,
       CAST(r.var1 AS VARCHAR) || ':' || CAST(e.event_id AS VARCHAR) AS label
FROM sensor_readings r JOIN pattern_events e ON r.id = e.device_id
 AND epoch_us(e.ts) BETWEEN epoch_us(r.rowtime) - 200000 AND epoch_us(r.rowtime) + 100000
WHERE r.rowtime IS NOT NULL
"""


def reading_event_session_join(spark: SparkSession, base: str, gap_us: int = us(10, "ms")) -> DataFrame:
    """Readings and events of the same sensor in one session (10 ms gap) formed over both inputs together."""
    r, e = _two(spark, base)
    both = r.withColumns({"t": F.col("rowtime"), "is_event": F.lit(False)}).unionByName(
        e.select(F.col("device_id").alias("id"), "event_id", F.col("event_ts").alias("t"), F.lit(True).alias("is_event")),
        allowMissingColumns=True)
    # Both are read several times below, so they are written once to the shared folder.
    shared_dir(spark)
    near = may_share_session(both, "id", "t", "is_event", gap_us).checkpoint()
    labelled = session_starts(near, ["id"], "t", F.lit(gap_us).cast("long")).checkpoint()
    sessions = labelled.groupBy("id", "session_start").agg(F.timestamp_micros(F.max("_span_end")).alias("session_end"))
    rs = labelled.where(~F.col("is_event")).select("id", "session_start", "rowtime", "proctime", "gateway", "var1")
    es = labelled.where("is_event").select("id", "session_start", "event_id")
    pairs = rs.join(es, ["id", "session_start"]).join(sessions, ["id", "session_start"])
    return pairs.select("id", "session_start", "session_end", "rowtime", "proctime", "gateway", "var1", "event_id")


READING_EVENT_SESSION_JOIN_SQL = """
WITH t AS (SELECT DISTINCT id, epoch_us(rowtime) AS t FROM sensor_readings WHERE rowtime IS NOT NULL
           UNION SELECT device_id, epoch_us(ts) FROM pattern_events),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 10000 THEN t END AS st
      FROM t WINDOW w AS (PARTITION BY id ORDER BY t)),
s AS (SELECT id, t, max(st) OVER (PARTITION BY id ORDER BY t) AS ss FROM g),
b AS (SELECT id, ss, max(t) + 10000 AS se FROM s GROUP BY ALL)
SELECT r.id, (make_timestamp(s1.ss) AT TIME ZONE 'UTC') AS session_start, (make_timestamp(b.se) AT TIME ZONE 'UTC') AS session_end, r.rowtime, r.proctime,
       r.gateway, r.var1, e.event_id
FROM sensor_readings r JOIN s s1 ON r.id = s1.id AND epoch_us(r.rowtime) = s1.t
JOIN pattern_events e ON e.device_id = r.id
JOIN s s2 ON e.device_id = s2.id AND epoch_us(e.ts) = s2.t AND s2.ss = s1.ss
JOIN b ON b.id = r.id AND b.ss = s1.ss
"""


def reading_latest_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with the latest calibration offset in force at its event time (0 before any)."""
    r = read_table(spark, base, "sensor_readings").select("id", "gateway", "rowtime", "proctime", "var1")
    cal = read_table(spark, base, "calibration_changes")
    j = asof_latest(r, cal, [], [], "rowtime", "ts", ["change_id"], ["cal_offset"])
    offset = F.when(F.col("rowtime").isNotNull(), F.coalesce(F.col("cal_offset"), F.lit(0)))
    out = j.withColumn("cal_offset", offset.cast("int"))
    return out.select("id", "gateway", "rowtime", "proctime", "var1", "cal_offset",
                      (F.col("var1") + F.col("cal_offset")).alias("calibrated"))


READING_LATEST_CALIBRATION_SQL = """
WITH c AS (SELECT ts, arg_max(cal_offset, change_id) AS cal_offset FROM calibration_changes GROUP BY ts),
j AS (SELECT r.*, CASE WHEN r.rowtime IS NULL THEN NULL ELSE
        coalesce((SELECT arg_max(c.cal_offset, c.ts) FROM c WHERE c.ts <= r.rowtime), 0) END AS cal_offset
      FROM sensor_readings r)
SELECT id, gateway, rowtime, proctime, var1, CAST(cal_offset AS INTEGER) AS cal_offset, var1 + cal_offset AS calibrated FROM j
"""
