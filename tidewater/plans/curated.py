"""Clean readings and what they say: the curated table, settled hourly values and incident reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import asof_latest, attach
from tidewater.operators.windows import floor_time, us, utc_day
from tidewater.plans.patterns import TEMPERATURE_ALERT_PATTERNS_SQL, match_alerts
from tidewater.sources.tables import read_table

NO_VALUE = -9999.0
COPY_KEY = ["id", "rowtime", "var1", "var2", "var3"]


def _measured(spark: SparkSession, base: str) -> DataFrame:
    """Readings with flag 1."""
    return read_table(spark, base, "sensor_readings").where("flag = 1")


def _has_value() -> Column:
    return F.col("var2").isNotNull() & ~F.isnan("var2") & (F.col("var2") != NO_VALUE)


def curated_and_unusable(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Measured readings as (one row per reading, unusable rows with their ``reason``)."""
    known = read_table(spark, base, "sensor_sites").groupBy("id").agg(F.min("site").alias("site"), F.lit(True).alias("known"))
    rows = _measured(spark, base).join(known, "id", "left")
    reason = F.when(F.col("rowtime").isNull(), "no event time").when(~_has_value(), "no value").when(F.col("known").isNull(), "unknown sensor")
    judged = rows.withColumn("reason", reason).drop("known")
    readings = judged.where("reason is null").groupBy(*COPY_KEY).agg(
        F.min(F.struct("proctime", "gateway")).alias("first"), F.count(F.lit(1)).alias("copies"), F.min("site").alias("site"))
    changes = read_table(spark, base, "calibration_changes")
    calibrated = asof_latest(readings, changes, [], [], "rowtime", "ts", ["change_id"], ["cal_offset"])
    return calibrated.select(
        *COPY_KEY, F.col("first.gateway").alias("gateway"), F.col("first.proctime").alias("proctime"), "copies", "site",
        (F.col("var1") + F.coalesce("cal_offset", F.lit(0))).alias("calibrated"),
    ), judged.where("reason is not null").drop("site")


def readings_curated_load(spark: SparkSession, base: str) -> DataFrame:
    """Each measured reading once: its first copy, its site, and var1 corrected by the calibration then in force."""
    return curated_and_unusable(spark, base)[0]


def load_curated(spark: SparkSession, base: str, path: str, unusable_path: str) -> None:
    """Write the curated readings by UTC day of event time, and the unusable rows with reasons.

    Days present in the input replace those in the table, so loading the same input again adds nothing.
    """
    readings, unusable = curated_and_unusable(spark, base)
    by_day = readings.withColumn("day", utc_day(F.col("rowtime")))
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    unusable.write.mode("overwrite").parquet(unusable_path)


_VALUE_SQL = "flag = 1 AND rowtime IS NOT NULL AND var2 IS NOT NULL AND NOT isnan(var2) AND var2 <> -9999"

READINGS_CURATED_LOAD_SQL = f"""
WITH s AS (SELECT id, min(site) AS site FROM sensor_sites GROUP BY id),
g AS (SELECT id, rowtime, var1, var2, var3, arg_min(gateway, (proctime, gateway)) AS gateway, min(proctime) AS proctime,
             count(*) AS copies, min(site) AS site
      FROM sensor_readings JOIN s USING (id) WHERE {_VALUE_SQL} GROUP BY id, rowtime, var1, var2, var3)
SELECT *, var1 + coalesce((SELECT arg_max(cal_offset, (ts, change_id)) FROM calibration_changes WHERE ts <= g.rowtime), 0) AS calibrated
FROM g
"""


def sensor_settled_hourly(spark: SparkSession, base: str, too_old_us: int = us(15, "min"), too_far: float = 5.0) -> DataFrame:
    """Per sensor and hour, the mean of the readings close to the last one in time and value.

    Readings ``too_old_us`` or more before the hour's last one are evicted, then
    those whose value differs from it by ``too_far`` or more.
    """
    r = _measured(spark, base).where(F.col("rowtime").isNotNull() & _has_value()).select(
        "id", floor_time(F.col("rowtime"), us(1, "h")).alias("window_start"), "rowtime", "proctime", "var2")
    keys = ["id", "window_start"]
    rows = attach(r, r.groupBy(*keys).agg(F.max(F.struct("rowtime", "proctime", "var2")).alias("last")), keys)
    old = F.unix_micros("last.rowtime") - F.unix_micros("rowtime") >= F.lit(too_old_us).cast("long")
    far = ~old & (F.abs(F.col("var2") - F.col("last.var2")) >= too_far)
    return rows.groupBy(*keys).agg(
        F.max("last.rowtime").alias("last_time"), F.max("last.var2").alias("last_var2"),
        F.count_if(~old & ~far).alias("kept"), F.count_if(old).alias("too_old"), F.count_if(far).alias("too_far"),
        F.avg(F.when(~old & ~far, F.col("var2"))).alias("settled"),
    )


SENSOR_SETTLED_HOURLY_SQL = f"""
WITH r AS (SELECT id, rowtime, proctime, var2, epoch_us(rowtime) // 3600000000 AS h FROM sensor_readings WHERE {_VALUE_SQL}),
l AS (SELECT *, first_value(rowtime) OVER w AS lt, first_value(var2) OVER w AS lv
      FROM r WINDOW w AS (PARTITION BY id, h ORDER BY rowtime DESC, proctime DESC NULLS LAST, var2 DESC)),
j AS (SELECT *, epoch_us(lt) - epoch_us(rowtime) >= 900000000 AS old, abs(var2 - lv) >= 5 AS far FROM l)
SELECT id, (make_timestamp(h * 3600000000) AT TIME ZONE 'UTC') AS window_start, max(lt) AS last_time, max(lv) AS last_var2,
       count(*) FILTER (WHERE NOT old AND NOT far) AS kept, count(*) FILTER (WHERE old) AS too_old,
       count(*) FILTER (WHERE NOT old AND far) AS too_far, avg(var2) FILTER (WHERE NOT old AND NOT far) AS settled
FROM j GROUP BY id, h
"""


def sensor_incident_report(spark: SparkSession, base: str) -> DataFrame:
    """Temperature alerts that end with the same event, as one incident, with what the sensor measured meanwhile.

    Incidents meet readings by sensor and hour, so a busy sensor is spread over
    its hours. Copies of a reading count once.
    """
    events = read_table(spark, base, "pattern_events")
    alerts = match_alerts(events.withColumn("temp", F.when(~F.isnan("temp"), F.col("temp"))))
    incidents = alerts.groupBy("device_id", "end_id", "end_ts").agg(F.min("start_ts").alias("start_ts"), F.count(F.lit(1)).alias("alerts"))
    hour = us(1, "h")

    def hour_of(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / F.lit(hour).cast("long"))

    spans = incidents.select("device_id", "end_id", "start_ts", "end_ts", F.explode(F.sequence(hour_of("start_ts"), hour_of("end_ts"))).alias("hour"))
    readings = _measured(spark, base).where(F.col("rowtime").isNotNull() & _has_value()).select(*COPY_KEY).distinct()
    inside = readings.withColumns({"device_id": F.col("id"), "hour": hour_of("rowtime")}).join(spans, ["device_id", "hour"]).where(
        F.col("rowtime").between(F.col("start_ts"), F.col("end_ts")))
    measured = inside.groupBy("end_id").agg(F.count(F.lit(1)).alias("readings"), F.max("var2").alias("max_var2"), F.avg("var2").alias("avg_var2"))
    return incidents.join(measured, "end_id", "left").select(
        "device_id", "end_id", "start_ts", "end_ts", "alerts", F.coalesce("readings", F.lit(0)).alias("readings"), "max_var2", "avg_var2")


SENSOR_INCIDENT_REPORT_SQL = f"""
WITH i AS (SELECT device_id, end_id, min(start_ts) AS start_ts, end_ts, count(*) AS alerts
           FROM ({TEMPERATURE_ALERT_PATTERNS_SQL} AND NOT isnan(b.temp)) GROUP BY device_id, end_id, end_ts),
r AS (SELECT DISTINCT id, rowtime, var1, var2, var3 FROM sensor_readings WHERE {_VALUE_SQL})
SELECT i.device_id, i.end_id, i.start_ts, i.end_ts, i.alerts, count(r.id) AS readings, max(r.var2) AS max_var2, avg(r.var2) AS avg_var2
FROM i LEFT JOIN r ON r.id = i.device_id AND r.rowtime BETWEEN i.start_ts AND i.end_ts GROUP BY ALL
"""
