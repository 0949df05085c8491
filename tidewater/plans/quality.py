"""Monitoring jobs for the telemetry feed: arrival lag per gateway, silent periods and threshold runs per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET, Agg, running, with_buckets
from tidewater.operators.windows import us, utc_day
from tidewater.session import written
from tidewater.sources.tables import READING_IDENTITY, read_table


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late readings arrive, per gateway and UTC day of arrival: the basis for choosing a watermark bound.

    lag = proctime - rowtime in milliseconds (negative when the sensor clock is
    ahead). Buckets: under 1 s, under 1 minute, under 1 hour, and later.
    """
    r = read_table(spark, base, "sensor_readings").where(F.col("rowtime").isNotNull())
    lag = F.expr("(unix_micros(proctime) - unix_micros(rowtime)) div 1000")
    staged = r.select("gateway", utc_day(F.col("proctime")).alias("day"), lag.alias("lag_ms"))
    def below(ms: int):
        return F.count(F.when(F.col("lag_ms") < ms, F.lit(1)))

    return staged.groupBy("gateway", "day").agg(
        F.count(F.lit(1)).alias("n"),
        below(1_000).alias("under_1s"),
        below(60_000).alias("under_1min"),
        below(3_600_000).alias("under_1h"),
        F.count(F.when(F.col("lag_ms") >= 3_600_000, F.lit(1))).alias("over_1h"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"),
    )


LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (SELECT gateway, CAST(proctime AT TIME ZONE 'UTC' AS DATE) AS day,
                  (epoch_us(proctime) - epoch_us(rowtime)) // 1000 AS lag_ms
           FROM sensor_readings WHERE rowtime IS NOT NULL)
SELECT gateway, day, count(*) AS n, count(*) FILTER (WHERE lag_ms < 1000) AS under_1s,
       count(*) FILTER (WHERE lag_ms < 60000) AS under_1min, count(*) FILTER (WHERE lag_ms < 3600000) AS under_1h,
       count(*) FILTER (WHERE lag_ms >= 3600000) AS over_1h, max(lag_ms) AS max_lag_ms, avg(lag_ms) AS avg_lag_ms
FROM r GROUP BY ALL
"""


def sensor_silence_gaps(spark: SparkSession, base: str, min_gap_us: int = us(10, "min")) -> DataFrame:
    """Per sensor, every silent period longer than ``min_gap`` between consecutive event times.

    The previous event time of each reading comes from an ordered scan, so a
    sensor with a large share of the rows is still split over many tasks.
    """
    r = read_table(spark, base, "sensor_readings").where(F.col("rowtime").isNotNull()).select("id", "rowtime")
    prev = running(r, ["id"], [F.col("rowtime")], "rowtime", [Agg("_prev", "max", F.col("rowtime"))],
                   include_current=False, peers_col="rowtime")
    gap_us = F.unix_micros("rowtime") - F.unix_micros("_prev")
    gaps = prev.where(F.col("_prev").isNotNull() & (gap_us > F.lit(min_gap_us).cast("long")))
    return gaps.select(
        "id", F.col("_prev").alias("gap_start"), F.col("rowtime").alias("gap_end"),
        (gap_us / F.lit(1_000_000.0)).alias("gap_s"),
    ).distinct()


SENSOR_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT id, rowtime FROM sensor_readings WHERE rowtime IS NOT NULL),
g AS (SELECT id, lag(rowtime) OVER (PARTITION BY id ORDER BY rowtime) AS gap_start, rowtime AS gap_end FROM t)
SELECT id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_s
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 600000000
"""


def sensor_above_threshold_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, maximal runs of consecutive readings above the sensor's threshold.

    Readings are deduplicated (relays and repeats count once), must have a
    valid var2 (not null, not the -9999 sentinel) and a listed threshold, and
    are ordered by event time. A run is a maximal stretch of consecutive such
    readings with var2 > threshold. Two ordered scans (previous reading's
    state, then the start of the current run) keep a busy sensor spread over
    many tasks.
    """
    r = read_table(spark, base, "sensor_readings").where(
        F.col("rowtime").isNotNull() & F.col("var2").isNotNull() & (F.col("var2") != -9999.0)
    ).select(*READING_IDENTITY).distinct()
    sites = read_table(spark, base, "sensor_sites").where(F.col("threshold").isNotNull()).select("id", "threshold")
    judged = r.join(sites, "id", "inner").withColumn("_above", F.col("var2") > F.col("threshold"))
    order = [F.col(c) for c in ("rowtime", "var1", "var2", "var3", "flag")]
    staged = with_buckets(judged, "rowtime")
    prev = running(staged, ["id"], order, "rowtime",
                   [Agg("_prev", "max", F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], F.col("_above").alias("a")))],
                   include_current=False)
    starts = prev.withColumn("_start", F.col("_above") & F.coalesce(~F.col("_prev.a"), F.lit(True)))
    runs = running(written(starts), ["id"], order, "rowtime",
                   [Agg("_run", "max", F.when(F.col("_start"), F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])))])
    above = runs.where(F.col("_above")).drop(BUCKET)
    # The whole first reading names a run: two runs can start at the same instant.
    summed = above.groupBy("id", "_run").agg(
        F.max("rowtime").alias("run_end"), F.count(F.lit(1)).alias("readings"), F.max("var2").alias("max_var2")
    )
    return summed.select("id", F.col("_run.o0").alias("run_start"), "run_end", "readings", "max_var2")


SENSOR_ABOVE_THRESHOLD_RUNS_SQL = """
WITH d AS (SELECT DISTINCT id, rowtime, var1, var2, var3, flag FROM sensor_readings
           WHERE rowtime IS NOT NULL AND var2 IS NOT NULL AND var2 <> -9999),
j AS (SELECT d.*, d.var2 > s.threshold AS above FROM d JOIN sensor_sites s ON d.id = s.id WHERE s.threshold IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rowtime, var1 NULLS FIRST, var2 NULLS FIRST, var3 NULLS FIRST,
                                   flag NULLS FIRST) AS k FROM j),
g AS (SELECT *, k - row_number() OVER (PARTITION BY id, above ORDER BY k) AS grp FROM o)
SELECT id, min(rowtime) AS run_start, max(rowtime) AS run_end, count(*) AS readings, max(var2) AS max_var2
FROM g WHERE above GROUP BY id, grp
"""
