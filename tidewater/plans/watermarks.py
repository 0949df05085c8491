"""Watermark audits and late-data routing over the readings in arrival order.

Spark's own watermark is one rule (highest event time seen minus a delay,
advanced between micro-batches). These jobs state, for every reading, the
watermark in force when it arrived under other strategies, and whether the
reading was late. Rows with equal proctime arrive together and see the same
watermark. Each audit is one unkeyed ordered scan over arrival time, split
into quantile buckets so no task holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running, with_buckets
from tidewater.operators.windows import floor_time, us
from tidewater.session import written
from tidewater.sources.tables import read_table


def _timed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings").where(F.col("rowtime").isNotNull())


def prior_max(df: DataFrame, value: Column, name: str, include_peers: bool = False) -> DataFrame:
    """Add ``name``: the max of ``value`` over rows that arrived strictly earlier (or also together)."""
    return running(
        df, [], [F.col("proctime")], "proctime", [Agg(name, "max", value)],
        include_current=include_peers, peers_col="proctime",
    )


def _shift(ts: Column, delta_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(delta_us).cast("long"))


def _late(wm: str) -> Column:
    return F.coalesce(F.col("rowtime") <= F.col(wm), F.lit(False))


def watermark_audit_bounded(spark: SparkSession, base: str, bound_us: int = us(10, "s")) -> DataFrame:
    """Bounded disorder: the watermark is the largest earlier event time minus the bound."""
    out = prior_max(_timed(spark, base), F.col("rowtime"), "_pm")
    out = out.withColumn("watermark", _shift(F.col("_pm"), -bound_us))
    return out.select("id", "gateway", "rowtime", "proctime", "watermark", _late("watermark").alias("is_late"))


def _audit_sql(wm_expr: str, extra: str = "") -> str:
    return f"""
WITH r AS (SELECT * FROM sensor_readings WHERE rowtime IS NOT NULL),
w AS (SELECT *, max(rowtime) OVER (ORDER BY epoch_us(proctime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
              max(CASE WHEN flag = 0 THEN rowtime END) OVER (ORDER BY epoch_us(proctime)
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm_marker,
              max(rowtime) OVER (ORDER BY epoch_us(proctime) RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rm
      FROM r)
SELECT id, gateway, rowtime, proctime{extra}, {wm_expr} AS watermark, coalesce(rowtime <= {wm_expr}, false) AS is_late
FROM w
"""


WATERMARK_AUDIT_BOUNDED_SQL = _audit_sql("(make_timestamp(epoch_us(pm) - 10000000) AT TIME ZONE 'UTC')")


def watermark_audit_periodic(spark: SparkSession, base: str, bound_us: int = us(1, "s")) -> DataFrame:
    """Periodic watermark of the running max minus one second; timestamps are raised to the running max."""
    staged = prior_max(with_buckets(_timed(spark, base), "proctime"), F.col("rowtime"), "_pm")
    staged = prior_max(written(staged), F.col("rowtime"), "clamped_ts", include_peers=True)
    out = staged.withColumn("watermark", _shift(F.col("_pm"), -bound_us))
    return out.select(
        "id", "gateway", "rowtime", "proctime", "clamped_ts", "watermark", _late("watermark").alias("is_late")
    )


WATERMARK_AUDIT_PERIODIC_SQL = _audit_sql("(make_timestamp(epoch_us(pm) - 1000000) AT TIME ZONE 'UTC')", ", rm AS clamped_ts")


def watermark_audit_punctuated(spark: SparkSession, base: str) -> DataFrame:
    """Punctuated watermark: only marker rows (flag 0) advance it, to their own event time."""
    out = prior_max(_timed(spark, base), F.when(F.col("flag") == 0, F.col("rowtime")), "watermark")
    return out.select("id", "gateway", "rowtime", "proctime", "watermark", _late("watermark").alias("is_late"))


WATERMARK_AUDIT_PUNCTUATED_SQL = _audit_sql("pm_marker")


def watermark_source_emitted(spark: SparkSession, base: str) -> DataFrame:
    """A source emitting ``rowtime - 1 ms`` after each record; the watermark is the largest emitted so far."""
    out = prior_max(_timed(spark, base), F.col("rowtime"), "_pm")
    out = out.withColumn("watermark", _shift(F.col("_pm"), -1000))
    return out.select("id", "gateway", "rowtime", "proctime", "watermark", _late("watermark").alias("is_late"))


WATERMARK_SOURCE_EMITTED_SQL = _audit_sql("(make_timestamp(epoch_us(pm) - 1000) AT TIME ZONE 'UTC')")


def ascending_order_violations(spark: SparkSession, base: str) -> DataFrame:
    """Readings that break the ascending event-time order an ascending-timestamp assigner assumes."""
    out = prior_max(_timed(spark, base), F.col("rowtime"), "prior_max")
    late = out.where(F.col("rowtime") < F.col("prior_max"))
    behind = F.expr("(unix_micros(prior_max) - unix_micros(rowtime)) div 1000")
    return late.select("id", "gateway", "rowtime", "proctime", "prior_max", behind.alias("behind"))


ASCENDING_ORDER_VIOLATIONS_SQL = """
WITH w AS (SELECT *, max(rowtime) OVER (ORDER BY epoch_us(proctime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
           FROM sensor_readings WHERE rowtime IS NOT NULL)
SELECT id, gateway, rowtime, proctime, prior_max, (epoch_us(prior_max) - epoch_us(rowtime)) // 1000 AS behind
FROM w WHERE rowtime < prior_max
"""


def late_reading_routing(
    spark: SparkSession, base: str, size_us: int = us(1, "min"), bound_us: int = us(10, "s"),
    lateness_us: int = us(1, "min"),
) -> DataFrame:
    """Route each reading to ``on_time``, ``late`` (within allowed lateness) or ``too_late``.

    ``sinks.write_routes`` writes each route to its own folder in one pass.
    """
    out = prior_max(_timed(spark, base), F.col("rowtime"), "_pm")
    wm = F.unix_micros("_pm") - F.lit(bound_us).cast("long")
    start = floor_time(F.col("rowtime"), size_us)
    last = F.unix_micros(start) + F.lit(size_us - 1000).cast("long")
    route = (
        F.when(wm.isNull() | (last > wm), "on_time")
        .when(last + F.lit(lateness_us).cast("long") > wm, "late")
        .otherwise("too_late")
    )
    return out.select("id", "gateway", "rowtime", "proctime", start.alias("window_start"), route.alias("route"))


LATE_READING_ROUTING_SQL = """
WITH w AS (SELECT *, epoch_us(max(rowtime) OVER (ORDER BY epoch_us(proctime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 10000000 AS wm,
                  (epoch_us(rowtime) // 60000000) * 60000000 AS ws
           FROM sensor_readings WHERE rowtime IS NOT NULL)
SELECT id, gateway, rowtime, proctime, (make_timestamp(ws) AT TIME ZONE 'UTC') AS window_start,
       CASE WHEN wm IS NULL OR ws + 59999000 > wm THEN 'on_time'
            WHEN ws + 59999000 + 60000000 > wm THEN 'late' ELSE 'too_late' END AS route
FROM w
"""


def bounded_watermark_window_sum(
    spark: SparkSession, base: str, size_us: int = us(10, "s"), bound_us: int = us(10, "s")
) -> DataFrame:
    """Sum var1 per sensor in 10 s event-time windows, dropping rows that arrive after their window closed.

    This is the exact batch form of a streaming window aggregation under a
    10 s bounded-disorder watermark (``streaming.windows`` runs the stream).
    """
    out = prior_max(_timed(spark, base), F.col("rowtime"), "_pm")
    start = floor_time(F.col("rowtime"), size_us)
    last = F.unix_micros(start) + F.lit(size_us - 1000).cast("long")
    wm = F.unix_micros("_pm") - F.lit(bound_us).cast("long")
    kept = out.where(wm.isNull() | (last > wm)).withColumn("window_start", start)
    agg = kept.groupBy("id", "window_start").agg(F.sum("var1").alias("var1_sum"), F.count(F.lit(1)).alias("kept"))
    return agg.select(
        "id", "window_start", _shift(F.col("window_start"), size_us).alias("window_end"), "var1_sum", "kept"
    )


BOUNDED_WATERMARK_WINDOW_SUM_SQL = """
WITH w AS (SELECT *, epoch_us(max(rowtime) OVER (ORDER BY epoch_us(proctime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 10000000 AS wm,
                  (epoch_us(rowtime) // 10000000) * 10000000 AS ws
           FROM sensor_readings WHERE rowtime IS NOT NULL)
SELECT id, (make_timestamp(ws) AT TIME ZONE 'UTC') AS window_start, (make_timestamp(ws + 10000000) AT TIME ZONE 'UTC') AS window_end,
       CAST(sum(var1) AS BIGINT) AS var1_sum, count(*) AS kept
FROM w WHERE wm IS NULL OR ws + 9999000 > wm GROUP BY id, ws
"""
