"""Jobs over the sensor readings: totals, event-time windows, sessions, enrichment.

Every job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
result in plain SQL over the raw tables; the tests check the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.orders import arrival_desc
from tidewater.operators.windows import floor_time, sessions, sliding_by_panes, us, utc_day
from tidewater.sources.tables import READING_COLUMNS, READING_IDENTITY, read_table


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


# --- plain aggregates -------------------------------------------------------

def sensor_group_totals(spark: SparkSession, base: str) -> DataFrame:
    """Row count and var1 total per sensor and gateway (partial aggregation before the shuffle)."""
    return _readings(spark, base).groupBy("id", "gateway").agg(
        F.count(F.lit(1)).alias("n"), F.sum("var1").alias("var1_sum")
    )


SENSOR_GROUP_TOTALS_SQL = """
SELECT id, gateway, count(*) AS n, CAST(sum(var1) AS BIGINT) AS var1_sum
FROM sensor_readings GROUP BY id, gateway
"""


def reading_global_sum(spark: SparkSession, base: str) -> DataFrame:
    """The whole table reduced to one row: rows, var1 total, first and last event time."""
    return _readings(spark, base).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("var1").alias("var1_sum"),
        F.min("rowtime").alias("first_rowtime"),
        F.max("rowtime").alias("last_rowtime"),
    )


READING_GLOBAL_SUM_SQL = """
SELECT count(*) AS n, CAST(sum(var1) AS BIGINT) AS var1_sum,
       min(rowtime) AS first_rowtime, max(rowtime) AS last_rowtime
FROM sensor_readings
"""


def reading_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct whole row once; nulls compare equal."""
    return _readings(spark, base).select(*READING_COLUMNS).distinct()


READING_DEDUP_SQL = """
SELECT DISTINCT id, gateway, var1, var2, var3, flag, rowtime, proctime FROM sensor_readings
"""


def busy_sensors_having(spark: SparkSession, base: str) -> DataFrame:
    """Sensors with at least five times the mean row count per sensor."""
    counts = _readings(spark, base).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    mean_n = counts.select(F.avg("n")).scalar()
    return counts.where(F.col("n") >= F.lit(5) * mean_n)


BUSY_SENSORS_HAVING_SQL = """
WITH c AS (SELECT id, count(*) AS n FROM sensor_readings GROUP BY id)
SELECT id, n FROM c WHERE n >= 5 * (SELECT avg(n) FROM c)
"""


def sensor_global_window(spark: SparkSession, base: str) -> DataFrame:
    """One window per sensor over all its rows, emitted once at the end of input."""
    return _readings(spark, base).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("var1").alias("var1_sum"),
        F.min("rowtime").alias("first_rowtime"),
        F.max("rowtime").alias("last_rowtime"),
    )


SENSOR_GLOBAL_WINDOW_SQL = """
SELECT id, count(*) AS n, CAST(sum(var1) AS BIGINT) AS var1_sum,
       min(rowtime) AS first_rowtime, max(rowtime) AS last_rowtime
FROM sensor_readings GROUP BY id
"""


def first_n_readings(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Any ``n`` readings; the limit is the feature."""
    return _readings(spark, base).select(*READING_COLUMNS).limit(n)


def key_value_text_export(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor row counts as ``id<TAB>count`` text lines (see ``sinks.write_lines``)."""
    counts = _readings(spark, base).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.concat_ws("\t", F.col("id"), F.col("n").cast("string")).alias("line"))


KEY_VALUE_TEXT_EXPORT_SQL = """
SELECT id || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM sensor_readings GROUP BY id
"""


def sensor_schema_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Declare the ingest schema: renamed, retyped fields with event and processing time marked.

    ``event_time`` carries a 10 s bounded-disorder watermark for downstream
    event-time windows (it takes effect when the input is a stream).
    """
    r = _readings(spark, base)
    mapped = r.select(
        F.col("id").cast("string").alias("sensor_id"),
        F.col("gateway").cast("string").alias("relay"),
        F.col("var1").cast("long").alias("counter"),
        F.col("var2").cast("double").alias("reading"),
        F.col("var3").cast("double").alias("humidity"),
        (F.col("flag") == 0).alias("is_marker"),
        F.col("rowtime").alias("event_time"),
        F.col("proctime").alias("ingest_time"),
    )
    return mapped.withWatermark("event_time", "10 seconds")


SENSOR_SCHEMA_MAPPING_SQL = """
SELECT id AS sensor_id, gateway AS relay, var1 AS counter, var2 AS reading, var3 AS humidity,
       flag = 0 AS is_marker, rowtime AS event_time, proctime AS ingest_time
FROM sensor_readings
"""


def reading_route_split(spark: SparkSession, base: str) -> DataFrame:
    """Tag each reading with a route by the parity of var1 (``even``, ``odd`` or ``none``).

    ``sinks.write_routes`` writes every route to its own folder in one pass.
    """
    r = _readings(spark, base).select(*READING_COLUMNS)
    route = (
        F.when(F.col("var1").isNull(), "none")
        .when(F.pmod(F.col("var1"), F.lit(2)) == 0, "even")
        .otherwise("odd")
    )
    return r.withColumn("route", route)


READING_ROUTE_SPLIT_SQL = """
SELECT id, gateway, var1, var2, var3, flag, rowtime, proctime,
       CASE WHEN var1 IS NULL THEN 'none' WHEN var1 % 2 = 0 THEN 'even' ELSE 'odd' END AS route
FROM sensor_readings
"""


def control_co_map(spark: SparkSession, base: str) -> DataFrame:
    """Two differently typed inputs mapped to one schema and unioned as a bag."""
    readings = _readings(spark, base).select(F.col("var1").cast("long").alias("n"), F.col("id").alias("label"))
    control = read_table(spark, base, "calibration_changes").select(
        F.col("cal_offset").cast("long").alias("n"), F.lit("default").alias("label")
    )
    return readings.unionByName(control)


CONTROL_CO_MAP_SQL = """
SELECT var1 AS n, id AS label FROM sensor_readings
UNION ALL
SELECT CAST(cal_offset AS BIGINT) AS n, 'default' AS label FROM calibration_changes
"""


# --- event-time windows ----------------------------------------------------

def sensor_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and hourly window: min, max, sum and integer average of var1, and the window end."""
    r = _readings(spark, base).where(F.col("rowtime").isNotNull() & F.col("var1").isNotNull())
    hour = us(1, "h")
    agg = r.groupBy("id", floor_time(F.col("rowtime"), hour).alias("window_start")).agg(
        F.min("var1").alias("min_v"),
        F.max("var1").alias("max_v"),
        F.sum("var1").alias("sum_v"),
        F.count(F.lit(1)).alias("_n"),
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(hour).cast("long"))
    return agg.select(
        "id",
        "window_start",
        end.alias("window_end"),
        "min_v",
        "max_v",
        "sum_v",
        F.expr("sum_v div _n").alias("avg_v"),
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(hour - 1000).cast("long")).alias("row_time"),
    )


SENSOR_WINDOW_STATS_SQL = """
WITH w AS (
  SELECT id, epoch_us(rowtime) // 3600000000 AS h, var1 FROM sensor_readings
  WHERE rowtime IS NOT NULL AND var1 IS NOT NULL)
SELECT id, (make_timestamp(h * 3600000000) AT TIME ZONE 'UTC') AS window_start,
       (make_timestamp((h + 1) * 3600000000) AT TIME ZONE 'UTC') AS window_end,
       min(var1) AS min_v, max(var1) AS max_v, CAST(sum(var1) AS BIGINT) AS sum_v,
       CAST(sum(var1) AS BIGINT) // count(*) AS avg_v,
       (make_timestamp((h + 1) * 3600000000 - 1000) AT TIME ZONE 'UTC') AS row_time
FROM w GROUP BY id, h
"""


def sensor_window_int_avg(spark: SparkSession, base: str) -> DataFrame:
    """Hourly windows sliding every ten minutes, averaged from a mergeable (sum, count) with integer division."""
    r = _readings(spark, base).where(F.col("rowtime").isNotNull() & F.col("var1").isNotNull())
    out = sliding_by_panes(
        r, ["id"], "rowtime", us(1, "h"), us(10, "min"),
        {"sum_v": ("sum", F.col("var1")), "cnt": ("count", F.lit(1))},
    )
    return out.withColumn("avg_v", F.expr("sum_v div cnt"))


SENSOR_WINDOW_INT_AVG_SQL = """
WITH p AS (SELECT id, var1, epoch_us(rowtime) // 600000000 AS pane FROM sensor_readings
           WHERE rowtime IS NOT NULL AND var1 IS NOT NULL),
f AS (SELECT id, var1, pane - k AS ws FROM p, range(6) t(k))
SELECT id, (make_timestamp(ws * 600000000) AT TIME ZONE 'UTC') AS window_start,
       (make_timestamp(ws * 600000000 + 3600000000) AT TIME ZONE 'UTC') AS window_end,
       CAST(sum(var1) AS BIGINT) AS sum_v, count(*) AS cnt,
       CAST(sum(var1) AS BIGINT) // count(*) AS avg_v
FROM f GROUP BY id, ws
"""


def proctime_tumbling_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor in one-minute tumbling windows of processing (arrival) time."""
    minute = us(1, "min")
    r = _readings(spark, base)
    agg = r.groupBy("id", floor_time(F.col("proctime"), minute).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("var1").alias("var1_sum")
    )
    return agg.select(
        "id", "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(minute).cast("long")).alias("window_end"),
        "n", "var1_sum",
    )


PROCTIME_TUMBLING_COUNTS_SQL = """
WITH w AS (SELECT id, var1, epoch_us(proctime) // 60000000 AS m FROM sensor_readings)
SELECT id, (make_timestamp(m * 60000000) AT TIME ZONE 'UTC') AS window_start, (make_timestamp((m + 1) * 60000000) AT TIME ZONE 'UTC') AS window_end,
       count(*) AS n, CAST(sum(var1) AS BIGINT) AS var1_sum
FROM w GROUP BY id, m
"""


def window_top_k_sensors(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Per hourly window, the ``k`` sensors with the lowest minimum var2 (ties by id)."""
    r = _readings(spark, base).where(F.col("rowtime").isNotNull() & F.col("var2").isNotNull())
    mins = r.groupBy(floor_time(F.col("rowtime"), us(1, "h")).alias("window_start"), "id").agg(
        F.min("var2").alias("min_var2")
    )
    w = Window.partitionBy("window_start").orderBy(F.col("min_var2"), F.col("id"))
    ranked = mins.withColumn("rnk", F.row_number().over(w))
    return ranked.where(F.col("rnk") <= k).select("window_start", "rnk", "id", "min_var2")


WINDOW_TOP_K_SENSORS_SQL = """
WITH m AS (SELECT (make_timestamp((epoch_us(rowtime) // 3600000000) * 3600000000) AT TIME ZONE 'UTC') AS window_start,
                  id, min(var2) AS min_var2
           FROM sensor_readings WHERE rowtime IS NOT NULL AND var2 IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY min_var2, id) AS INTEGER) AS rnk FROM m)
SELECT window_start, rnk, id, min_var2 FROM r WHERE rnk <= 3
"""


def window_early_firings(spark: SparkSession, base: str) -> DataFrame:
    """Hourly windows fired every ten minutes of event time, each firing covering the window so far.

    One aggregation per (sensor, hour) computes all six cumulative firings at
    once; rows are never copied per firing.
    """
    hour, step = us(1, "h"), us(10, "min")
    r = _readings(spark, base).where(F.col("rowtime").isNotNull())
    start = floor_time(F.col("rowtime"), hour)
    pane = ((F.unix_micros("rowtime") - F.unix_micros(start)) / F.lit(step).cast("long")).cast("int")
    staged = r.select("id", start.alias("window_start"), pane.alias("_pane"), "var1")
    firings = []
    for f in range(1, 7):
        inside = F.col("_pane") < f
        firings += [
            F.count(F.when(inside, F.lit(1))).alias(f"n{f}"),
            F.sum(F.when(inside, F.col("var1"))).alias(f"s{f}"),
        ]
    agg = staged.groupBy("id", "window_start").agg(*firings)
    fired = agg.select(
        "id", "window_start",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("f"), F.col(f"n{f}").alias("n"), F.col(f"s{f}").alias("var1_sum"))
            for f in range(1, 7)
        ])).alias("_fire"),
    )
    return fired.where(F.col("_fire.n") > 0).select(
        "id", "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.col("_fire.f") * F.lit(step).cast("long")).alias("fire_time"),
        F.col("_fire.n").alias("n"),
        F.col("_fire.var1_sum").alias("var1_sum"),
    )


WINDOW_EARLY_FIRINGS_SQL = """
WITH r AS (SELECT id, var1, (epoch_us(rowtime) // 3600000000) * 3600000000 AS ws, epoch_us(rowtime) AS t
           FROM sensor_readings WHERE rowtime IS NOT NULL),
f AS (SELECT id, ws, ws + k * 600000000 AS ft FROM (SELECT DISTINCT id, ws FROM r), range(1, 7) t(k))
SELECT f.id, (make_timestamp(f.ws) AT TIME ZONE 'UTC') AS window_start, (make_timestamp(f.ft) AT TIME ZONE 'UTC') AS fire_time,
       count(*) AS n, CAST(sum(r.var1) AS BIGINT) AS var1_sum
FROM f JOIN r ON r.id = f.id AND r.ws = f.ws AND r.t < f.ft
GROUP BY f.id, f.ws, f.ft
"""


def window_last_n_evict(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Per sensor and hourly window, aggregate only the ``n`` rows that arrived last.

    The rank filter lets Spark keep a partial top-``n`` per window before the
    shuffle, so the eviction never materialises a whole window.
    """
    r = _readings(spark, base).where(F.col("rowtime").isNotNull())
    staged = r.withColumn("window_start", floor_time(F.col("rowtime"), us(1, "h")))
    w = Window.partitionBy("id", "window_start").orderBy(*arrival_desc())
    kept = staged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return kept.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("var1").alias("var1_sum")
    )


WINDOW_LAST_N_EVICT_SQL = """
WITH r AS (SELECT *, (make_timestamp((epoch_us(rowtime) // 3600000000) * 3600000000) AT TIME ZONE 'UTC') AS window_start
           FROM sensor_readings WHERE rowtime IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY id, window_start ORDER BY proctime DESC NULLS LAST,
        rowtime DESC NULLS LAST, gateway DESC NULLS LAST, var1 DESC NULLS LAST, var2 DESC NULLS LAST,
        var3 DESC NULLS LAST, flag DESC NULLS LAST) AS rn FROM r)
SELECT id, window_start, count(*) AS kept, CAST(sum(var1) AS BIGINT) AS var1_sum FROM k WHERE rn <= 10 GROUP BY ALL
"""


# --- sessions ---------------------------------------------------------------

def sensor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, sessions of activity separated by gaps longer than 30 s."""
    r = _readings(spark, base).where(F.col("rowtime").isNotNull())
    gap = F.lit(us(30, "s")).cast("long")
    return sessions(r, ["id"], "rowtime", gap, {"n": ("count", F.lit(1)), "var1_sum": ("sum", F.col("var1"))})


def _gap_sessions_sql(gap_us: int, extra: str) -> str:
    return f"""
WITH r AS (SELECT * FROM sensor_readings WHERE rowtime IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(rowtime) OVER w IS NULL
                       OR epoch_us(rowtime) - epoch_us(lag(rowtime) OVER w) > {gap_us} THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY id ORDER BY rowtime)),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY rowtime, st DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT id, min(rowtime) AS session_start, (make_timestamp(max(epoch_us(rowtime)) + {gap_us}) AT TIME ZONE 'UTC') AS session_end,
       count(*) AS n{extra}
FROM s GROUP BY id, sn
"""


SENSOR_SESSIONS_SQL = _gap_sessions_sql(30_000_000, ", CAST(sum(var1) AS BIGINT) AS var1_sum")


def dual_gap_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Two independent session windowings (100 ms and 10 ms gaps), labelled and unioned."""
    r = _readings(spark, base).where(F.col("rowtime").isNotNull()).select("id", "rowtime")
    parts = []
    for gap_ms in (100, 10):
        s = sessions(r, ["id"], "rowtime", F.lit(us(gap_ms, "ms")).cast("long"), {"n": ("count", F.lit(1))})
        parts.append(s.select(F.lit(gap_ms).cast("long").alias("gap_ms"), "id", "session_start", "session_end", "n"))
    return parts[0].unionByName(parts[1])


DUAL_GAP_SESSIONS_SQL = (
    "SELECT CAST(100 AS BIGINT) AS gap_ms, * FROM (" + _gap_sessions_sql(100_000, "") + ")"
    + " UNION ALL SELECT CAST(10 AS BIGINT) AS gap_ms, * FROM (" + _gap_sessions_sql(10_000, "") + ")"
)


def sensor_dynamic_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, sessions where each row sets its own gap: 5 s after a marker row, 1 s otherwise."""
    r = _readings(spark, base).where(F.col("rowtime").isNotNull())
    gap = F.when(F.col("flag") == 0, F.lit(us(5, "s")).cast("long")).otherwise(F.lit(us(1, "s")).cast("long"))
    return sessions(r, ["id"], "rowtime", gap, {
        "n": ("count", F.lit(1)), "markers": ("count", F.when(F.col("flag") == 0, F.lit(1))),
    })


SENSOR_DYNAMIC_SESSIONS_SQL = """
WITH r AS (SELECT id, flag, epoch_us(rowtime) AS t,
                  epoch_us(rowtime) + CASE WHEN flag = 0 THEN 5000000 ELSE 1000000 END AS e
           FROM sensor_readings WHERE rowtime IS NOT NULL),
g AS (SELECT *, max(e) OVER (PARTITION BY id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r),
s AS (SELECT *, max(CASE WHEN reach IS NULL OR t > reach THEN t END)
                  OVER (PARTITION BY id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ss FROM g)
SELECT id, (make_timestamp(ss) AT TIME ZONE 'UTC') AS session_start, (make_timestamp(max(e)) AT TIME ZONE 'UTC') AS session_end, count(*) AS n,
       count(*) FILTER (WHERE flag = 0) AS markers
FROM s GROUP BY id, ss
"""


# --- enrichment and reports -------------------------------------------------

def sensor_site_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with its sensor's site fields, and whether var2 is above the threshold."""
    sites = read_table(spark, base, "sensor_sites").select("id", "site", "zone", "kind", "threshold")
    r = _readings(spark, base).select("id", "gateway", "rowtime", "proctime", "var2")
    joined = r.join(sites, "id", "left")
    return joined.select(
        "id", "gateway", "rowtime", "proctime", "var2", "site", "zone", "kind", "threshold",
        (F.col("var2") > F.col("threshold")).alias("above"),
    )


SENSOR_SITE_ENRICH_SQL = """
SELECT r.id, r.gateway, r.rowtime, r.proctime, r.var2, s.site, s.zone, s.kind, s.threshold,
       r.var2 > s.threshold AS above
FROM sensor_readings r LEFT JOIN sensor_sites s ON r.id = s.id
"""


def sensor_hourly_report(spark: SparkSession, base: str) -> DataFrame:
    """Hourly per-site report over deduplicated readings."""
    r = _readings(spark, base).where(F.col("rowtime").isNotNull()).select(*READING_IDENTITY).distinct()
    sites = read_table(spark, base, "sensor_sites").select("id", "site", "threshold")
    j = r.join(sites, "id", "inner")
    valid = F.col("var2").isNotNull() & (F.col("var2") != -9999.0)
    judged = valid & F.col("threshold").isNotNull()
    agg = j.groupBy("site", floor_time(F.col("rowtime"), us(1, "h")).alias("hour_start")).agg(
        F.countDistinct("id").alias("sensors"),
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(valid, F.col("var2"))).alias("avg_var2"),
        F.count(F.when(judged & (F.col("var2") > F.col("threshold")), F.lit(1))).alias("_above"),
        F.count(F.when(judged, F.lit(1))).alias("_judged"),
    )
    return agg.select(
        "site", "hour_start", "sensors", "readings", "avg_var2",
        F.when(F.col("_judged") > 0, F.col("_above") / F.col("_judged")).alias("above_share"),
    )


SENSOR_HOURLY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT id, rowtime, var1, var2, var3, flag FROM sensor_readings WHERE rowtime IS NOT NULL),
j AS (SELECT d.*, s.site, s.threshold, var2 IS NOT NULL AND var2 <> -9999 AS valid
      FROM d JOIN sensor_sites s ON d.id = s.id)
SELECT site, (make_timestamp((epoch_us(rowtime) // 3600000000) * 3600000000) AT TIME ZONE 'UTC') AS hour_start,
       count(DISTINCT id) AS sensors, count(*) AS readings,
       avg(CASE WHEN valid THEN var2 END) AS avg_var2,
       CASE WHEN count(*) FILTER (WHERE valid AND threshold IS NOT NULL) > 0 THEN
         (count(*) FILTER (WHERE valid AND threshold IS NOT NULL AND var2 > threshold))::DOUBLE
         / count(*) FILTER (WHERE valid AND threshold IS NOT NULL) END AS above_share
FROM j GROUP BY ALL
"""


def site_hour_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Reading counts for every listed sensor and every hour of the data's span, zeros included.

    The hour grid is generated per site with ``sequence`` over the span (two
    scalars), then the per-(id, hour) counts are joined on; no cross join.
    """
    hour = us(1, "h")
    r = _readings(spark, base).where(F.col("rowtime").isNotNull())
    counts = r.groupBy("id", floor_time(F.col("rowtime"), hour).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    span = r.select(
        floor_time(F.min("rowtime"), hour).alias("lo"), floor_time(F.max("rowtime"), hour).alias("hi")
    )
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    sites = read_table(spark, base, "sensor_sites").select("id")
    grid = sites.select("id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return grid.join(counts, ["id", "hour_start"], "left").select(
        "id", "hour_start", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


SITE_HOUR_COVERAGE_SQL = """
WITH r AS (SELECT id, epoch_us(rowtime) // 3600000000 AS h FROM sensor_readings WHERE rowtime IS NOT NULL),
hs AS (SELECT unnest(range(min(h), max(h) + 1)) AS h FROM r),
c AS (SELECT id, h, count(*) AS n FROM r GROUP BY ALL)
SELECT s.id, (make_timestamp(hs.h * 3600000000) AT TIME ZONE 'UTC') AS hour_start, coalesce(c.n, 0) AS n
FROM sensor_sites s CROSS JOIN hs LEFT JOIN c ON c.id = s.id AND c.h = hs.h
"""


def gateway_reconciliation_report(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and day, what each gateway relayed: rows, distinct readings, multi-gateway readings, repeats.

    Three aggregation levels (whole row, reading, sensor-day), each with a
    partial aggregation before its shuffle, so a hot sensor stays cheap.
    """
    r = _readings(spark, base).where(F.col("rowtime").isNotNull()).withColumn("day", utc_day(F.col("rowtime")))
    whole = r.groupBy(*READING_COLUMNS, "day").agg(F.count(F.lit(1)).alias("copies"))
    per_reading = whole.groupBy(*READING_IDENTITY, "day").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("whole_rows"),
        F.countDistinct("gateway").alias("gateways"),
        *[F.sum(F.when(F.col("gateway") == g, F.col("copies")).otherwise(0)).alias(name)
          for name, g in (("north", "gw-north"), ("south", "gw-south"), ("east", "gw-east"))],
    )
    return per_reading.groupBy("id", "day").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("north").alias("north"),
        F.sum("south").alias("south"),
        F.sum("east").alias("east"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("gateways") >= 2, F.lit(1))).alias("multi_gateway"),
        (F.sum("rows") - F.sum("whole_rows")).alias("repeats"),
    )


GATEWAY_RECONCILIATION_REPORT_SQL = """
WITH r AS (SELECT *, CAST(rowtime AT TIME ZONE 'UTC' AS DATE) AS day FROM sensor_readings WHERE rowtime IS NOT NULL),
rd AS (SELECT id, rowtime, var1, var2, var3, flag, day, count(DISTINCT gateway) AS gws FROM r GROUP BY ALL),
w AS (SELECT id, day, count(*) AS whole FROM (SELECT DISTINCT id, gateway, var1, var2, var3, flag, rowtime, proctime, day FROM r) GROUP BY ALL),
t AS (SELECT id, day, count(*) AS n_rows,
             count(*) FILTER (WHERE gateway = 'gw-north') AS north,
             count(*) FILTER (WHERE gateway = 'gw-south') AS south,
             count(*) FILTER (WHERE gateway = 'gw-east') AS east FROM r GROUP BY ALL),
m AS (SELECT id, day, count(*) AS readings, count(*) FILTER (WHERE gws >= 2) AS multi_gateway FROM rd GROUP BY ALL)
SELECT t.id, t.day, t.n_rows, t.north, t.south, t.east, m.readings, m.multi_gateway, t.n_rows - w.whole AS repeats
FROM t JOIN m USING (id, day) JOIN w USING (id, day)
"""


def daily_distinct_readings_approx(spark: SparkSession, base: str) -> DataFrame:
    """Distinct readings per sensor and day, within any fixed relative error (here exact).

    A HyperLogLog sketch cannot promise a small relative error for groups of
    a few dozen readings (two readings sharing a register already cost 7%),
    so the count is exact: a first aggregation collapses copies of a reading
    (shuffled by the whole reading, so a hot sensor spreads out), a second
    counts them per sensor and day. Neither level keeps a per-group set in
    memory, so memory per group does not grow with the group.
    """
    r = _readings(spark, base).where(F.col("rowtime").isNotNull())
    distinct = r.select(*READING_IDENTITY, utc_day(F.col("rowtime")).alias("day")).distinct()
    return distinct.groupBy("id", "day").agg(F.count(F.lit(1)).cast("double").alias("est"))


def sensor_value_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of valid var2 per sensor and day (bounded-size sketch)."""
    r = _readings(spark, base).where(
        F.col("rowtime").isNotNull() & F.col("var2").isNotNull() & (F.col("var2") != -9999.0)
    )
    q = F.percentile_approx("var2", [0.5, 0.95], accuracy)
    agg = r.groupBy("id", utc_day(F.col("rowtime")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
