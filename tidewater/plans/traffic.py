"""Traffic reports: how heavily gateways are loaded, and how visitors move through the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import attach
from tidewater.operators.scan import Agg, running
from tidewater.operators.windows import sessions, sliding_by_panes, us, utc_day
from tidewater.plans.clicks import _PARSED_CLICKS_SQL, clicks_and_rejects
from tidewater.sources.tables import read_table


def gateway_load_report(spark: SparkSession, base: str) -> DataFrame:
    """Per gateway and UTC day of arrival: rows, the busiest ten seconds, and bursts, to size the receivers.

    Ten-second windows start every second and lie within one day; the earliest
    of equally busy ones counts. A burst is a session of arrivals at most a
    second apart and belongs to the day of its first row. Rows without an
    arrival time count nowhere.
    """
    r = read_table(spark, base, "sensor_readings").where(F.col("proctime").isNotNull()).select("gateway", "proctime")
    one = {"n": ("count", F.lit(1))}
    arrivals = r.groupBy("gateway", utc_day(F.col("proctime")).alias("day")).agg(F.count(F.lit(1)).alias("arrivals"))
    windows = sliding_by_panes(r, ["gateway"], "proctime", us(10, "s"), us(1, "s"), one)
    day = utc_day(F.col("window_start"))
    whole = day == utc_day(F.timestamp_micros(F.unix_micros("window_end") - 1))
    peaks = windows.where(whole).groupBy("gateway", day.alias("day")).agg(
        F.max(F.struct("n", (-F.unix_micros("window_start")).alias("back"))).alias("peak"))
    bursts = sessions(r, ["gateway"], "proctime", F.lit(us(1, "s")).cast("long"), one)
    bursts = bursts.groupBy("gateway", utc_day(F.col("session_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("bursts"), F.max("n").alias("longest_burst"))
    report = attach(attach(arrivals, peaks, ["gateway", "day"]), bursts, ["gateway", "day"])
    return report.select(
        "gateway", "day", "arrivals", F.timestamp_micros(-F.col("peak.back")).alias("peak_start"), F.col("peak.n").alias("peak_n"),
        F.coalesce("bursts", F.lit(0)).alias("bursts"), F.coalesce("longest_burst", F.lit(0)).alias("longest_burst"),
    )


GATEWAY_LOAD_REPORT_SQL = """
WITH r AS (SELECT gateway, epoch_us(proctime) AS t, epoch_us(proctime) // 86400000000 AS d FROM sensor_readings WHERE proctime IS NOT NULL),
a AS (SELECT gateway, d, count(*) AS arrivals FROM r GROUP BY ALL),
w AS (SELECT gateway, d, t // 1000000 - k AS s, count(*) AS n FROM r, range(10) x(k)
      WHERE t // 1000000 - k >= d * 86400 AND t // 1000000 - k + 10 <= (d + 1) * 86400 GROUP BY ALL),
p AS (SELECT gateway, d, max(n) AS peak_n, arg_max(s, (n, -s)) AS s FROM w GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(t) OVER o IS NULL OR t - lag(t) OVER o > 1000000 THEN t END AS st
      FROM r WINDOW o AS (PARTITION BY gateway ORDER BY t)),
q AS (SELECT gateway, max(st) OVER (PARTITION BY gateway ORDER BY t) AS ss FROM g),
b AS (SELECT gateway, ss, count(*) AS n FROM q GROUP BY ALL),
c AS (SELECT gateway, ss // 86400000000 AS d, count(*) AS bursts, max(n) AS longest FROM b GROUP BY ALL)
SELECT a.gateway, DATE '1970-01-01' + CAST(a.d AS INTEGER) AS day, a.arrivals,
       (make_timestamp(p.s * 1000000) AT TIME ZONE 'UTC') AS peak_start, p.peak_n,
       coalesce(c.bursts, 0) AS bursts, coalesce(c.longest, 0) AS longest_burst
FROM a LEFT JOIN p ON a.gateway IS NOT DISTINCT FROM p.gateway AND a.d = p.d
LEFT JOIN c ON a.gateway IS NOT DISTINCT FROM c.gateway AND a.d = c.d
"""


def click_page_transitions(spark: SparkSession, base: str, gap_us: int = us(30, "min")) -> DataFrame:
    """Per UTC day and page, which page visitors open next within their session, and how often they leave (null).

    A page is the url before its first '?'. The next click of a user comes from
    one ordered scan; it is in the same session if it follows within the gap.
    """
    clicks, _ = clicks_and_rejects(spark, base)
    order = ["cTime", "file_name", "line_no"]
    paged = clicks.withColumn("from_page", F.substring_index("url", "?", 1))
    place = F.struct(*[F.col(c).alias(f"o_{c}") for c in order], F.col("from_page").alias("page"))
    moved = running(paged, ["user"], [F.col(c) for c in order], "cTime", [Agg("next", "min", place)],
                    frame="following", include_current=False)
    stays = F.unix_micros("next.o_cTime") - F.unix_micros("cTime") <= F.lit(gap_us).cast("long")
    moves = moved.groupBy(utc_day(F.col("cTime")).alias("day"), "from_page", F.when(stays, F.col("next.page")).alias("to_page")).agg(
        F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("day", "from_page")))


CLICK_PAGE_TRANSITIONS_SQL = f"""
WITH c AS (SELECT *, string_split(url, '?')[1] AS page FROM ({_PARSED_CLICKS_SQL})),
n AS (SELECT cTime, page, lead(page) OVER w AS next_page, lead(cTime) OVER w AS next_time
      FROM c WINDOW w AS (PARTITION BY user ORDER BY cTime, file_name, line_no)),
m AS (SELECT CAST(cTime AT TIME ZONE 'UTC' AS DATE) AS day, page AS from_page,
             CASE WHEN epoch_us(next_time) - epoch_us(cTime) <= 1800000000 THEN next_page END AS to_page, count(*) AS moves
      FROM n GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY day, from_page) AS share FROM m
"""
