"""Event-time windows on the readings stream: sessions that merge across micro-batches, and rankings of windows.

Windows are appended once the watermark has passed them. At the end of the input
a closing row with a far later time moves the watermark past all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.readings import SENSOR_SESSIONS_SQL, WINDOW_TOP_K_SENSORS_SQL
from tidewater.sources.tables import read_table
from tidewater.streaming.replay import closing_row, run_in_increments

SESSION = "id string, session_start timestamp, session_end timestamp, n bigint, var1_sum bigint"
RANKED = "window_start timestamp, rnk int, id string, min_var2 double"


def _appended(readings: DataFrame, build, schema: str, name: str, slices: int = 4) -> DataFrame:
    """Run ``build(stream)`` over the replayed readings, restarts included, and return all that it has appended."""
    holder = {}

    def start(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        out = holder.setdefault("out", checkpoint.rsplit("/", 1)[0] + "/windows")
        return (build(stream).writeStream.outputMode("append").format("parquet").option("path", out)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    run_in_increments(readings, "proctime", start, name, slices, closing_row(readings, "rowtime", "30 DAYS"))
    return readings.sparkSession.read.schema(schema).parquet(holder["out"])


def stream_sensor_sessions(spark: SparkSession, base: str, gap_s: int = 30, disorder: str = "3 days") -> DataFrame:
    """Per sensor, sessions of activity separated by gaps longer than 30 s, on readings that come up to three days late.

    A late reading may join two sessions that earlier micro-batches kept apart.
    """
    readings = read_table(spark, base, "sensor_readings").select("id", "rowtime", "proctime", "var1")

    def build(stream: DataFrame) -> DataFrame:
        # A gap of exactly ``gap_s`` is still within a session.
        session = F.session_window("rowtime", f"{gap_s} seconds 1 microsecond")
        found = stream.where("rowtime is not null").withWatermark("rowtime", disorder).groupBy("id", session.alias("session")).agg(
            F.min("rowtime").alias("session_start"), F.max("rowtime").alias("last"), F.count("*").alias("n"), F.sum("var1").alias("var1_sum"))
        return found.select("id", "session_start", (F.col("last") + F.expr(f"INTERVAL {gap_s} SECONDS")).alias("session_end"), "n", "var1_sum")

    return _appended(readings, build, SESSION, "stream-sessions")


STREAM_SENSOR_SESSIONS_SQL = SENSOR_SESSIONS_SQL


def stream_window_top_k(spark: SparkSession, base: str, k: int = 3, disorder: str = "3 days") -> DataFrame:
    """Per hour, the ``k`` sensors with the lowest minimum var2: the sensors' minima feed a second aggregate of the same query.

    The ranking holds one value for each sensor of the hour.
    """
    readings = read_table(spark, base, "sensor_readings").select("id", "rowtime", "proctime", "var2")

    def build(stream: DataFrame) -> DataFrame:
        timed = stream.where("rowtime is not null and (var2 is not null or id is null)").withWatermark("rowtime", disorder)
        minima = timed.groupBy(F.window("rowtime", "1 hour").alias("hour"), "id").agg(F.min("var2").alias("min_var2"))
        lowest = F.slice(F.array_sort(F.collect_list(F.struct("min_var2", "id"))), 1, k)
        ranked = minima.groupBy(F.window(F.window_time("hour"), "1 hour").alias("hour")).agg(lowest.alias("lowest"))
        flat = ranked.select(F.col("hour.start").alias("window_start"), F.posexplode("lowest").alias("place", "x"))
        return flat.select("window_start", (F.col("place") + 1).alias("rnk"), "x.id", "x.min_var2")

    return _appended(readings, build, RANKED, "stream-top-k")


STREAM_WINDOW_TOP_K_SQL = WINDOW_TOP_K_SENSORS_SQL
