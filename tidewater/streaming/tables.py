"""Tables that a stream keeps current: open alerts with deletes, and hourly totals with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import attach
from tidewater.operators.windows import floor_time, us
from tidewater.plans.patterns import is_hot
from tidewater.plans.watermarks import prior_max
from tidewater.sources.tables import read_table
from tidewater.streaming.replay import run_in_increments
from tidewater.streaming.sinks import BATCH, batch_folder, read_if_present, read_log, write_batch

PLACE = "struct<ts: timestamp, event_id: bigint>"
CLOSED = f"device_id string, closed {PLACE}"
HOT = f"device_id string, at {PLACE}, temp double"


def device_open_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alerts now open, one per device: hot events insert or update its row, an 'end' event deletes it.

    Events count in order of (ts, event_id) however late they arrive. Each
    micro-batch merges into the version that the batch before it left: the last
    'end' of each device and the hot events after it. A replayed batch starts
    from that same version and replaces its own.
    """
    holder = {}

    def start(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        root = checkpoint.rsplit("/", 1)[0]
        ends, hot = root + "/ends", holder.setdefault("hot", root + "/hot")

        def with_earlier(new: DataFrame, path: str, schema: str, batch_id: int) -> DataFrame:
            earlier = read_if_present(spark, batch_folder(path, batch_id - 1), schema)
            return new if earlier is None else new.unionByName(earlier)

        def merge(batch: DataFrame, batch_id: int) -> None:
            place, is_end = F.struct("ts", "event_id"), F.coalesce(F.col("name") == "end", F.lit(False))
            closing = batch.where(is_end).select("device_id", place.alias("closed"))
            last = with_earlier(closing, ends, CLOSED, batch_id).groupBy("device_id").agg(F.max("closed").alias("closed"))
            write_batch(last, ends, batch_id)
            last = spark.read.schema(CLOSED).parquet(batch_folder(ends, batch_id))
            found = batch.where(~is_end & is_hot()).select("device_id", place.alias("at"), "temp")
            known = attach(with_earlier(found, hot, HOT, batch_id), last, ["device_id"])
            still_open = known.where(F.col("closed").isNull() | (F.col("at") > F.col("closed")))
            write_batch(still_open.select("device_id", "at", "temp"), hot, batch_id)
            holder["version"] = batch_id

        return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    run_in_increments(read_table(spark, base, "pattern_events"), "event_id", start, "open-alerts")
    current = spark.read.schema(HOT).parquet(batch_folder(holder["hot"], holder["version"]))
    return current.groupBy("device_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("hot_events"), F.max("temp").alias("max_temp"),
    ).select("device_id", F.col("first.event_id").alias("opened_id"), F.col("first.ts").alias("opened_ts"),
             F.col("last.event_id").alias("last_id"), F.col("last.ts").alias("last_ts"), "hot_events", "max_temp")


DEVICE_OPEN_ALERTS_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, event_id) AS n FROM pattern_events),
c AS (SELECT *, coalesce(max(CASE WHEN name = 'end' THEN n END) OVER (PARTITION BY device_id), 0) AS closed FROM e)
SELECT device_id, arg_min(event_id, n) AS opened_id, min(ts) AS opened_ts, arg_max(event_id, n) AS last_id, max(ts) AS last_ts,
       count(*) AS hot_events, max(temp) AS max_temp
FROM c WHERE n > closed AND type = 'temperature' AND temp >= 35 AND NOT isnan(temp) GROUP BY device_id
"""


HOURLY = "id string, hour_start timestamp, first_n long, first_sum long, corrections long, final_n long, final_sum long"
SUMS = ["first_n", "first_sum", "corrections", "final_n", "final_sum"]


def run_hourly_totals(spark: SparkSession, base: str, bound_us: int = us(10, "s"), lateness_us: int = us(1, "h")) -> tuple[str, str]:
    """Run the stream behind ``hourly_totals_corrected``; returns the folders of published totals and of dropped rows.

    A micro-batch merges its rows into the totals of the hours that the batch before it
    left, publishes those hours that the watermark has just passed or that it corrects,
    and forgets hours too old to be corrected. A replayed batch starts from the same
    version and replaces what it wrote. Hours still open when the input ends are published last.
    """
    holder, hour = {}, us(1, "h")
    long = lambda value: F.lit(value).cast("long")

    def start(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        root = checkpoint.rsplit("/", 1)[0]
        published, dropped = holder.setdefault("out", (root + "/published", root + "/dropped"))
        marks, totals = root + "/max_event_time", holder.setdefault("totals", root + "/totals")

        def apply(batch: DataFrame, batch_id: int) -> None:
            seen = read_if_present(spark, batch_folder(marks, batch_id - 1), "latest timestamp")
            before = None if seen is None else seen.first()[0]
            timed = batch.where(F.col("rowtime").isNotNull())
            write_batch(timed.agg(F.greatest(F.max("rowtime"), F.lit(before).cast("timestamp")).alias("latest")), marks, batch_id)
            after = spark.read.schema("latest timestamp").parquet(batch_folder(marks, batch_id)).first()[0]

            last = F.unix_micros("hour_start") + long(hour - 1000)
            passed = lambda moment, latest: F.coalesce(moment <= F.unix_micros(latest) - long(bound_us), F.lit(False))
            mark, old, new = F.greatest("_pm", F.lit(before).cast("timestamp")), F.lit(before).cast("timestamp"), F.lit(after).cast("timestamp")
            rows = prior_max(timed, F.col("rowtime"), "_pm").withColumn("hour_start", floor_time(F.col("rowtime"), hour))
            rows = rows.withColumns({"_on_time": ~passed(last, mark), "_kept": ~passed(last + long(lateness_us), mark)})
            write_batch(rows.where("not _kept").select(*batch.columns), dropped, batch_id)

            added = rows.where("_kept").groupBy("id", "hour_start").agg(
                F.count_if("_on_time").alias("first_n"), F.sum(F.when(F.col("_on_time"), F.col("var1"))).alias("first_sum"),
                F.count_if(~F.col("_on_time")).alias("corrections"), F.count(F.lit(1)).alias("final_n"), F.sum("var1").alias("final_sum"),
            ).withColumn("changed", F.lit(True))
            earlier = read_if_present(spark, batch_folder(totals, batch_id - 1), f"{HOURLY}, changed boolean")
            if earlier is not None:
                open_still = earlier.where(~passed(last + long(lateness_us), old))
                added = added.unionByName(open_still.withColumn("changed", F.lit(False)))
            merged = added.groupBy("id", "hour_start").agg(*[F.sum(c).alias(c) for c in SUMS], F.max("changed").alias("changed"))
            write_batch(merged, totals, batch_id)
            current = spark.read.schema(f"{HOURLY}, changed boolean").parquet(batch_folder(totals, batch_id))
            write_batch(current.where(passed(last, new) & (F.col("changed") | ~passed(last, old))).drop("changed"), published, batch_id)
            holder["end"] = batch_id, ~passed(last, new)

        return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    run_in_increments(read_table(spark, base, "sensor_readings"), "proctime", start, "hourly-totals")
    batch_id, never_closed = holder["end"]
    left = spark.read.schema(HOURLY).parquet(batch_folder(holder["totals"], batch_id)).where(never_closed)
    write_batch(left, holder["out"][0], batch_id + 1)
    return holder["out"]


def hourly_totals_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's hourly total as first published, and as corrected by readings up to an hour late.

    An hour is published whole once it closes and again whenever late rows correct it;
    this is its latest version. Rows later than that are set aside in a folder of their own.
    """
    published, _ = run_hourly_totals(spark, base)
    versions = read_log(spark, published, HOURLY).withColumn("version", F.struct(BATCH, *SUMS))
    return versions.groupBy("id", "hour_start").agg(F.max("version").alias("version")).select("id", "hour_start", *[f"version.{c}" for c in SUMS])


HOURLY_TOTALS_CORRECTED_SQL = """
WITH p AS (SELECT id, var1, rowtime, epoch_us(max(rowtime) OVER (ORDER BY epoch_us(proctime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 10000000 AS wm
           FROM sensor_readings WHERE rowtime IS NOT NULL),
h AS (SELECT *, epoch_us(rowtime) // 3600000000 AS h, (epoch_us(rowtime) // 3600000000 + 1) * 3600000000 - 1000 AS last FROM p),
j AS (SELECT *, wm IS NULL OR last > wm AS ok FROM h WHERE wm IS NULL OR last + 3600000000 > wm)
SELECT id, (make_timestamp(h * 3600000000) AT TIME ZONE 'UTC') AS hour_start, count(*) FILTER (WHERE ok) AS first_n,
       CAST(sum(var1) FILTER (WHERE ok) AS BIGINT) AS first_sum, count(*) FILTER (WHERE NOT ok) AS corrections,
       count(*) AS final_n, CAST(sum(var1) AS BIGINT) AS final_sum
FROM j GROUP BY id, h
"""
