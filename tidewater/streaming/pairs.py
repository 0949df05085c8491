"""Jobs that join two streams: sensor readings and device events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import interval_join
from tidewater.operators.windows import us
from tidewater.plans.correlate import READING_EVENT_INTERVAL_JOIN_SQL, READING_SIDE
from tidewater.plans.patterns import is_hot
from tidewater.sources.tables import read_table
from tidewater.streaming.replay import Replay, run_together
from tidewater.streaming.sinks import batch_folder, read_if_present, write_batch

PAIR = "id string, rowtime timestamp, proctime timestamp, gateway string, var1 bigint, event_id bigint, event_ts timestamp, label string"


def run_interval_join(readings: DataFrame, events: DataFrame, disorder: str = "3 days", before_ms: int = 200, after_ms: int = 100, slices: int = 4) -> tuple[str, Replay]:
    """Join two replayed streams: each reading with its sensor's events around it; returns the output folder and the replay.

    Both streams have watermarks that trail by ``disorder``, so Spark forgets a row once
    nothing that is still accepted can match it. A time bin is part of the join key, so
    a busy sensor's state is spread over tasks.
    """
    holder = {}
    width = before_ms + after_ms

    def start(streams: dict[str, DataFrame], checkpoint: str) -> StreamingQuery:
        out = holder.setdefault("out", checkpoint.rsplit("/", 1)[0] + "/pairs")
        bin_of = lambda ts, shift: F.floor((F.unix_millis(ts) + shift) / width)
        left = streams["readings"].where("rowtime is not null").withWatermark("rowtime", disorder).withColumn("bin", bin_of(F.col("rowtime"), -before_ms))
        last = bin_of(F.col("event_ts"), 0)
        right = streams["events"].withWatermark("event_ts", disorder).withColumn("event_bin", F.explode(F.sequence(last - 1, last)))
        near = F.expr(f"id = device_id AND bin = event_bin AND event_ts >= rowtime - INTERVAL {before_ms} MILLISECONDS AND event_ts <= rowtime + INTERVAL {after_ms} MILLISECONDS")
        label = F.concat_ws(":", F.col("var1").cast("string"), F.col("event_id").cast("string"))
        pairs = left.join(right, near).select(*READING_SIDE, "event_id", "event_ts", F.when(F.col("var1").isNotNull(), label).alias("label"))
        return pairs.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    replay = run_together({"readings": (readings, "proctime"), "events": (events, "event_ts")}, start, "stream-interval-join", slices)
    return holder["out"], replay


def stream_event_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with the same sensor's events from 200 ms before to 100 ms after it, from two streams."""
    readings = read_table(spark, base, "sensor_readings").select("id", "rowtime", "proctime", "gateway", "var1")
    events = read_table(spark, base, "pattern_events").select("device_id", "event_id", F.col("ts").alias("event_ts"))
    out, _ = run_interval_join(readings, events)
    return spark.read.schema(PAIR).parquet(out).select(*[c.split()[0] for c in PAIR.split(", ")])


STREAM_EVENT_INTERVAL_JOIN_SQL = READING_EVENT_INTERVAL_JOIN_SQL


# --- hot events checked against readings --------------------------------------

EVENT = "event_id bigint, device_id string, ts timestamp"
READING = "id string, rowtime timestamp, var1 bigint, var2 double, var3 double"
CHECKED = f"{EVENT}, readings bigint, max_var2 double, outcome string"
BEFORE, AFTER, LATENESS = us(10, "min"), us(5, "min"), us(1, "h")


def _checked(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Every event with the number and the highest value of the readings around it."""
    near = interval_join(events, readings, "device_id", "id", "ts", "rowtime", -BEFORE, AFTER)
    found = near.groupBy("event_id").agg(F.count("*").alias("readings"), F.max("var2").alias("max_var2"))
    outcome = F.when(F.col("max_var2") >= 35, "confirmed").when(F.col("max_var2").isNotNull(), "contradicted").otherwise("unseen")
    return events.join(found, "event_id", "left").select("event_id", "device_id", "ts", F.coalesce("readings", F.lit(0)).alias("readings"), "max_var2", outcome.alias("outcome"))


def run_event_checks(spark: SparkSession, base: str) -> tuple[str, str, DataFrame]:
    """Check hot events on two streams; returns the folders of published events and late readings, and what was open at the end.

    Each micro-batch starts from the events still open and the readings still needed
    that the batch before it left, and leaves its own. An event is published once
    readings arrive that are too late to count for it. A reading is forgotten once it is
    older than any event that is open or can still come. So neither the pace of the
    two streams nor a replayed batch changes the result.
    """
    holder = {}

    def start(streams: dict[str, DataFrame], checkpoint: str) -> StreamingQuery:
        root = checkpoint.rsplit("/", 1)[0]
        out, late, pending, recent, clocks = (f"{root}/{name}" for name in ("checked", "late", "pending", "recent", "clocks"))
        holder["folders"] = out, late, pending, recent
        both = streams["events"].unionByName(streams["readings"], allowMissingColumns=True)

        def apply(batch: DataFrame, batch_id: int) -> None:
            earlier = lambda path, schema: read_if_present(spark, batch_folder(path, batch_id - 1), schema)
            add = lambda new, path, schema: new if (old := earlier(path, schema)) is None else new.unionByName(old)
            seen = add(batch.agg(F.max(F.when(F.col("event_id").isNotNull(), F.col("ts"))).alias("event"), F.max("proctime").alias("reading")), clocks, "event timestamp, reading timestamp")
            write_batch(seen.agg(F.max("event").alias("event"), F.max("reading").alias("reading")), clocks, batch_id)
            clock = spark.read.parquet(batch_folder(clocks, batch_id)).select(F.unix_micros("event"), F.unix_micros("reading")).first()
            valid = batch.where("event_id is null and flag = 1 and rowtime is not null and var2 is not null and not isnan(var2) and var2 <> -9999")
            timely = F.unix_micros("proctime") <= F.unix_micros("rowtime") + LATENESS
            columns = [c.split()[0] for c in READING.split(", ")]
            write_batch(valid.where(~timely).select(*columns, "proctime"), late, batch_id)
            known = add(valid.where(timely).select(*columns), recent, READING).dropDuplicates(["id", "rowtime", "var1", "var2", "var3"])
            waiting = add(batch.where(F.col("event_id").isNotNull() & is_hot()).select("event_id", "device_id", "ts"), pending, EVENT)
            done = F.unix_micros("ts") + AFTER + LATENESS < F.lit(clock[1]).cast("long") if clock[1] else F.lit(False)
            write_batch(_checked(waiting.where(done), known), out, batch_id)
            write_batch(waiting.where(~done), pending, batch_id)
            first_open = spark.read.schema(EVENT).parquet(batch_folder(pending, batch_id)).agg(F.unix_micros(F.min("ts"))).first()[0]
            # Without any event so far, every reading may still be needed.
            oldest = min((t for t in (first_open, clock[0]) if t is not None), default=-(1 << 62))
            write_batch(known.where(F.unix_micros("rowtime") >= oldest - BEFORE), recent, batch_id)
            holder["version"] = batch_id

        return both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    events = read_table(spark, base, "pattern_events").select("event_id", "device_id", "ts", "type", "temp")
    readings = read_table(spark, base, "sensor_readings").select("id", "rowtime", "proctime", "flag", "var1", "var2", "var3")
    run_together({"events": (events, "ts"), "readings": (readings, "proctime")}, start, "event-checks")
    out, late, pending, recent = holder["folders"]
    last = lambda path, schema: spark.read.schema(schema).parquet(batch_folder(path, holder["version"]))
    return out, late, _checked(last(pending, EVENT), last(recent, READING))


def hot_event_confirmation(spark: SparkSession, base: str) -> DataFrame:
    """Every hot device event, and whether the sensor's own readings confirm it, contradict it or are missing.

    Readings count from ten minutes before the event to five minutes after it, if they
    arrive within an hour; copies count once. The input's end closes all events.
    """
    out, _, still_open = run_event_checks(spark, base)
    return spark.read.schema(CHECKED).parquet(out).select(still_open.columns).unionByName(still_open)


HOT_EVENT_CONFIRMATION_SQL = """
WITH r AS (SELECT DISTINCT id, rowtime, var1, var2, var3 FROM sensor_readings
           WHERE flag = 1 AND rowtime IS NOT NULL AND var2 IS NOT NULL AND NOT isnan(var2) AND var2 <> -9999
             AND epoch_us(proctime) <= epoch_us(rowtime) + 3600000000)
SELECT e.event_id, e.device_id, e.ts, count(r.id) AS readings, max(r.var2) AS max_var2,
       CASE WHEN max(r.var2) >= 35 THEN 'confirmed' WHEN count(r.id) > 0 THEN 'contradicted' ELSE 'unseen' END AS outcome
FROM pattern_events e LEFT JOIN r ON r.id = e.device_id AND epoch_us(r.rowtime) BETWEEN epoch_us(e.ts) - 600000000 AND epoch_us(e.ts) + 300000000
WHERE e.type = 'temperature' AND e.temp >= 35 AND NOT isnan(e.temp) GROUP BY ALL
"""
