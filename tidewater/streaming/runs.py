"""Follow device runs on a stream: each one ends with an event that closes it, or with a timer.

A device's open run is all that is remembered of it. Events are keyed by device and
by a period as long as a run may take: a run is followed in the period in which it
starts, which sees the events of the next period too. So a busy device is spread
over tasks, and one task holds its events of two periods at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidewater.operators.windows import us
from tidewater.plans.patterns import is_hot
from tidewater.sources.tables import read_table
from tidewater.streaming.replay import closing_row, run_in_increments

LIMIT = us(8, "h")
OUTCOMES = {"end": "finished", "reset": "reset", "start": "restarted"}
RUN = "device_id string, start_id long, start_us long, outcome string, close_id long, close_us long, hot_events long"
STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class RunFollower(StatefulProcessor):
    """Emits a run when it closes, or when the watermark has passed its time limit."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", "start_id long, start_us long, hot_events long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        device, period = key
        found, before = [], tuple(self.run.get()) if self.run.exists() else None
        run = before
        events = pd.concat(list(rows)).sort_values(["at", "event_id"])
        for at, event_id, name, hot in zip(events["at"].tolist(), events["event_id"].tolist(), events["name"], events["hot"].tolist()):
            if run and at > run[1] + LIMIT:
                found.append((device, run[0], run[1], "timed_out", None, None, run[2]))
                run = None
            if name in OUTCOMES:
                if run:
                    found.append((device, run[0], run[1], OUTCOMES[name], event_id, at, run[2]))
                run = (event_id, at, 0) if name == "start" and at // LIMIT == period else None
                hot = hot and run is None
            if run and hot:
                run = (run[0], run[1], run[2] + 1)
        if before and (run is None or run[0] != before[0]):
            self.handle.deleteTimer(_timer(before[1]))
        if run is None:
            self.run.clear()
        else:
            self.run.update(run)
            if before is None or run[0] != before[0]:
                self.handle.registerTimer(_timer(run[1]))
        yield _frame(found)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        run = tuple(self.run.get()) if self.run.exists() else None
        self.run.clear()
        yield _frame([(key[0], run[0], run[1], "timed_out", None, None, run[2])] if run else [])

    def close(self) -> None:
        pass


def _timer(start_us: int) -> int:
    """The first whole millisecond after a run's last moment."""
    return (start_us + LIMIT) // 1000 + 1


def _frame(found: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(found, columns=["device_id", "start_id", "start_us", "outcome", "close_id", "close_us", "hot_events"])
    return frame.astype({c: "Int64" for c in ("start_id", "start_us", "close_id", "close_us", "hot_events")})


def follow_runs(events: DataFrame) -> DataFrame:
    """Outcomes of the runs in a stream of device events that comes in order of ts."""
    told = events.withWatermark("ts", "0 seconds").withColumn("hot", is_hot()).where(F.col("hot") | F.col("name").isin(*OUTCOMES))
    at = F.unix_micros("ts")
    period = F.floor(at / F.lit(LIMIT))
    keyed = told.select("device_id", F.explode(F.array(period - 1, period)).alias("period"), "ts", at.alias("at"), "event_id", "name", "hot")
    return keyed.groupBy("device_id", "period").transformWithStateInPandas(RunFollower(), RUN, "append", "eventTime")


def replay_runs(events: DataFrame) -> tuple[str, str]:
    """Follow the runs in a table of events replayed in order of ts, with restarts; returns the folders of outcomes and of the checkpoint.

    A closing row moves the watermark past every run that is still open at the end.
    """
    spark, holder = events.sparkSession, {}

    def start(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        out = holder.setdefault("out", checkpoint.rsplit("/", 1)[0] + "/runs")
        return (follow_runs(stream).writeStream.outputMode("append").format("parquet").option("path", out)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    earlier = {name: spark.conf.get(name) for name in STORE}
    try:
        for name, value in STORE.items():
            spark.conf.set(name, value)
        replay = run_in_increments(events, "ts", start, "device-runs", closing=closing_row(events, "ts", "30 DAYS", name="end"))
    finally:
        for name, value in earlier.items():
            spark.conf.set(name, value)
    return holder["out"], replay.checkpoint


def device_run_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How each device run came out: finished, reset, started again, or timed out after eight hours.

    ``hot_events`` counts the device's hot events while the run was open.
    """
    out, _ = replay_runs(read_table(spark, base, "pattern_events").select("device_id", "event_id", "ts", "type", "name", "temp"))
    return spark.read.schema(RUN).parquet(out).select(
        "device_id", "start_id", F.timestamp_micros("start_us").alias("start_ts"), "outcome", "close_id",
        F.timestamp_micros("close_us").alias("close_ts"), "hot_events")


DEVICE_RUN_OUTCOMES_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, event_id) AS n,
                  CAST(coalesce(type = 'temperature' AND temp >= 35 AND NOT isnan(temp), false) AS INTEGER) AS hot
           FROM pattern_events WHERE ts IS NOT NULL),
h AS (SELECT *, sum(hot) OVER (PARTITION BY device_id ORDER BY n) AS so_far FROM e),
t AS (SELECT *, max(so_far) OVER (PARTITION BY device_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 8 HOURS FOLLOWING) AS by_limit FROM h),
c AS (SELECT *, lead(struct_pack(id := event_id, ts := ts, name := name, so_far := so_far - hot)) OVER (PARTITION BY device_id ORDER BY n) AS closing
      FROM t WHERE name IN ('start', 'end', 'reset')),
r AS (SELECT *, coalesce(closing.ts <= ts + INTERVAL 8 HOURS, false) AS closed FROM c WHERE name = 'start')
SELECT device_id, event_id AS start_id, ts AS start_ts,
       CASE WHEN NOT closed THEN 'timed_out' WHEN closing.name = 'end' THEN 'finished' WHEN closing.name = 'reset' THEN 'reset' ELSE 'restarted' END AS outcome,
       CASE WHEN closed THEN closing.id END AS close_id, CASE WHEN closed THEN closing.ts END AS close_ts,
       CAST(CASE WHEN closed THEN closing.so_far ELSE by_limit END - so_far AS BIGINT) AS hot_events
FROM r
"""
