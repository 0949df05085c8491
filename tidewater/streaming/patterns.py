"""Event pattern matching on a stream, with events held in keyed state until their order is final.

Device events arrive out of order (up to minutes late), but a pattern needs
each device's events in (ts, event_id) order. Each device's state buffers
events until the watermark passes them; those are then final and are fed, in
order, through the matcher, which keeps the last final event and the partial
matches still waiting for their 'end'. An event-time timeout wakes idle
devices when the watermark passes their oldest buffered event. When the input
ends, what is still buffered is read from the state store and finished the
same way, so the result equals the batch matcher's.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources.tables import read_table
from tidewater.streaming.replay import run_in_increments

STATE = (
    "pending array<struct<ts_us:bigint,event_id:bigint,type:string,name:string,temp:double>>, "
    "last struct<ts_us:bigint,event_id:bigint,type:string,temp:double>, "
    "open array<struct<start_id:bigint,middle_id:bigint,start_us:bigint>>"
)
MATCH = "device_id string, start_id bigint, middle_id bigint, end_id bigint, start_us bigint, end_us bigint"


def _hot(event) -> bool:
    return event[2] == "temperature" and event[4] is not None and not pd.isna(event[4]) and event[4] >= 35


def advance(device: str, events: list, last, open_matches: list) -> tuple[list, object, list]:
    """Feed final events, in order, through the matcher; returns (matches, last event, open partial matches)."""
    matches = []
    for ev in events:
        ts_us, event_id, etype, name, temp = ev
        if name == "end" and open_matches:
            matches += [(device, s, m, event_id, s_us, ts_us) for s, m, s_us in open_matches]
            open_matches = []
        if last is not None and last[2] == "temperature" and _hot(ev):
            open_matches = open_matches + [(last[1], event_id, last[0])]
        last = (ts_us, event_id, etype, temp)
    return matches, last, open_matches


def _as_events(rows) -> list:
    return [tuple(None if (isinstance(x, float) and pd.isna(x)) else x for x in r) for r in rows]


def _match_step(key, chunks, state) -> Iterator[pd.DataFrame]:
    device = key[0]
    pending, last, open_matches = ([], None, [])
    if state.exists:
        pending, last, open_matches = list(state.get[0] or []), state.get[1], list(state.get[2] or [])
        pending = _as_events(pending)
        open_matches = [tuple(m) for m in open_matches]
        last = tuple(last) if last is not None else None
    for chunk in chunks:
        micros = chunk["ts"].to_numpy().astype("datetime64[us]").astype("int64")
        fresh = zip(micros.tolist(), chunk["event_id"].tolist(), chunk["type"].tolist(), chunk["name"].tolist(),
                    chunk["temp"].tolist())
        pending += _as_events(fresh)
    watermark_us = state.getCurrentWatermarkMs() * 1000
    pending.sort(key=lambda e: (e[0], e[1]))
    ready = [e for e in pending if e[0] < watermark_us]
    pending = [e for e in pending if e[0] >= watermark_us]
    matches, last, open_matches = advance(device, ready, last, open_matches)
    state.update((pending, last, open_matches))
    if pending:
        state.setTimeoutTimestamp(pending[0][0] // 1000 + 1)
    if matches:
        yield pd.DataFrame(matches, columns=["device_id", "start_id", "middle_id", "end_id", "start_us", "end_us"])


def _seq(value) -> list:
    return [] if value is None else list(value)


def _fields(item, names: tuple[str, ...]) -> tuple:
    return tuple(item[n] for n in names) if isinstance(item, dict) else tuple(item)


def _flush(states: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Finish every device's still-buffered events once the input has ended."""
    for batch in states:
        out = []
        for device, st in zip(batch["device_id"], batch["state"]):
            names = ("ts_us", "event_id", "type", "name", "temp")
            pending = sorted(_as_events([_fields(e, names) for e in _seq(st["pending"])]), key=lambda e: (e[0], e[1]))
            last = None if st["last"] is None else _fields(st["last"], ("ts_us", "event_id", "type", "temp"))
            open_matches = [_fields(m, ("start_id", "middle_id", "start_us")) for m in _seq(st["open"])]
            found, _, _ = advance(device, pending, last, open_matches)
            out += found
        if out:
            yield pd.DataFrame(out, columns=["device_id", "start_id", "middle_id", "end_id", "start_us", "end_us"])


def stream_temperature_alerts(spark: SparkSession, base: str, disorder: str = "1 hour") -> DataFrame:
    """Temperature alert matches from the device events replayed as a restarted stream, in arrival order."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    holder = {}

    def start(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        out = holder.setdefault("out", checkpoint.rsplit("/", 1)[0] + "/alerts")
        holder["checkpoint"] = checkpoint
        matched = stream.withWatermark("ts", disorder).groupBy("device_id").applyInPandasWithState(
            _match_step, MATCH, STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
        return (matched.writeStream.outputMode("append").format("parquet").option("path", out)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    events = read_table(spark, base, "pattern_events").select("device_id", "event_id", "ts", "type", "name", "temp")
    run_in_increments(events, "event_id", start, "stream-alerts")
    emitted = spark.read.schema(MATCH).parquet(holder["out"])
    state = spark.read.format("statestore").load(holder["checkpoint"]).select(
        F.col("key.device_id").alias("device_id"), F.col("value.groupState").alias("state")
    )
    flushed = state.mapInPandas(_flush, MATCH)
    both = emitted.unionByName(flushed)
    return both.select(
        "device_id", "start_id", "middle_id", "end_id",
        F.timestamp_micros("start_us").alias("start_ts"), F.timestamp_micros("end_us").alias("end_ts"),
    )
