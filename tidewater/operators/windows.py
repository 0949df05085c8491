"""Group windows: tumbling, sliding (by panes), sessions and count windows.

Time windows are ``[start, end)`` and aligned to the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.layout import tasks_for
from tidewater.operators.scan import BUCKET, with_buckets
from tidewater.session import shared_dir

MICROS = {"ms": 1_000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000}


def us(amount: int, unit: str) -> int:
    """A duration in microseconds, e.g. ``us(10, 's')``."""
    return amount * MICROS[unit]


def floor_time(ts: Column, size_us: int) -> Column:
    """Start of the epoch-aligned window of ``size_us`` holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_us).cast("long")))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def sliding_by_panes(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size_us: int,
    slide_us: int,
    aggs: dict[str, tuple[str, Column]],
) -> DataFrame:
    """Sliding-window aggregates computed from non-overlapping panes.

    Rows are first reduced per key and pane (a tumbling window of the slide;
    the size must be a multiple of it), so each row is touched once. Each
    pane then contributes to the ``size / slide`` windows that cover it.
    ``aggs`` maps an output name to (kind, value) with kind sum, count, min or
    max. Output columns: keys, window_start, window_end and the aggregates.
    """
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    per_window = size_us // slide_us
    first = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
    second = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    panes = df.groupBy(*keys, floor_time(F.col(ts), slide_us).alias("_pane")).agg(
        *[first[kind](value).alias(name) for name, (kind, value) in aggs.items()]
    )
    offsets = F.sequence(F.lit(0), F.lit(per_window - 1))
    fanned = panes.select(
        "*",
        F.explode(offsets).alias("_k"),
    ).withColumn("window_start", F.timestamp_micros(F.unix_micros("_pane") - F.col("_k").cast("long") * F.lit(slide_us).cast("long")))
    out = fanned.groupBy(*keys, "window_start").agg(
        *[second[kind](F.col(name)).alias(name) for name, (kind, _) in aggs.items()]
    )
    return out.select(
        *keys,
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us).cast("long")).alias("window_end"),
        *aggs.keys(),
    )


def _within_ranges(df: DataFrame, keys: list[str], ts: str, gap_us: Column, n_buckets: int | None, tasks: int) -> DataFrame:
    """Add each row's time range, ``_span_end`` and ``_local``: its session's start (micros) as seen inside the range."""
    micros = F.unix_micros(F.col(ts))
    staged = with_buckets(df.withColumn("_span_end", micros + gap_us), ts, n_buckets).withColumn("_t", micros)
    staged = staged.repartition(tasks, *keys, BUCKET)
    by_time = Window.partitionBy(*keys, BUCKET).orderBy("_t")
    reach = F.max("_span_end").over(by_time.rangeBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("_reach").isNull() | (F.col("_t") > F.col("_reach")), F.col("_t"))
    local = F.max(starts).over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return staged.withColumn("_reach", reach).withColumn("_local", local).drop("_t", "_reach")


def _across_ranges(rows: DataFrame, keys: list[str], out: str, tasks: int) -> DataFrame:
    """Turn ``_local`` starts into session starts: a session that an earlier range reaches into began there.

    One row per key and range says how far earlier ranges reach and where their
    last session began; local starts at or before that reach belong to it.
    """
    own = [*keys, BUCKET]
    totals = rows.groupBy(*own).agg(F.max("_span_end").alias("_end"), F.max("_local").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carried", F.max("_end").over(earlier))
    began = F.when(F.col("_carried").isNull() | (F.col("_last") > F.col("_carried")), F.col("_last"))
    place = F.struct(*own).alias("_place")  # one value for key and range, in which null equals null
    carry = carry.withColumn("_open", F.max(began).over(earlier)).select(place, "_carried", "_open")
    joined = rows.select("*", place).repartition(tasks, "_place").join(carry, "_place", "left")
    start = F.when(F.col("_carried").isNull() | (F.col("_local") > F.col("_carried")), F.col("_local")).otherwise(F.col("_open"))
    return joined.withColumn(out, F.timestamp_micros(start)).drop("_place", "_carried", "_open", "_local", BUCKET)


def session_starts(
    df: DataFrame,
    keys: list[str],
    ts: str,
    gap_us: Column,
    out: str = "session_start",
    n_buckets: int | None = None,
) -> DataFrame:
    """Label each row with the start of its session.

    A row spans ``[ts, ts + gap)`` (the gap may differ per row). Per key,
    spans that overlap or touch form one session, so with a fixed gap two
    rows exactly one gap apart still share a session. Sessions form inside
    time ranges first, so no key is gathered in one task. Also adds
    ``_span_end`` (micros) for computing the session end. ``sessions`` is
    cheaper where only totals per session are needed.
    """
    tasks = tasks_for(df)
    return _across_ranges(_within_ranges(df, keys, ts, gap_us, n_buckets, tasks), keys, out, tasks)


def sessions(
    df: DataFrame,
    keys: list[str],
    ts: str,
    gap_us: Column,
    aggs: dict[str, tuple[str, Column]],
    n_buckets: int | None = None,
) -> DataFrame:
    """One row per session: keys, session_start, session_end and the aggregates.

    Sessions are those of ``session_starts``; ``aggs`` maps an output name to
    (kind, value) with kind sum, count, min or max. Rows are reduced to
    sessions within their time range, written to the shared folder, and only
    these are joined up across ranges.
    """
    first = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
    second = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    shared_dir(df.sparkSession)
    tasks = tasks_for(df)
    local = _within_ranges(df, keys, ts, gap_us, n_buckets, tasks).groupBy(*keys, BUCKET, "_local").agg(
        F.max("_span_end").alias("_span_end"), *[first[kind](value).alias(name) for name, (kind, value) in aggs.items()]
    ).checkpoint()
    return _across_ranges(local, keys, "session_start", tasks).groupBy(*keys, "session_start").agg(
        F.timestamp_micros(F.max("_span_end")).alias("session_end"),
        *[second[kind](F.col(name)).alias(name) for name, (kind, _) in aggs.items()],
    )
