"""Joins: as-of (latest value), interval and window joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running
from tidewater.operators.windows import floor_time, us


def attach(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, where null equals null; the keys stay once."""
    other = {k: f"_right_{k}" for k in keys}
    same = [F.col(k).eqNullSafe(F.col(o)) for k, o in other.items()]
    return left.join(right.withColumnsRenamed(other), same, "left").drop(*other.values())


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    left_time: str,
    right_time: str,
    right_order: list[str],
    value_cols: list[str],
    n_buckets: int | None = None,
) -> DataFrame:
    """For each left row, the right row with the largest time <= the left time.

    Among right rows with equal time, the one greatest in ``right_order``
    wins. Keys may be empty for an unkeyed control feed. Left rows with a
    null time get nulls. The result is the left rows plus ``value_cols`` and
    ``asof_time`` (the matched right time).

    Both inputs are tagged and unioned, then one ordered scan keeps the
    greatest right row seen so far; a right row sorts before a left row of the
    same instant, so it applies at that instant. Nothing is broadcast and no
    key is gathered in one task.
    """
    payload = F.struct(
        F.col(right_time).alias("t"),
        *[F.col(c).alias(f"o{i}") for i, c in enumerate(right_order)],
        *[F.col(c).alias(c) for c in value_cols],
    )
    r = right.where(F.col(right_time).isNotNull()).select(
        *[F.col(rk).alias(lk) for lk, rk in zip(left_keys, right_keys)],
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        payload.alias("_payload"),
    )
    l_rows = left.select(
        *[F.col(k) for k in left_keys],
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_row"),
    )
    both = r.unionByName(l_rows, allowMissingColumns=True)
    scanned = running(
        both,
        left_keys,
        [F.col("_t"), F.col("_side")],
        "_t",
        [Agg("_latest", "max", F.col("_payload"))],
        n_buckets=n_buckets,
    )
    known = F.col("_t").isNotNull()
    return scanned.where(F.col("_side") == 1).select(
        "_row.*",
        *[F.when(known, F.col(f"_latest.{c}")).alias(c) for c in value_cols],
        F.when(known, F.col("_latest.t")).alias("asof_time"),
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    lower_us: int,
    upper_us: int,
) -> DataFrame:
    """Pairs with equal keys and ``l + lower <= r <= l + upper`` (both bounds included).

    The range predicate becomes an equi-join on a time bin of width
    ``upper - lower``: each right row is copied to the bins its tolerance
    range can touch, so a hot key is spread over its time bins instead of
    meeting all its partners in one task.
    """
    width = max(1, upper_us - lower_us)
    lt = F.unix_micros(F.col(left_time))
    rt = F.unix_micros(F.col(right_time))
    lbin = F.floor((lt + F.lit(lower_us).cast("long")) / F.lit(width).cast("long"))
    l2 = left.withColumn("_bin", lbin)
    # Right rows go to each bin b where the left range [l+lower, l+upper] with
    # floor((l+lower)/width) = b may contain r: b*width <= r and (b+1)*width + width > r.
    r_hi = F.floor(rt / F.lit(width).cast("long"))
    r2 = right.withColumn("_bin", F.explode(F.sequence(r_hi - 1, r_hi)))
    cond = (
        (l2[left_key] == r2[right_key])
        & (l2["_bin"] == r2["_bin"])
        & (rt >= lt + F.lit(lower_us).cast("long"))
        & (rt <= lt + F.lit(upper_us).cast("long"))
    )
    return l2.join(r2, cond, "inner").drop(l2["_bin"]).drop(r2["_bin"])


def window_pairs_tumbling(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                          left_time: str, right_time: str, size_us: int) -> DataFrame:
    """Pairs with equal keys in the same epoch-aligned tumbling window; adds ``window_start``."""
    l2 = left.withColumn("window_start", floor_time(F.col(left_time), size_us))
    r2 = right.withColumn("_rw", floor_time(F.col(right_time), size_us))
    cond = (l2[left_key] == r2[right_key]) & (l2["window_start"] == r2["_rw"])
    return l2.join(r2, cond, "inner").drop("_rw")


def window_pairs_sliding(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         left_time: str, right_time: str, size_us: int, slide_us: int) -> DataFrame:
    """Pairs with equal keys once for every sliding window holding both; adds ``window_start``.

    Rows meet once, as pairs less than a window apart, and only then come the
    windows that a pair shares. So rows are not copied to all their windows.
    """
    k = size_us // slide_us
    near = k * slide_us - 1
    pairs = interval_join(left, right, left_key, right_key, left_time, right_time, -near, near)
    slide = F.lit(slide_us).cast("long")
    latest = [F.floor(F.unix_micros(t) / slide) for t in (left_time, right_time)]  # each row's last window, counted in slides
    first, last = F.greatest(*latest) - (k - 1), F.least(*latest)
    shared = pairs.withColumn("_window", F.explode(F.when(first <= last, F.sequence(first, last))))
    return shared.withColumn("window_start", F.timestamp_micros(F.col("_window") * slide)).drop("_window")


def may_share_session(rows: DataFrame, key: str, ts: str, side: str, gap_us: int, span_us: int = us(1, "h")) -> DataFrame:
    """Leave out rows whose session, with a fixed gap, certainly holds one value of ``side`` only.

    Rows meet per key in spans of time, so a hot key is spread over tasks. A session that
    comes within the gap of its span's edge may go on in the next span, so it is kept. What
    is left out are whole sessions, so all others stay as they are. Rows without a key or a time go too.
    """
    t, span = F.col("_t"), F.lit(span_us).cast("long")
    edge = lambda first, last: (F.pmod(first, span) < gap_us) | (F.pmod(last, span) >= span - gap_us)
    timed = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_t", F.unix_micros(ts))
    by_time = Window.partitionBy(key, "_span").orderBy("_t")
    begins, ends = t - F.lag(t).over(by_time) > gap_us, F.lead(t).over(by_time) - t > gap_us
    placed = timed.withColumn("_span", F.floor(t / span)).withColumns({
        "_begins": F.coalesce(begins, F.lit(True)), "_ends": F.coalesce(ends, F.lit(True))})
    # Most sessions of sparse data are a single row, which needs no more than a look at its neighbours.
    several = placed.where(~(F.col("_begins") & F.col("_ends")) | edge(t, t))
    session = Window.partitionBy(key, "_span", "_first")
    told = several.withColumn("_first", F.max(F.when(F.col("_begins"), t)).over(by_time)).withColumns({
        "_last": F.max(t).over(session), "_mixed": F.min(side).over(session) != F.max(side).over(session)})
    return told.where(F.col("_mixed") | edge(F.col("_first"), F.col("_last"))).select(*rows.columns)
