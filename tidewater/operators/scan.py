"""Ordered scans that stay parallel under skew.

A running aggregate over an order (per key, or over a whole table) is the
basis of rolling reductions, watermarks, sequence numbers, as-of joins,
sessions and event patterns. A plain ``Window.partitionBy(key).orderBy(t)``
puts every row of a key in one task, and a window without a key puts the
whole table in one task. Both fail when one key holds a third of the data.

The scan here cuts the order column into contiguous ranges (buckets) from
approximate quantiles, so each bucket holds about the same number of rows and
equal order values always share a bucket. It then

1. aggregates each (key, bucket) and prefix-combines those small totals over
   the buckets of a key (the *carry*),
2. runs the window inside each (key, bucket) only, and
3. combines the carry with the in-bucket value.

Only associative aggregates are supported: sum, count, min and max. ``min``
and ``max`` of a struct give first/last/arg-min/arg-max. Cut points are
collected to the driver; their number is a parameter, not a function of the
data size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

BUCKET = "_bkt"
_ORDER_VALUE = "_bkt_v"


def default_buckets(df: DataFrame) -> int:
    """Four buckets per task slot: enough parallelism, small carry tables."""
    return max(2, 4 * df.sparkSession.sparkContext.defaultParallelism)


def _as_number(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(col)).cast("double")
    return F.col(col).cast("double")


def with_buckets(df: DataFrame, col: str, n_buckets: int | None = None, out: str = BUCKET) -> DataFrame:
    """Add an int column ``out``: the quantile range of ``col`` holding the row.

    Equal values of ``col`` always get the same bucket and buckets follow the
    order of ``col``. Nulls go to bucket 0, matching an ascending, nulls-first
    order.
    """
    nb = n_buckets or default_buckets(df)
    value = F.coalesce(_as_number(df, col), F.lit(float("-inf")))
    staged = df.withColumn(_ORDER_VALUE, value)
    if nb <= 1:
        return staged.drop(_ORDER_VALUE).withColumn(out, F.lit(0))
    probs = [i / nb for i in range(1, nb)]
    # Half a bucket of rank error keeps buckets within about 2x of even; results never depend on it.
    cuts = staged.where(F.col(_ORDER_VALUE) > float("-inf")).approxQuantile(_ORDER_VALUE, probs, 1.0 / (2 * nb))
    splits = [float("-inf")] + sorted({c for c in cuts if c is not None}) + [float("inf")]
    if len(splits) < 3:
        return staged.drop(_ORDER_VALUE).withColumn(out, F.lit(0))
    bucketizer = Bucketizer(splits=splits, inputCol=_ORDER_VALUE, outputCol=out, handleInvalid="keep")
    return bucketizer.transform(staged).withColumn(out, F.col(out).cast("int")).drop(_ORDER_VALUE)


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` is sum, count, min or max of ``value``."""

    name: str
    kind: str
    value: Column


_COMBINE_TOTAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_COMBINE_CARRY = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _merge(kind: str, inner: Column, carry: Column) -> Column:
    if kind == "count":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "sum":
        both_null = inner.isNull() & carry.isNull()
        return F.when(~both_null, F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    if kind == "min":
        return F.least(inner, carry)
    return F.greatest(inner, carry)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket_col: str,
    aggs: list[Agg],
    frame: str = "preceding",
    include_current: bool = True,
    peers_col: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to (or after) each row.

    ``order`` must be a total order within a key (ties only between rows
    that are interchangeable), and its leading column must be ``bucket_col``
    so that buckets follow the order. If ``df`` already carries a bucket
    column from ``with_buckets`` on the same order column, it is reused.

    ``frame`` is ``preceding`` (rows before) or ``following`` (rows after, for
    ``order`` columns without a direction of their own, which ascend);
    ``include_current`` adds the row itself. With ``peers_col`` (a timestamp
    or long equal to the leading order value) the frame is by value instead
    of by row: rows with equal ``peers_col`` are all in or all out together.
    """
    reuse = BUCKET in df.columns
    staged = df if reuse else with_buckets(df, bucket_col, n_buckets)
    part = [*keys, BUCKET]
    tmp_cols = []
    for i, agg in enumerate(aggs):
        staged = staged.withColumn(f"_scan_in{i}", agg.value)
        tmp_cols.append(f"_scan_in{i}")

    # A frame that ends with the partition is computed anew for every row. Read backwards it is
    # a frame that begins with the partition, which grows row by row.
    def in_turn(columns: list[Column]) -> list[Column]:
        return columns if frame == "preceding" else [c.desc_nulls_last() for c in columns]

    # Per (key, bucket) totals, then the combination of all earlier (or later) buckets.
    totals = staged.groupBy(*part).agg(
        *[_COMBINE_TOTAL[a.kind](F.col(c)).alias(c) for a, c in zip(aggs, tmp_cols)]
    )
    by_bucket = Window.partitionBy(*keys).orderBy(*in_turn([F.col(BUCKET)])).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part,
        *[_COMBINE_CARRY[a.kind](F.col(c)).over(by_bucket).alias(f"_scan_carry{i}") for i, (a, c) in enumerate(zip(aggs, tmp_cols))],
    )

    # In-bucket running value.
    if peers_col is not None:
        dtype = staged.schema[peers_col].dataType
        pv = F.unix_micros(F.col(peers_col)) if isinstance(dtype, TimestampType) else F.col(peers_col).cast(LongType())
        staged = staged.withColumn("_scan_peer", pv)
        w = Window.partitionBy(*part).orderBy(*in_turn([F.col("_scan_peer")]))
        w = w.rangeBetween(Window.unboundedPreceding, 0 if include_current else -1)
    else:
        w = Window.partitionBy(*part).orderBy(*in_turn(order))
        w = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)

    # Null keys are a group like any other, so the carry must find them too.
    carry = carry.withColumnsRenamed({c: f"_scan_key_{c}" for c in part})
    same = [F.col(c).eqNullSafe(F.col(f"_scan_key_{c}")) for c in part]
    joined = staged.join(carry, same, "left").drop(*[f"_scan_key_{c}" for c in part])
    inner = [_COMBINE_TOTAL[a.kind](F.col(c)).over(w) for a, c in zip(aggs, tmp_cols)]
    out = joined.select(
        "*",
        *[_merge(a.kind, inner[i], F.col(f"_scan_carry{i}")).alias(a.name) for i, a in enumerate(aggs)],
    )
    drop = [*tmp_cols, *[f"_scan_carry{i}" for i in range(len(aggs))]]
    if not reuse:
        drop.append(BUCKET)
    if peers_col is not None:
        drop.append("_scan_peer")
    return out.drop(*drop)


def row_numbers(
    df: DataFrame, keys: list[str], order: list[Column], bucket_col: str, name: str = "rn", n_buckets: int | None = None
) -> DataFrame:
    """1-based position of each row within its key (or the whole table) in ``order``."""
    return running(df, keys, order, bucket_col, [Agg(name, "count", F.lit(1))], n_buckets=n_buckets)
