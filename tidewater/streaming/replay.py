"""Replay tables as ordered streams, and run a query over them in increments.

A stored table has no arrival order, but its arrival-time column does. The
replay cuts that column into quantile ranges. Each range is written once, by as
many tasks as it needs, into the feed folder of a file-source stream, and the
query then runs to the end of what is there: one range per micro-batch, oldest
first. Rows with equal arrival time always share a range. Tables that are
replayed together are cut at the same times, so their streams advance side by side.

The query stops after each range and restarts from its checkpoint for the next,
so every run exercises recovery. The feed folders go when the last range is done.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from tidewater.session import run_dir


@dataclass
class Replay:
    work: str
    checkpoint: str


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _ranges(tables: list[tuple[DataFrame, str]], slices: int) -> Callable[[DataFrame, str, int], Column]:
    """The condition for range ``k`` of a table's arrival column, which a Parquet scan can use to skip the rest.

    Nulls are in the first range.
    """
    timed = lambda df, col: isinstance(df.schema[col].dataType, TimestampType)
    number = lambda df, col: F.unix_micros(col) if timed(df, col) else F.col(col).cast("long")
    arrivals = reduce(DataFrame.union, [df.select(number(df, col).alias("at")) for df, col in tables])
    cuts = arrivals.agg(F.percentile_approx("at", [k / slices for k in range(1, slices)], 1000)).first()[0] if slices > 1 else []
    cuts = cuts or [0] * (slices - 1)

    def within(df: DataFrame, col: str, k: int) -> Column:
        value = lambda cut: F.timestamp_micros(F.lit(cut)) if timed(df, col) else F.lit(cut)
        after = F.col(col) > value(cuts[k - 1]) if k else F.lit(True)
        until = F.col(col) <= value(cuts[k]) if k < slices - 1 else F.lit(True)
        return after & until if k else F.col(col).isNull() | until

    return within


def closing_row(df: DataFrame, time: str, beyond: str, **others: str) -> DataFrame:
    """One row whose ``time`` is later than all others by ``beyond``; its other columns are null but for ``others``."""
    late = df.agg((F.max(time) + F.expr(f"INTERVAL {beyond}")).alias(time))
    return late.select(*[F.col(c) if c == time else F.lit(others.get(c)).cast(df.schema[c].dataType).alias(c) for c in df.columns])


def run_together(
    tables: dict[str, tuple[DataFrame, str]],
    start: Callable[[dict[str, DataFrame], str], StreamingQuery],
    name: str,
    slices: int = 4,
    closing: dict[str, DataFrame] | None = None,
) -> Replay:
    """Replay tables, each with its arrival column, side by side through the query built by ``start(streams, checkpoint)``.

    ``start`` must use ``trigger(availableNow=True)``. Rows of ``closing`` follow after the
    last range: with times beyond all others, they move watermarks past what is still open.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    work = run_dir(spark, name)
    replay = Replay(work, f"{work}/checkpoint")
    within = _ranges(list(tables.values()), slices)
    for k in range(slices + bool(closing)):
        for feed, (df, col) in tables.items():
            part = df.where(within(df, col, k)) if k < slices else closing.get(feed, df.limit(0))
            part.select(df.columns).write.mode("append").parquet(f"{work}/feed/{feed}")
        query = start({feed: spark.readStream.schema(df.schema).parquet(f"{work}/feed/{feed}") for feed, (df, _) in tables.items()}, replay.checkpoint)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    _delete(spark, f"{work}/feed")
    return replay


def run_in_increments(df: DataFrame, order_col: str, start: Callable[[DataFrame, str], StreamingQuery], name: str, slices: int = 4, closing: DataFrame | None = None) -> Replay:
    """Replay one table in arrival order through the query built by ``start(stream, checkpoint)``."""
    return run_together({"rows": (df, order_col)}, lambda streams, checkpoint: start(streams["rows"], checkpoint), name, slices, None if closing is None else {"rows": closing})
