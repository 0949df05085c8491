"""Aggregates written by users: numpy code that runs before and after the shuffle.

Rows become partial states in the tasks that read them, so only states are
shuffled, and a key with very many rows is no burden to the task that merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class UserAggregate(Protocol):
    """``state`` and ``output`` map column names to Spark types.

    Each function handles many groups at once: ``group`` has the number of each row's
    group, from 0 to ``count - 1``, and results have one value per group. A state of no
    rows is never asked for, so ``add`` creates it too.
    """

    state: dict[str, str]
    output: dict[str, str]

    def add(self, group: np.ndarray, count: int, *columns: np.ndarray) -> list[np.ndarray]: ...

    def merge(self, group: np.ndarray, count: int, *states: np.ndarray) -> list[np.ndarray]: ...

    def result(self, *states: np.ndarray) -> list[np.ndarray]: ...


def aggregate_by(df: DataFrame, keys: list[str], inputs: list[str], aggregate: UserAggregate) -> DataFrame:
    """One row per distinct ``keys`` (null equals null) with the aggregate's output over ``inputs``, which hold no nulls."""
    names = list(aggregate.state)

    def fold(table: pa.Table, columns: list[str], function) -> pa.Table:
        group = table.select(keys).to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        first = np.unique(group, return_index=True)[1]
        made = function(group, len(first), *(table.column(c).to_numpy() for c in columns))
        return pa.table([*(table.column(k).take(pa.array(first)) for k in keys), *map(pa.array, made)], names=[*keys, *names])

    def before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from fold(pa.Table.from_batches([batch]), inputs, aggregate.add).combine_chunks().to_batches()

    def finished(table: pa.Table) -> list[pa.RecordBatch]:
        made = aggregate.result(*(table.column(c).to_numpy() for c in names))
        return pa.table([*(table.column(k) for k in keys), *map(pa.array, made)], names=[*keys, *aggregate.output]).combine_chunks().to_batches()

    def after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group of a batch may go on in the next
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                merged = fold(table if held is None else pa.concat_tables([held, table]), names, aggregate.merge)
                held = merged.slice(merged.num_rows - 1)
                yield from finished(merged.slice(0, merged.num_rows - 1))
        if held is not None:
            yield from finished(held)

    def schema(columns: dict[str, str]) -> StructType:
        made = StructType([df.schema[k] for k in keys])
        for name, kind in columns.items():
            made = made.add(name, kind)
        return made

    states = df.select(*keys, *inputs).mapInArrow(before, schema(aggregate.state))
    return states.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(after, schema(aggregate.output))
