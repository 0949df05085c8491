"""Sequential per-key scans for logic that is not an associative aggregate.

Some operators carry state whose next value depends on the previous one in a
way no monoid captures (a delta trigger that re-arms at each firing, for
example). Those run as an ordered keyed scan: rows are hash-partitioned by
key, sorted by key and order inside each partition, and streamed through a
Python step function in Arrow batches. State is carried across batch
boundaries, so no key's rows are ever gathered in memory at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame


def ordered_keyed_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    step: Callable[[object, pd.DataFrame], tuple[object, pd.DataFrame]],
    init: Callable[[], object],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``step(state, rows_of_one_key_in_order)`` over each key's rows in order.

    ``step`` gets a contiguous, ordered run of one key's rows (a key may come
    in several runs when it spans Arrow batches) and the key's state, and
    returns the new state and the output rows for that run.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism * 2
    arranged = df.repartition(n, *keys).sortWithinPartitions(*[*keys], *order)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = None
        state = None
        for batch in batches:
            if batch.empty:
                continue
            key_frame = batch[keys]
            changes = (key_frame != key_frame.shift()).any(axis=1)
            run_ids = changes.cumsum()
            outs = []
            for _, run in batch.groupby(run_ids, sort=False):
                key = tuple(run.iloc[0][keys])
                if key != current_key:
                    current_key, state = key, init()
                state, out = step(state, run)
                if out is not None and len(out):
                    outs.append(out)
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return arranged.mapInPandas(scan, schema)
