"""Iteration: bulk rounds over a whole table.

The loop runs on the Spark driver over DataFrames, not over data. Lineage is cut
every few rounds with a reliable ``checkpoint()`` into the shared checkpoint
folder, so plans stay small and a lost executor recomputes at most a few
rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidewater.session import shared_dir


def iterate_bulk(df: DataFrame, step: Callable[[DataFrame], DataFrame], rounds: int,
                 checkpoint_every: int = 4) -> DataFrame:
    """Apply ``step`` to the whole table ``rounds`` times."""
    shared_dir(df.sparkSession)
    for i in range(1, rounds + 1):
        df = step(df)
        if i % checkpoint_every == 0 and i < rounds:
            df = df.checkpoint()
    return df
