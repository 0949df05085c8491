"""Run numpy code over the columns of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


def with_columns(df: DataFrame, inputs: list[str], new: dict[str, str], compute: Callable) -> DataFrame:
    """``df`` with columns that ``compute`` makes from Arrow arrays of ``inputs``, batch by batch.

    ``new`` maps each made column to its Spark type; a column of ``df`` that has
    such a name already is replaced.
    """
    kept = [c for c in df.columns if c not in new]
    fields = [StructField(name, _parse_datatype_string(kind)) for name, kind in new.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = compute(*(batch.column(c) for c in inputs))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], names=[*kept, *new])
        pa.default_memory_pool().release_unused()  # the process may wait long for its next task

    if set(inputs) - set(kept):
        raise ValueError(f"inputs {sorted(set(inputs) - set(kept))} would be replaced")
    return df.mapInArrow(run, StructType([*df.select(kept).schema.fields, *fields]))


def row_slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[slice]:
    """Cut a column of texts into runs of rows of about ``most_bytes``; a longer text has a run of its own."""
    sizes = pc.binary_length(column.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes + 16)
    start = 0
    while start < len(column):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most_bytes, side="right")))
        yield slice(start, stop)
        start = stop


def crc_share(column: Column, parts: int) -> Column:
    """``crc32`` of a column's text, modulo ``parts``; a null counts as empty text."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % parts


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 4096) -> Iterator[pa.Table]:
    """Regroup sorted batches so that each table holds every row of the groups in it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        turns = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        cut = int(turns[-1]) if len(turns) else 0
        if waiting and not cut and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting = []
        if cut and sum(b.num_rows for b in waiting) + cut >= least_rows:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)]).combine_chunks()
            waiting, batch = [], batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the links ``a``-``b``."""
    roots = np.arange(n)
    while len(a):
        low = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        roots = roots[roots]
        apart = roots[a] != roots[b]
        a, b = a[apart], b[apart]
    while (roots[roots] != roots).any():
        roots = roots[roots]
    return roots
