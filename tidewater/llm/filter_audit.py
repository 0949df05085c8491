"""How filters of documents interact: what each one removes, in every order they can run in.

Rows are first counted by which filters they fail. Each such set of filters maps
to one wide integer whose fields hold its outcome at every step of every order;
times the count, and summed, one integer per part of the data holds the report.
A field has 64 bits, as many as any row count needs, so none runs into the next.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
OUTCOMES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


# A document fails a filter if its text meets the condition.
TEXT_FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(_words(text)) < 200,
    "B": lambda text: 100 * F.size(F.array_distinct(_words(text))) < 50 * F.size(_words(text)),
    "C": lambda text: 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.length(text),
    "D": lambda text: text.rlike("[#$%&*|]"),
}
COPY_FILTER = "E"


def _orders(filters: str) -> np.ndarray:
    return np.array(list(permutations(range(len(filters)))))


def packed_outcomes(filters: str, failed: int, good: bool, toxic: bool) -> int:
    """One document's outcome at every step of every order, as fields of a wide integer.

    Bit ``k`` of ``failed`` stands for the filter ``filters[k]``.
    """
    orders = _orders(filters)
    fails = (failed >> orders) & 1
    so_far = fails.cumsum(axis=1)
    removed = fails * (so_far == 1)
    fields = np.stack([so_far == 0, removed, fails * (so_far > 1), fails * (failed == 1 << orders), removed * good, removed * toxic], axis=-1)
    return int.from_bytes(fields.astype("<u8").tobytes(), "little")


def unpack(filters: str, total: int) -> np.ndarray:
    """The fields of a sum of such integers: ``[order, step, outcome]``."""
    orders = _orders(filters)
    return np.frombuffer(total.to_bytes(orders.size * len(OUTCOMES) * 8, "little"), "<u8").reshape(*orders.shape, len(OUTCOMES)).astype(np.int64)


def _failures(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str, text_filters: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Count documents by ``part``, ``failed`` text filters, ``good`` and ``toxic``: ``copies`` of earlier documents, and ``first`` ones."""
    text = F.coalesce(text_col, F.lit(""))
    failed = sum((F.when(test(text), 1 << k).otherwise(0) for k, test in enumerate(text_filters.values())), F.lit(0))
    facts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    told = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    known = facts.join(told, "doc_id", "left").fillna(False, ["good", "toxic"])
    alike = ["digest", "part", "failed", "good", "toxic"]
    # One row per document first, then per text: copies add up before any task sees all of them.
    by_id = known.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    by_text = by_id.groupBy(*alike).agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("least"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"),
        F.sum("n").alias("n"),
    )
    smallest = F.min("least.doc_id").over(Window.partitionBy("digest"))
    first = F.col("unnamed") + F.when(F.col("least.doc_id") == smallest, F.col("least.n")).otherwise(0)
    return by_text.withColumn("first", first).groupBy("part", "failed", "good", "toxic").agg(F.sum("first").alias("first"), F.sum(F.col("n") - F.col("first")).alias("copies"))


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source", text_filters: dict[str, Callable[[Column], Column]] = TEXT_FILTERS) -> DataFrame:
    """What each filter removes, in every order of the filters, for each value of ``part_col``.

    Filters are ``text_filters`` and ``E``: the text is identical to that of a
    document with a smaller id, in whatever part. ``labels`` has ``doc_id``, ``quality``
    and ``toxic``. Returns for every part, ``filter_order`` and ``step`` (from 1) the
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its
    filter, but an earlier one removed them), ``unique_fails`` (they fail this filter
    only), ``good_lost`` and ``toxic_lost`` (removed here with quality 1, or toxic 1),
    and ``shapley``: what its filter removes, summed over all orders.

    A null text counts as empty, and a null part as the part "". Rows with a null id
    are copies of nothing; repeated ids with one text are no copies of each other.
    Without documents the result is empty. Other columns are not read.
    """
    filters = "".join(text_filters) + COPY_FILTER
    copy = 1 << len(text_filters)
    names = ["".join(filters[k] for k in order) for order in _orders(filters)]

    def report(table: pa.Table) -> pa.Table:
        total = 0
        for row in table.to_pylist():
            for failed, n in ((row["failed"], row["first"]), (row["failed"] | copy, row["copies"])):
                if n:
                    total += n * packed_outcomes(filters, failed, row["good"], row["toxic"])
        counts, orders = unpack(filters, total), _orders(filters)
        removed = np.bincount(orders.ravel(), counts[:, :, OUTCOMES.index("removed")].ravel(), len(filters)).astype(np.int64)
        return pa.table({
            "part": pa.array([table.column("part")[0].as_py()] * orders.size, pa.string()),
            "filter_order": pa.array(np.repeat(names, len(filters)).tolist(), pa.string()),
            "step": pa.array(np.tile(np.arange(1, len(filters) + 1), len(orders)), pa.int32()),
            **{name: pa.array(counts[:, :, k].ravel()) for k, name in enumerate(OUTCOMES)},
            "shapley": pa.array(removed[orders].ravel()),
        })

    kinds = ", ".join(f"{name} long" for name in [*OUTCOMES, "shapley"])
    return _failures(docs, labels, id_col, text_col, part_col, text_filters).groupBy("part").applyInArrow(report, f"part string, filter_order string, step int, {kinds}")
