"""Arrival orders of the readings table.

Rows carry no implicit order in Spark, so "arrival order" is spelled out:
processing time first, then every other column, ascending with nulls first.
Rows equal in every column are interchangeable, so the order is total for
every purpose that matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tie-breaking columns after proctime, for orders within one sensor.
KEYED_TIEBREAK = ["rowtime", "gateway", "var1", "var2", "var3", "flag"]
# Tie-breaking columns after proctime, for one order over the whole table.
GLOBAL_TIEBREAK = ["rowtime", "id", "gateway", "var1", "var2", "var3", "flag"]


def arrival(keyed: bool = True) -> list[Column]:
    rest = KEYED_TIEBREAK if keyed else GLOBAL_TIEBREAK
    return [F.col("proctime").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def arrival_desc() -> list[Column]:
    return [F.col("proctime").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in KEYED_TIEBREAK]
