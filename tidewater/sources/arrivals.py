"""A stream source that hands out a stored table in order of arrival, one closed period after another.

``spark.dataSource.register(Arrivals)`` makes it known as ``arrivals``. Options:

* ``path``: a Parquet file or folder, on any file system that Arrow can open
* ``column``: the column with the arrival time
* ``period``: seconds in a period (a day by default); periods count from the epoch
* ``until``: hand out no period that ends after this time, in seconds since the epoch
* ``complete``: ``true`` if nothing more will arrive, which closes the last period too

An offset is the end of the last period handed out. A period is closed once a row of
a later one has arrived, so every micro-batch holds whole periods, and a restarted
query goes on with the period after its last. Rows without an arrival time come first.
Planning reads file footers only; each task reads the row groups that can hold its periods.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = "start"


@dataclass
class RowGroups(InputPartition):
    """Row groups of one file, and which of their rows to hand out: arrived from ``after`` on and before ``before``, in seconds."""

    file: str
    groups: list[int]
    after: int | None
    before: int


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in path and path.startswith("file:"):
        path = path.removeprefix("file:")
    return pafs.FileSystem.from_uri(path)


class Arrivals(DataSource):
    @classmethod
    def name(cls) -> str:
        return "arrivals"

    def schema(self) -> str:
        raise ValueError("state the columns to read with schema()")

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ArrivalReader(schema, dict(self.options))


class ArrivalReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self.schema = to_arrow_schema(schema)
        self.path, self.column = options["path"], options["column"]
        self.period = int(options.get("period", 86_400))
        self.until = int(options["until"]) if "until" in options else None
        self.complete = options.get("complete", "false").lower() == "true"

    def _condition(self, after: int | None, before: int, kind: pa.DataType) -> ds.Expression:
        at = ds.field(self.column)
        moment = lambda seconds: pa.scalar(seconds * 1_000_000, pa.timestamp("us", getattr(kind, "tz", None))).cast(kind)
        early = at < moment(before)
        return early | at.is_null() if after is None else early & (at >= moment(after))

    def _table(self) -> ds.Dataset:
        files, path = _open(self.path)
        return ds.dataset(path, format="parquet", filesystem=files)

    def initialOffset(self) -> dict:
        return {"before": START}

    def latestOffset(self) -> dict:
        latest = None
        for file in self._table().get_fragments():
            for group in file.row_groups:
                bounds = (group.statistics or {}).get(self.column)
                if bounds is None and group.num_rows:  # no statistics, or nulls only
                    one = file.subset(row_group_ids=[group.id]).to_table(columns=[self.column]).column(0)
                    bounds = pc.min_max(one).as_py()
                if bounds and bounds["max"] is not None:
                    latest = max(latest or bounds["max"], bounds["max"])
        if latest is None:
            return self.initialOffset()
        seconds = int((latest if latest.tzinfo else latest.replace(tzinfo=timezone.utc)).timestamp())
        end = (seconds // self.period + self.complete) * self.period
        return {"before": end if self.until is None else min(end, self.until // self.period * self.period)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        if end["before"] == START:
            return []
        after = None if start["before"] == START else start["before"]
        table = self._table()
        wanted = self._condition(after, end["before"], table.schema.field(self.column).type)
        parts = [(file.path, [g.id for g in part.row_groups]) for file in table.get_fragments() for part in file.split_by_row_group(wanted)]
        return [RowGroups(path, groups, after, end["before"]) for path, groups in parts]

    def read(self, partition: RowGroups) -> Iterator[pa.RecordBatch]:
        files, _ = _open(self.path)
        file = ds.ParquetFileFormat().make_fragment(partition.file, filesystem=files, row_groups=partition.groups)
        wanted = self._condition(partition.after, partition.before, file.physical_schema.field(self.column).type)
        for batch in file.to_batches(columns=self.schema.names, filter=wanted):
            if batch.num_rows:
                yield batch.cast(self.schema)
