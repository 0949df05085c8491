import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StructType

from tests.oracle import assert_matches_sql, duck
from tidewater.sources.arrivals import START, ArrivalReader, Arrivals
from tidewater.streaming import trends

DAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_trending_words_match_sql(spark, data_root):
    base = os.path.join(data_root, "odd")
    assert_matches_sql(trends.trending_words(spark, base), duck(base), trends.TRENDING_WORDS_SQL)


def _write(folder, hours, zone="UTC", groups=2):
    at = [None if h is None else DAY + dt.timedelta(hours=h) for h in hours]
    table = pa.table({"other": [0] * len(at), "at": pa.array(at, pa.timestamp("us", zone)), "n": pa.array(range(len(at)), pa.int64())})
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"part-{len(list(folder.iterdir()))}.parquet", row_group_size=groups)


def test_source_hands_out_whole_days_once_across_restarts(spark, tmp_path):
    _write(tmp_path / "t", [50, 1, None, 30, 23.99])
    _write(tmp_path / "t", [24, 1, 1])
    spark.dataSource.register(Arrivals)
    seen = []

    def keep(batch, _):
        seen.append(sorted((r["at"] is not None, r["n"]) for r in batch.collect()))

    def run(**options):
        source = spark.readStream.format("arrivals").schema("n long, at timestamp").options(path=str(tmp_path / "t"), column="at", **options)
        source.load().writeStream.foreachBatch(keep).option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start().awaitTermination()

    run(until=int(DAY.timestamp()) + 90_000)
    run()
    run()
    run(complete="true")
    assert [b for b in seen if b] == [[(False, 2), (True, 1), (True, 1), (True, 2), (True, 4)], [(True, 0), (True, 3)], [(True, 0)]]


def test_source_of_an_empty_table_has_nothing_to_hand_out(spark, tmp_path):
    _write(tmp_path / "t", [])
    reader = ArrivalReader(StructType().add("n", LongType()), {"path": str(tmp_path / "t"), "column": "at"})
    assert reader.latestOffset() == {"before": START}
    assert reader.partitions(reader.initialOffset(), reader.latestOffset()) == []
