import datetime as dt

from tidewater.streaming.sinks import BATCH, read_log
from tidewater.streaming.tables import HOURLY, run_hourly_totals

DAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_hours_are_published_whole_and_again_when_corrected(spark, tmp_path):
    # Minutes of arrival and of the event, two rows a micro-batch.
    minutes = [(0, 0), (10, 10), (70, 70), (71, 71), (80, 20), (81, 81), (200, 200), (201, 15)]
    rows = [("s", 2**n, DAY + dt.timedelta(minutes=event), DAY + dt.timedelta(minutes=arrival)) for n, (arrival, event) in enumerate(minutes)]
    spark.createDataFrame(rows, "id string, var1 long, rowtime timestamp, proctime timestamp").write.parquet(f"{tmp_path}/sensor_readings.parquet")
    published, dropped = run_hourly_totals(spark, str(tmp_path))
    versions = read_log(spark, published, HOURLY).orderBy(BATCH, "hour_start").collect()
    assert [(r["hour_start"].hour, *r[2:7]) for r in versions] == [
        (0, 2, 3, 0, 2, 3), (0, 2, 3, 1, 3, 19), (1, 3, 44, 0, 3, 44), (3, 1, 64, 0, 1, 64)]
    assert [r["var1"] for r in spark.read.parquet(dropped).collect()] == [128]
