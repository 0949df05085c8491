import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duck
from tidewater.streaming import pairs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(pairs.stream_event_interval_join, pairs.STREAM_EVENT_INTERVAL_JOIN_SQL), (pairs.hot_event_confirmation, pairs.HOT_EVENT_CONFIRMATION_SQL)], ids=["interval", "confirmation"])
def test_two_streams_match_sql(spark, data_root, scale, job, sql):
    base = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, base), duck(base), sql, what=job.__name__)


def test_old_rows_leave_the_join_state(spark):
    # Made-up feeds: a reading and an event every minute for ten hours.
    times = spark.range(600).select("id", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 60).alias("at"))
    readings = times.select(F.lit("s").alias("id"), F.col("at").alias("rowtime"), F.col("at").alias("proctime"), F.lit("g").alias("gateway"), F.col("id").alias("var1"))
    events = times.select(F.lit("s").alias("device_id"), F.col("id").alias("event_id"), F.col("at").alias("event_ts"))
    out, replay = pairs.run_interval_join(readings, events, disorder="10 minutes")
    assert spark.read.schema(pairs.PAIR).parquet(out).count() == 600
    for side in ("left", "right"):
        kept = spark.read.format("statestore").option("joinSide", side).load(replay.checkpoint).count()
        assert 0 < kept < 40
