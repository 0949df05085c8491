import datetime as dt
import os

from tests.oracle import assert_matches_sql, duck
from tidewater.streaming import runs

DAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_matches_sql(spark, data_root):
    base = os.path.join(data_root, "odd")
    assert_matches_sql(runs.device_run_outcomes(spark, base), duck(base), runs.DEVICE_RUN_OUTCOMES_SQL)


def test_limit_is_inclusive_and_state_is_removed(spark):
    # Made-up events: (device, id, hours, name, temp).
    rows = [("a", 1, 1, "start", None), ("a", 2, 5, "tick", 40.0), ("a", 3, 9, "end", None),
            ("b", 4, 2, "start", None), ("b", 5, 10, "tick", 36.0), ("b", 6, 10.001, "end", 50.0),
            ("c", 7, 3, "start", 40.0), ("c", 8, 3, "start", 40.0), ("c", 9, 4, "End", None)]
    events = spark.createDataFrame(
        [(d, i, DAY + dt.timedelta(hours=h), None if t is None else "temperature", n, t) for d, i, h, n, t in rows],
        "device_id string, event_id long, ts timestamp, type string, name string, temp double")
    out, checkpoint = runs.replay_runs(events)
    found = {r["start_id"]: (r["outcome"], r["close_id"], r["hot_events"]) for r in spark.read.parquet(out).collect()}
    assert found == {1: ("finished", 3, 1), 4: ("timed_out", None, 1), 7: ("restarted", 8, 0), 8: ("timed_out", None, 0)}
    assert spark.read.format("statestore").option("stateVarName", "run").load(checkpoint).count() == 0
