import os

import pytest

from tests.oracle import assert_matches_sql, duck
from tidewater.plans import patterns
from tidewater.streaming import windows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (windows.stream_sensor_sessions, windows.STREAM_SENSOR_SESSIONS_SQL),
    (windows.stream_window_top_k, windows.STREAM_WINDOW_TOP_K_SQL),
    (patterns.device_overheat_runs, patterns.DEVICE_OVERHEAT_RUNS_SQL),
], ids=["sessions", "top_k", "overheat"])
def test_matches_sql(spark, data_root, scale, job, sql):
    base = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, base), duck(base), sql, what=job.__name__)
