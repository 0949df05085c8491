import os

import pytest

from tests.oracle import assert_matches_sql, duck
from tidewater.plans import quality as Q

CASES = [
    (Q.late_arrival_profile, Q.LATE_ARRIVAL_PROFILE_SQL),
    (Q.sensor_silence_gaps, Q.SENSOR_SILENCE_GAPS_SQL),
    (Q.sensor_above_threshold_runs, Q.SENSOR_ABOVE_THRESHOLD_RUNS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), duck(base), sql, tol=1e-9, what=job.__name__)
