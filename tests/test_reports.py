import os

import pytest

from tests.oracle import assert_matches_sql, duck
from tidewater.plans import curated as C
from tidewater.plans import traffic as T
from tidewater.streaming import tables as S

CASES = [
    (T.gateway_load_report, T.GATEWAY_LOAD_REPORT_SQL),
    (T.click_page_transitions, T.CLICK_PAGE_TRANSITIONS_SQL),
    (C.readings_curated_load, C.READINGS_CURATED_LOAD_SQL),
    (C.sensor_settled_hourly, C.SENSOR_SETTLED_HOURLY_SQL),
    (C.sensor_incident_report, C.SENSOR_INCIDENT_REPORT_SQL),
    (S.device_open_alerts, S.DEVICE_OPEN_ALERTS_SQL),
    (S.hourly_totals_corrected, S.HOURLY_TOTALS_CORRECTED_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), duck(base), sql, tol=1e-9, what=job.__name__)


def test_loading_curated_readings_twice_adds_nothing(spark, data_root, tmp_path):
    base, table, unusable = os.path.join(data_root, "odd"), str(tmp_path / "readings"), str(tmp_path / "unusable")
    for _ in range(2):
        C.load_curated(spark, base, table, unusable)
        copies = spark.read.parquet(table).agg({"copies": "sum"}).first()[0]
        measured = spark.read.parquet(f"{base}/sensor_readings.parquet").where("flag = 1").count()
        assert copies + spark.read.parquet(unusable).count() == measured
