import os

import pytest

from tests.oracle import assert_matches_sql, duck, rows_of_sql
from tidewater.plans import readings as R

CASES = [
    (R.sensor_group_totals, R.SENSOR_GROUP_TOTALS_SQL),
    (R.reading_global_sum, R.READING_GLOBAL_SUM_SQL),
    (R.reading_dedup, R.READING_DEDUP_SQL),
    (R.busy_sensors_having, R.BUSY_SENSORS_HAVING_SQL),
    (R.sensor_global_window, R.SENSOR_GLOBAL_WINDOW_SQL),
    (R.key_value_text_export, R.KEY_VALUE_TEXT_EXPORT_SQL),
    (R.sensor_schema_mapping, R.SENSOR_SCHEMA_MAPPING_SQL),
    (R.reading_route_split, R.READING_ROUTE_SPLIT_SQL),
    (R.control_co_map, R.CONTROL_CO_MAP_SQL),
    (R.sensor_window_stats, R.SENSOR_WINDOW_STATS_SQL),
    (R.sensor_window_int_avg, R.SENSOR_WINDOW_INT_AVG_SQL),
    (R.proctime_tumbling_counts, R.PROCTIME_TUMBLING_COUNTS_SQL),
    (R.window_top_k_sensors, R.WINDOW_TOP_K_SENSORS_SQL),
    (R.window_early_firings, R.WINDOW_EARLY_FIRINGS_SQL),
    (R.window_last_n_evict, R.WINDOW_LAST_N_EVICT_SQL),
    (R.sensor_sessions, R.SENSOR_SESSIONS_SQL),
    (R.dual_gap_sessions, R.DUAL_GAP_SESSIONS_SQL),
    (R.sensor_dynamic_sessions, R.SENSOR_DYNAMIC_SESSIONS_SQL),
    (R.sensor_site_enrich, R.SENSOR_SITE_ENRICH_SQL),
    (R.sensor_hourly_report, R.SENSOR_HOURLY_REPORT_SQL),
    (R.site_hour_coverage, R.SITE_HOUR_COVERAGE_SQL),
    (R.gateway_reconciliation_report, R.GATEWAY_RECONCILIATION_REPORT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), duck(base), sql, tol=1e-9, what=job.__name__)


def test_first_n_is_sub_bag(spark, base):
    got = R.first_n_readings(spark, base).collect()
    total = duck(base).execute("select count(*) from sensor_readings").fetchall()[0][0]
    assert len(got) == min(1000, total)


def test_approx_distinct_within_five_percent(spark, base):
    exact = dict(((r[0], r[1]), r[2]) for r in rows_of_sql(duck(base), """
        SELECT id, CAST(rowtime AT TIME ZONE 'UTC' AS DATE), count(*) FROM
        (SELECT DISTINCT id, rowtime, var1, var2, var3, flag FROM sensor_readings WHERE rowtime IS NOT NULL) GROUP BY ALL"""))
    got = R.daily_distinct_readings_approx(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.est - exact[(r.id, r.day)]) <= 0.05 * exact[(r.id, r.day)]


def test_approx_quantiles_within_one_percent_of_rank(spark, base):
    import math
    con = duck(base)
    values = {}
    for i, d, v in con.execute("""SELECT id, CAST(rowtime AT TIME ZONE 'UTC' AS DATE), var2 FROM sensor_readings
                                  WHERE rowtime IS NOT NULL AND var2 IS NOT NULL AND var2 <> -9999""").fetchall():
        values.setdefault((i, d), []).append(v)
    got = R.sensor_value_quantiles_approx(spark, base).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.id, r.day)])
        n = len(vs)
        assert r.n == n
        for q, p in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
