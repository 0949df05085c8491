import os
from collections import defaultdict

import pytest

from tests.oracle import assert_matches_sql, assert_same_rows, duck, rows_of_spark, rows_of_sql
from tidewater.plans import curated
from tidewater.plans import patterns as P

CASES = [
    (P.temperature_alert_patterns, P.TEMPERATURE_ALERT_PATTERNS_SQL),
    (P.alert_topic_publish, P.ALERT_TOPIC_PUBLISH_SQL),
    (P.cep_strict_next, P.CEP_STRICT_NEXT_SQL),
    (P.cep_times_exact, P.CEP_TIMES_EXACT_SQL),
    (P.cep_times_range, P.CEP_TIMES_RANGE_SQL),
    (P.cep_greedy_loop, P.CEP_GREEDY_LOOP_SQL),
    (P.cep_one_or_more, P.CEP_ONE_OR_MORE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), duck(base), sql, tol=1e-9, what=job.__name__)


def _by_device(base):
    rows = rows_of_sql(duck(base), "SELECT device_id, event_id, ts, type, name, temp, price FROM pattern_events ORDER BY device_id, ts, event_id")
    dev = defaultdict(list)
    for r in rows:
        dev[r[0]].append(r)
    return dev


def _hot(r):
    return r[3] == "temperature" and r[5] is not None and r[5] >= 35


def test_price_below_mean_matches_brute_force(spark, base):
    expected = []
    for d, evs in _by_device(base).items():
        cands = [e for e in evs if e[4].startswith("condition") and e[6] is not None]
        for i, first in enumerate(cands):
            taken = [first]
            expected.append((d, first[1], first[1], 1, first[6]))
            for c in cands[i + 1:]:
                if (c[2][1] - first[2][1]).total_seconds() > 600:
                    break
                mean = sum(t[6] for t in taken) / len(taken)
                if c[6] < mean:
                    taken.append(c)
                    expected.append((d, first[1], c[1], len(taken), sum(t[6] for t in taken) / len(taken)))
    got = rows_of_spark(P.cep_price_below_mean(spark, base))
    assert_same_rows(got, expected, tol=1e-9, what="cep_price_below_mean")


def test_optional_stage_matches_brute_force(spark, base):
    expected = []
    for d, evs in _by_device(base).items():
        for i, e in enumerate(evs):
            if e[4] != "start":
                continue
            end = next((j for j in range(i + 1, len(evs)) if evs[j][4] == "end"), None)
            if end is None:
                continue
            mids = [x[1] for x in evs[i + 1:end] if _hot(x)]
            expected.append((d, e[1], evs[end][1], tuple(mids[:4]) if len(mids) >= 2 else ()))
    got = rows_of_spark(P.cep_optional_stage(spark, base))
    assert_same_rows(got, expected, what="cep_optional_stage")


def test_group_repeat_matches_brute_force(spark, base):
    def stage(x):
        return 0 if x[4] == "start" else 1 if _hot(x) else 2 if x[4] == "end" else None
    expected = []
    for d, evs in _by_device(base).items():
        for i in range(len(evs) - 5):
            window = evs[i:i + 6]
            if [stage(x) for x in window] == [0, 1, 2, 0, 1, 2]:
                expected.append((d, window[0][1], window[-1][1], tuple(x[1] for x in window)))
    got = rows_of_spark(P.cep_group_repeat(spark, base))
    assert_same_rows(got, expected, what="cep_group_repeat")


@pytest.mark.parametrize("job", [
    P.device_overheat_runs,
    P.cep_optional_stage,
    P.alert_topic_publish,
    P.temperature_alert_patterns,
    curated.sensor_incident_report,
    P.cep_strict_next,
], ids=lambda job: job.__name__)
def test_looking_ahead_takes_one_pass(spark, data_root, monkeypatch, capsys, job):
    kind = type(spark.range(0))
    write = kind.checkpoint

    def shown(df, *args):
        df.explain()
        return write(df, *args)

    monkeypatch.setattr(kind, "checkpoint", shown)
    job(spark, os.path.join(data_root, "sf0.001")).explain()
    plans = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plans and "unboundedfollowing" not in plans
