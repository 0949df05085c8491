"""Property tests: operators against brute-force models on random small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.joins import asof_latest
from tidewater.operators.windows import session_starts

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 60), st.integers(1, 12)),
    min_size=1, max_size=40,
)


def _sessions_model(rows):
    out = {}
    for key in {r[0] for r in rows}:
        spans = sorted((t, t + g) for k, t, g in rows if k == key)
        start, reach = None, None
        for t, end in spans:
            if reach is None or t > reach:
                start, reach = t, end
            else:
                reach = max(reach, end)
            out.setdefault((key, t), set()).add(start)
    return out


@SETTINGS
@given(rows=events, buckets=st.integers(1, 6))
def test_dynamic_sessions_match_model(spark, rows, buckets):
    df = spark.createDataFrame(rows, "k string, t long, g long").withColumn("ts", F.timestamp_micros("t"))
    got = session_starts(df, ["k"], "ts", F.col("g"), n_buckets=buckets).select(
        "k", "t", F.unix_micros("session_start").alias("s")).collect()
    model = _sessions_model(rows)
    for r in got:
        assert model[(r.k, r.t)] == {r.s}


@SETTINGS
@given(
    left=st.lists(st.tuples(st.sampled_from(["hot", "a"]), st.one_of(st.none(), st.integers(0, 50))), min_size=1, max_size=30),
    right=st.lists(st.tuples(st.sampled_from(["hot", "a"]), st.integers(0, 50), st.integers(0, 5), st.integers(-9, 9)),
                   max_size=20),
    buckets=st.integers(1, 5),
)
def test_asof_latest_matches_model(spark, left, right, buckets):
    ldf = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(left)], "k string, t long, row long") \
        .withColumn("ts", F.timestamp_micros("t"))
    rschema = "k2 string, t2 long, version long, v long"
    rdf = spark.createDataFrame(right, rschema).withColumn("ts2", F.timestamp_micros("t2"))
    got = {r.row: r.v for r in asof_latest(ldf, rdf, ["k"], ["k2"], "ts", "ts2", ["version"], ["v"],
                                             n_buckets=buckets).collect()}
    for i, (k, t) in enumerate(left):
        cands = [(t2, ver, v) for k2, t2, ver, v in right if k2 == k and t is not None and t2 <= t]
        assert got[i] == (max(cands)[2] if cands else None)


@SETTINGS
@given(
    left=st.lists(st.tuples(st.sampled_from(["hot", "a"]), st.integers(0, 40)), min_size=1, max_size=25),
    right=st.lists(st.tuples(st.sampled_from(["hot", "a"]), st.integers(0, 40)), min_size=1, max_size=25),
    lower=st.integers(-7, 0), upper=st.integers(0, 7),
)
def test_interval_join_matches_all_pairs(spark, left, right, lower, upper):
    from tidewater.operators.joins import interval_join
    ldf = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(left)], "k string, t long, li long") \
        .withColumn("ts", F.timestamp_micros("t"))
    rdf = spark.createDataFrame([(k, t, j) for j, (k, t) in enumerate(right)], "k2 string, t2 long, rj long") \
        .withColumn("ts2", F.timestamp_micros("t2"))
    got = sorted((r.li, r.rj) for r in interval_join(ldf, rdf, "k", "k2", "ts", "ts2", lower, upper).collect())
    want = sorted((i, j) for i, (k, t) in enumerate(left) for j, (k2, t2) in enumerate(right)
                  if k == k2 and t + lower <= t2 <= t + upper)
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "a"]), st.integers(0, 100), st.one_of(st.none(), st.integers(-5, 5))),
                     min_size=1, max_size=30),
       slide=st.sampled_from([2, 5, 10]), per=st.integers(1, 4))
def test_sliding_panes_match_brute_force(spark, rows, slide, per):
    from tidewater.operators.windows import sliding_by_panes
    size = slide * per
    df = spark.createDataFrame(rows, "k string, t long, v long").withColumn("ts", F.timestamp_micros("t"))
    out = sliding_by_panes(df, ["k"], "ts", size, slide, {"s": ("sum", F.col("v")), "n": ("count", F.lit(1))})
    got = sorted((r.k, r.ws, r.s, r.n) for r in out.select("k", F.unix_micros("window_start").alias("ws"), "s", "n").collect())
    want = {}
    for k, t, v in rows:
        last = t - t % slide
        for start in range(last - size + slide, last + 1, slide):
            s, n = want.get((k, start), (None, 0))
            want[(k, start)] = (s if v is None else (v if s is None else s + v), n + 1)
    assert got == sorted((k, ws, s, n) for (k, ws), (s, n) in want.items())
