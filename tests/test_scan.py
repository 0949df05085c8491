import random

from pyspark.sql import functions as F

from tidewater.operators import layout
from tidewater.operators.scan import Agg, running
from tidewater.operators.windows import session_starts, sessions


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 5)}"
        t = rnd.randint(0, 60)            # many ties on the order column
        v = None if rnd.random() < 0.15 else rnd.randint(-50, 50)
        rows.append((key, t, i, v))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, seq long, v long")


def test_running_sum_min_count_match_brute_force(spark):
    rows = _rows()
    out = running(_df(spark, rows), ["k"], [F.col("t"), F.col("seq")], "t",
                  [Agg("s", "sum", F.col("v")), Agg("m", "min", F.col("v")), Agg("c", "count", F.lit(1))],
                  n_buckets=9).collect()
    got = {r.seq: (r.s, r.m, r.c) for r in out}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(mine):
            vals = [x[3] for x in mine[: i + 1] if x[3] is not None]
            assert got[r[2]] == (sum(vals) if vals else None, min(vals) if vals else None, i + 1)


def test_running_following_exclusive_and_unkeyed(spark):
    rows = _rows(seed=3, n=200)
    out = running(_df(spark, rows), [], [F.col("t"), F.col("seq")], "t",
                  [Agg("nxt", "min", F.struct("t", "seq"))], frame="following", include_current=False,
                  n_buckets=7).collect()
    got = {r.seq: (None if r.nxt is None else (r.nxt.t, r.nxt.seq)) for r in out}
    order = sorted(rows, key=lambda r: (r[1], r[2]))
    for i, r in enumerate(order):
        assert got[r[2]] == ((order[i + 1][1], order[i + 1][2]) if i + 1 < len(order) else None)


def test_peer_frames_share_results(spark):
    rows = _rows(seed=11, n=300)
    out = running(_df(spark, rows), ["k"], [F.col("t")], "t", [Agg("mx", "max", F.col("v"))],
                  include_current=False, peers_col="t", n_buckets=5).collect()
    for r in out:
        earlier = [x[3] for x in rows if x[0] == r.k and x[1] < r.t and x[3] is not None]
        assert r.mx == (max(earlier) if earlier else None)


def test_sessions_merge_at_exactly_one_gap(spark):
    # (key, time): 0, 10, 20 are one session with gap 10; 31 starts a new one; ties share a session.
    rows = [("a", 0), ("a", 10), ("a", 20), ("a", 20), ("a", 31), ("b", 5)]
    df = spark.createDataFrame(rows, "k string, t long").withColumn("ts", F.timestamp_micros("t"))
    out = session_starts(df, ["k"], "ts", F.lit(10), n_buckets=3).select("k", "t", F.unix_micros("session_start").alias("s"))
    got = sorted((r.k, r.t, r.s) for r in out.collect())
    assert got == [("a", 0, 0), ("a", 10, 0), ("a", 20, 0), ("a", 20, 0), ("a", 31, 31), ("b", 5, 5)]


def test_hot_key_is_split_across_buckets(spark):
    from tidewater.operators.scan import BUCKET, with_buckets
    # Half of the rows belong to one key; the scan's work units are (key, bucket) groups.
    n = 20_000
    df = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"),
        F.col("id").alias("t"),
    )
    buckets = 16
    sizes = with_buckets(df, "t", buckets).groupBy("k", BUCKET).count().collect()
    hot = [r["count"] for r in sizes if r.k == "hot"]
    assert len(hot) == buckets
    assert max(hot) <= 2 * (n / 2) / buckets


def test_no_frame_is_computed_anew_for_each_row(spark, capsys):
    df = _df(spark, _rows(n=20))
    for peers in (None, "t"):
        running(df, ["k"], [F.col("t"), F.col("seq")], "t", [Agg("nxt", "min", F.col("v"))], frame="following",
                include_current=False, peers_col=peers, n_buckets=3).explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_peer_frames_look_ahead(spark):
    rows = _rows(seed=5, n=200)
    out = running(_df(spark, rows), ["k"], [F.col("t")], "t", [Agg("mx", "max", F.col("v"))],
                  frame="following", include_current=False, peers_col="t", n_buckets=5).collect()
    for r in out:
        later = [x[3] for x in rows if x[0] == r.k and x[1] > r.t and x[3] is not None]
        assert r.mx == (max(later) if later else None)


def test_sessions_of_null_keys_and_long_gaps_cross_ranges(spark):
    # The first row's gap reaches over two later time ranges; a null key is a key like any other.
    rows = [(k, t, 100 if t == 0 else 3) for k in (None, "a") for t in (0, 20, 50, 90, 101, 140)]
    df = spark.createDataFrame(rows, "k string, t long, gap long").withColumn("ts", F.timestamp_micros("t"))
    out = sessions(df, ["k"], "ts", F.col("gap"), {"n": ("count", F.lit(1))}, n_buckets=4)
    got = {(r.k, r.s, r.e, r.n) for r in out.select("k", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"), "n").collect()}
    assert got == {(k, *rest) for k in (None, "a") for rest in ((0, 100, 4), (101, 104, 1), (140, 143, 1))}


def test_sessions_spread_over_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(layout.tasks_for, "__defaults__", (None, 100))
    df = spark.range(5000).select((F.col("id") % 500).alias("k"), F.timestamp_micros(F.col("id") * 1000).alias("ts"))
    assert session_starts(df, ["k"], "ts", F.lit(5), n_buckets=3).rdd.getNumPartitions() == 50
