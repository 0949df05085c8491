import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duck, rows_of_sql
from tidewater.operators.layout import by_rule, tasks_for
from tidewater.plans import layouts as L


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _input(base):
    return Counter(rows_of_sql(duck(base), "SELECT id, gateway, var1, var2, var3, flag, rowtime, proctime FROM sensor_readings"))


def _rows_and_parts(df):
    rows = df.collect()
    from tests.oracle import _norm
    return [tuple(_norm(v) for v in r[:8]) for r in rows], rows


def test_sorted_export_matches_sql(spark, base):
    assert_matches_sql(L.readings_sorted_export(spark, base), duck(base), L.READINGS_SORTED_EXPORT_SQL)


def test_hash_layout(spark, base):
    bag, rows = _rows_and_parts(L.readings_hash_layout(spark, base))
    assert Counter(bag) == _input(base)
    parts = defaultdict(set)
    for r in rows:
        assert 0 <= r.part < 64
        parts[r.id].add(r.part)
    assert all(len(p) == 1 for p in parts.values())


def test_custom_partition(spark, base):
    bag, rows = _rows_and_parts(L.readings_custom_partition(spark, base))
    assert Counter(bag) == _input(base)
    parts = defaultdict(set)
    for r in rows:
        assert (r.part == 0) == ("x" in r.id) and 0 <= r.part < 8
        parts[r.id].add(r.part)
    assert all(len(p) == 1 for p in parts.values())


def test_range_layout(spark, base):
    bag, rows = _rows_and_parts(L.readings_range_layout(spark, base))
    assert Counter(bag) == _input(base)
    lo, hi = {}, {}
    for r in rows:
        assert 0 <= r.part < 16
        if r.rowtime is None:
            assert r.part == 0
            continue
        lo[r.part] = min(lo.get(r.part, r.rowtime), r.rowtime)
        hi[r.part] = max(hi.get(r.part, r.rowtime), r.rowtime)
    ps = sorted(lo)
    assert all(hi[a] <= lo[b] for a, b in zip(ps, ps[1:]))


def test_rebalance(spark, base):
    bag, rows = _rows_and_parts(L.readings_rebalance(spark, base))
    assert Counter(bag) == _input(base)
    sizes = Counter(r.part for r in rows)
    assert set(sizes) <= set(range(32))
    mean = len(rows) / 32
    assert all(0.9 * mean <= sizes.get(p, 0) <= 1.1 * mean for p in range(32))


def test_sorted_within_partitions(spark, base):
    bag, rows = _rows_and_parts(L.readings_sorted_within_partitions(spark, base))
    assert Counter(bag) == _input(base)
    by_part = defaultdict(list)
    owner = {}
    for r in rows:
        by_part[r.part].append(r)
        assert owner.setdefault(r.id, r.part) == r.part
    import datetime as dt
    floor = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
    for rs in by_part.values():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(1, len(rs) + 1))
        keys = [(r.id, r.rowtime is not None, r.rowtime or floor) for r in rs]
        assert keys == sorted(keys)


def test_layouts_balance_at_scale(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rng = [r["count"] for r in L.readings_range_layout(spark, base).groupBy("part").count().collect()]
    assert sum(rng) > 16_000 and max(rng) <= 2 * sum(rng) / 16
    reb = [r["count"] for r in L.readings_rebalance(spark, base).groupBy("part").count().collect()]
    mean = sum(reb) / 32
    assert sum(reb) >= 32_000 and len(reb) == 32 and all(0.9 * mean <= c <= 1.1 * mean for c in reb)


def _made_up(spark, n):
    return spark.range(n).select(F.when(F.col("id") % 2 == 0, "x").otherwise(F.concat(F.lit("s"), F.col("id") % 9)).alias("key"), "id")


def test_large_partition_by_rule_is_laid_out_in_pieces(spark):
    rule = F.when(F.col("key") == "x", 0).otherwise(1)
    placed = by_rule(_made_up(spark, 6000), rule, 2, rows=500).withColumn("task", F.spark_partition_id())
    counts = placed.groupBy("task", "part").count().collect()
    assert sum(c["count"] for c in counts) == 6000
    assert len({c.task for c in counts}) == len(counts) >= 12  # a piece holds rows of one partition only
    assert max(c["count"] for c in counts) < 1000


def test_sorted_partitions_grow_in_number_with_the_rows(spark):
    assert tasks_for(_made_up(spark, 6000), 16, rows=100) == 60
    assert tasks_for(_made_up(spark, 600), 16, rows=100) == 16
