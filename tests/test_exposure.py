import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duck
from tidewater.functions.weighted import WeightedMean
from tidewater.operators.user_aggregate import aggregate_by
from tidewater.plans import exposure


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exposure_matches_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    assert_matches_sql(exposure.sensor_exposure_daily(spark, base), duck(base), exposure.SENSOR_EXPOSURE_DAILY_SQL)


def test_any_split_gives_the_same_mean(spark):
    dice = np.random.default_rng(2)
    rows = spark.createDataFrame([("a" if k % 3 else None, float(v), int(w)) for k, (v, w) in enumerate(zip(dice.normal(20, 300, 3000), dice.integers(1, 1 << 32, 3000)))], "k string, v double, w long")
    results = {tuple(sorted(map(tuple, aggregate_by(rows.repartition(n, F.rand(n)), ["k"], ["v", "w"], WeightedMean()).collect(), ), key=str)) for n in (1, 3, 8)}
    assert len(results) == 1
    for key, weight, mean in results.pop():
        x = np.array([(r.v, r.w) for r in rows.collect() if r.k == key])
        assert weight == x[:, 1].sum() and mean == pytest.approx(np.average(x[:, 0], weights=x[:, 1]), rel=1e-10)
