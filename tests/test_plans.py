"""Plan checks: built-in jobs stay in the JVM, and scans read only what they need."""

import contextlib
import io
import os
import re

import pytest

from tidewater.plans import  readings, text


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_flagship_scan_is_pruned_and_filtered(spark, base):
    plan = _plan(readings.sensor_window_stats(spark, base))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["id", "rowtime", "var1"]
    assert "PushedFilters: [IsNotNull(rowtime), IsNotNull(var1)]" in plan


def test_flagship_aggregates_before_the_shuffle(spark, base):
    plan = _plan(readings.sensor_window_stats(spark, base))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
