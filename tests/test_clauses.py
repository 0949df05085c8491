"""Made-up lines and rows at the edges of what counts as a number, an empty field or a hot event."""

import math

from tidewater.plans.patterns import match_alerts
from tidewater.plans.payroll import title_versions
from tidewater.sources import files
from tidewater.streaming.landing import typed_tables


def lines(spark, *texts, name="export/a.csv"):
    return spark.createDataFrame([(name, k, t) for k, t in enumerate(texts, 2)], "file_name string, line_no long, line string")


def test_typed_export_lines(spark):
    texts = ["a,,1,2.5", "a,,1,2.5d", "a,,1,2.5f", 'a,"","",""', '"a"\r,,1,1', "a,,1,1e3", '"a",,1,"2"\r', "a,,1,-.5"]
    kept, dropped = files.parse_export(lines(spark, *texts))
    assert {r.line_no: (r.field3, r.field4) for r in kept.collect()} == {2: (1, 2.5), 5: (None, None), 7: (1, 1000.0), 9: (1, -0.5)}
    assert {r.line_no for r in dropped.collect()} == {3, 4, 6, 8}
    assert {r.line_no for r in files.parse_export_pruned(lines(spark, *texts)).collect()} == {2, 5, 7, 9}


def test_only_bare_digits_are_integers(spark):
    texts = ["5\t5\r", "5\n", "-7", "9223372036854775808"]
    numbers = lines(spark, *texts, name="numbers/a.tsv")
    assert [(r.line_no, r.pos, r.v) for r in files.parse_tab_integers(numbers)[0].collect()] == [(2, 0, 5), (4, 0, -7)]
    assert {r.line_no: r.outcome for r in typed_tables(numbers)[1].collect()} == {2: "loaded", 3: "rejected", 4: "loaded", 5: "rejected"}


def test_versions_start_at_digits_only(spark, tmp_path):
    spark.createDataFrame([(1, "clerk", " 1000 "), (1, "boss", "2000\n"), (1, "chief", "3000")], "t_id long, t_value string, t_proctime string").write.parquet(f"{tmp_path}/staff_versions.parquet")
    assert {r.t_value for r in title_versions(spark, str(tmp_path)).collect()} == {"clerk", "chief"}


def test_nan_is_not_hot(spark):
    rows = [("d", k, f"2025-01-01 00:00:0{k}", "temperature", "end" if k == 3 else "tick", t) for k, t in enumerate([20.0, math.nan, 40.0, 20.0])]
    events = spark.createDataFrame(rows, "device_id string, event_id long, ts string, type string, name string, temp double").selectExpr("device_id", "event_id", "CAST(ts AS timestamp) AS ts", "type", "name", "temp")
    assert [(r.start_id, r.middle_id, r.end_id) for r in match_alerts(events).collect()] == [(1, 2, 3)]
