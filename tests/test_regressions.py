"""Inputs that once gave wrong results. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import plain_decimal
from tidewater.operators.scan import Agg, running
from tidewater.plans import payroll
from tidewater.sources.files import parse_export, read_lines

EXPORT = "file_name string, line_no long, line string"


def test_running_total_of_null_keys_spans_ranges(spark):
    df = spark.range(6).select(F.lit(None).cast("string").alias("k"), F.col("id").alias("t"), F.lit(1).alias("v"))
    out = running(df, ["k"], [F.col("t")], "t", [Agg("s", "sum", F.col("v"))], n_buckets=3)
    assert [r.s for r in out.orderBy("t").collect()] == [1, 2, 3, 4, 5, 6]


def test_csv_folder_keeps_line_numbers(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text("field1,field2,field3,field4\nx,2025-03-03 00:00:00,1,2.5\n#note\ny,,,\n")
    lines = read_lines(spark, str(tmp_path))
    assert sorted(r.line_no for r in lines.collect()) == [1, 1, 2, 2, 3, 3, 4, 4]
    kept, dropped = parse_export(lines)
    assert sorted((os.path.basename(r.file_name), r.line_no, r.field1) for r in kept.collect()) == [
        ("a.csv", 2, "x"), ("a.csv", 4, "y"), ("b.csv", 2, "x"), ("b.csv", 4, "y")]
    assert dropped.count() == 0


def test_line_numbers_continue_across_splits(spark, tmp_path):
    (tmp_path / "long.txt").write_text("".join(f"line {k}\n" for k in range(1, 4001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 4000 and all(r.line == f"line {r.line_no}" for r in rows)


def test_long_quoted_fields_parse_and_broken_quotes_drop_the_line(spark):
    long = "a,b\"\"" * 25_000
    rows = [("f", 2, f'"{long}",,1,2.0'), ("f", 3, '"abc,,1,2.0'), ("f", 4, '"abc"def,,1,2.0'), ("f", 5, ",,,")]
    kept, dropped = parse_export(spark.createDataFrame(rows, EXPORT))
    found = {r.line_no: r.field1 for r in kept.collect()}
    assert found == {2: long.replace('""', '"'), 5: None}
    assert sorted(r.line_no for r in dropped.collect()) == [3, 4]


@pytest.mark.parametrize("value, text", [
    (1.5e-11, "0.000000000015"), (1e29, "1" + "0" * 29 + ".0"), (1.0e7, "10000000.0"), (-12345678.9, "-12345678.9"),
    (1529.23, "1529.23"), (-2e-4, "-0.0002"), (0.0, "0.0"), (1.2345678901234567e19, "12345678901234567000.0"),
])
def test_plain_decimal_moves_the_point(spark, value, text):
    assert spark.createDataFrame([(value,)], "x double").select(plain_decimal(F.col("x"))).first()[0] == text


def test_version_time_beyond_range_is_ignored(spark, tmp_path):
    spark.createDataFrame([(1, "clerk", "9" * 20), (1, "chief", "1000")], "t_id long, t_value string, t_proctime string").write.parquet(f"{tmp_path}/staff_versions.parquet")
    assert [r.t_value for r in payroll.title_versions(spark, str(tmp_path)).collect()] == ["chief"]
