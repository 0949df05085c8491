import os

from tests.oracle import assert_same_rows, rows_of_spark
from tidewater.functions.udfs import UrlParams, register_add, register_url_params
from tidewater.plans import clicks


def test_url_params_table_function_matches_the_explode(spark, data_root):
    base = os.path.join(data_root, "odd")
    parsed, _ = clicks.clicks_and_rejects(spark, base)
    parsed.createOrReplaceTempView("parsed_clicks")
    register_url_params(spark)
    via_udtf = spark.sql(
        "SELECT c.file_name, c.line_no, c.user, p.pos, p.param, p.value "
        "FROM parsed_clicks c, LATERAL url_params(c.url) p")
    assert_same_rows(rows_of_spark(via_udtf), rows_of_spark(clicks.click_url_params(spark, base)), what="url_params")


def test_url_params_edge_cases():
    rows = list(UrlParams().eval("./prod?id=1&&flag&x=a=b&"))
    assert rows == [(0, "id", "1"), (2, "flag", None), (3, "x", "a=b")]
    assert list(UrlParams().eval("./home")) == []


def test_add_forms_keep_types_and_nulls(spark):
    register_add(spark)
    row = spark.sql("SELECT add_int(1, 2) AS i, add_double(1.5D, 2.0D) AS d, add_int(NULL, 1) AS n").first()
    assert (row.i, row.d, row.n) == (3, 3.5, None)
    types = dict(spark.sql("SELECT add_int(1, 2) AS i, add_double(1.5D, 2.0D) AS d").dtypes)
    assert types == {"i": "int", "d": "double"}
