"""Named scalar functions callable from SQL.

``add`` has an integer and a double form, registered under one name per
argument type. They are SQL functions, so the optimizer inlines them and they
run inside generated code like any built-in expression; null in either
argument gives null.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ADD_FORMS = {
    "add_int": ("INT", "INT"),
    "add_double": ("DOUBLE", "DOUBLE"),
}


def register_add(spark: SparkSession) -> list[str]:
    """Register ``add_int(a, b)`` and ``add_double(a, b)`` for this session; returns the names."""
    for name, (arg, result) in ADD_FORMS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a {arg}, b {arg}) "
            f"RETURNS {result} RETURN a + b"
        )
    return list(ADD_FORMS)


class UrlParams:
    """Table function: one row (pos, param, value) per non-empty piece of a url's query string.

    The query is the text after the first '?', split on '&'; param is the text
    before the first '=', value the text after it (null without '='), taken
    literally. Urls without '?' give no rows.
    """

    def eval(self, url: str):
        if url is None or "?" not in url:
            return
        for pos, piece in enumerate(url.split("?", 1)[1].split("&")):
            if not piece:
                continue
            param, eq, value = piece.partition("=")
            yield pos, param, (value if eq else None)


def register_url_params(spark: SparkSession, name: str = "url_params") -> str:
    """Register ``UrlParams`` for SQL: ``SELECT ... FROM clicks, LATERAL url_params(url)``."""
    from pyspark.sql.functions import udtf

    spark.udtf.register(name, udtf(UrlParams, returnType="pos int, param string, value string"))
    return name
