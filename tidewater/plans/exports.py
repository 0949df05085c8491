"""Typed scans of exported CSV files and tab-separated integer files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.files import parse_export, parse_export_pruned, parse_tab_integers
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, base: str, folder: str) -> DataFrame:
    return read_table(spark, base, "raw_file_lines").where(F.col("file_name").startswith(folder))


def csv_dialect_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Export CSV (header, '#' comments, quoted fields) as a typed table; lines that fail to parse are dropped."""
    kept, _ = parse_export(_lines(spark, base, "export/"))
    return kept


def csv_dialect_dropped(spark: SparkSession, base: str) -> DataFrame:
    """The export lines that did not parse, for counting and inspection."""
    _, dropped = parse_export(_lines(spark, base, "export/"))
    return dropped


_EXPORT_FIELDS_SQL = """
WITH b AS (SELECT file_name, line_no, line FROM raw_file_lines
           WHERE starts_with(file_name, 'export/') AND line_no > 1 AND NOT starts_with(line, '#')),
v AS (SELECT *, regexp_full_match(line, '("(?:[^"]|"")*"|[^,]*)(,("(?:[^"]|"")*"|[^,]*))*') AS ok,
             regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM b),
f AS (SELECT file_name, line_no, ok, len(raw) AS n,
             list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                                WHEN x = '' THEN NULL ELSE x END) AS fs FROM v)
"""

CSV_DIALECT_INGEST_SQL = _EXPORT_FIELDS_SQL + """
SELECT file_name, line_no, fs[1] AS field1, (try_strptime(fs[2], '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC') AS field2,
       TRY_CAST(fs[3] AS BIGINT) AS field3, TRY_CAST(fs[4] AS DOUBLE) AS field4
FROM f WHERE ok AND n = 4
  AND (coalesce(fs[2], '') = '' OR try_strptime(fs[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  AND (coalesce(fs[3], '') = '' OR TRY_CAST(fs[3] AS BIGINT) IS NOT NULL)
  AND (coalesce(fs[4], '') = '' OR TRY_CAST(fs[4] AS DOUBLE) IS NOT NULL)
"""


def csv_pruned_scan(spark: SparkSession, base: str) -> DataFrame:
    """Only the first field (text) and the fourth (double) of the export files."""
    return parse_export_pruned(_lines(spark, base, "export/"))


CSV_PRUNED_SCAN_SQL = _EXPORT_FIELDS_SQL + """
SELECT file_name, line_no, fs[1] AS field1, TRY_CAST(fs[4] AS DOUBLE) AS field4
FROM f WHERE ok AND n >= 4 AND (coalesce(fs[4], '') = '' OR TRY_CAST(fs[4] AS DOUBLE) IS NOT NULL)
"""


def tab_primitive_values(spark: SparkSession, base: str) -> DataFrame:
    """One 64-bit integer per tab-separated token; tokens that are not integers are set aside."""
    values, _ = parse_tab_integers(_lines(spark, base, "numbers/"))
    return values


def tab_rejected_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The tokens of the tab-separated files that are not integers."""
    _, rejects = parse_tab_integers(_lines(spark, base, "numbers/"))
    return rejects


TAB_PRIMITIVE_VALUES_SQL = """
WITH t AS (SELECT file_name, line_no, string_split(line, chr(9)) AS ts FROM raw_file_lines WHERE starts_with(file_name, 'numbers/')),
e AS (SELECT file_name, line_no, CAST(generate_subscripts(ts, 1) - 1 AS INTEGER) AS pos, unnest(ts) AS tok FROM t)
SELECT file_name, line_no, pos, TRY_CAST(tok AS BIGINT) AS v FROM e
WHERE regexp_full_match(tok, '-?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
"""
