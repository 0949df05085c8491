"""Parsers for raw text files held as lines: click logs, CSV exports, tab-separated integers.

The inputs are tables of ``(file_name, line_no, line)`` (what ``read_lines``
produces from a folder of files). Every parser is a column expression, so
parsing runs inside generated code and unparsable lines are kept aside as a
rejects DataFrame instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CLICK_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_utc(text: Column, fmt: str) -> Column:
    """Parse a zone-less time as UTC whatever the session time zone; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} Z"))


# One CSV field: quoted with doubled quotes inside, or free of a leading quote.
# Possessive repeats never step back, so a field of any length needs no stack.
CSV_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(file_name, line_no, line)``; line numbers are 1-based per file.

    Files are read in splits, so large ones use many tasks: lines are numbered
    within each split and continue from the splits before it.
    """
    return number_lines(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    ))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1; ``lines`` holds ``file_name, _split, line`` as a text source gives them."""
    lines = lines.withColumn("_at", F.monotonically_increasing_id())
    sizes = lines.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file_name", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("file_name", "_split").orderBy("_at"))
    numbered = lines.withColumn("_k", within).join(before, ["file_name", "_split"])
    return numbered.select("file_name", (F.col("_before") + F.col("_k")).cast("long").alias("line_no"), "line")


def parse_clicks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Click-log lines ``user,dd/MM/yyyy HH:mm:ss,url`` to (clicks, rejects).

    A line parses when it has exactly three comma-separated fields, the
    trimmed second field is a valid time (read as UTC), and the first and
    third fields are non-empty. The user is kept untrimmed; the url trimmed.
    """
    parts = F.split(F.col("line"), ",", -1)
    ctime = parse_utc(F.trim(parts[1]), CLICK_TIME_FORMAT)
    staged = lines.select(
        "file_name", "line_no", "line",
        F.when(F.size(parts) == 3, parts[0]).alias("user"),
        F.when(F.size(parts) == 3, ctime).alias("cTime"),
        F.when(F.size(parts) == 3, F.trim(parts[2])).alias("url"),
        F.when(F.size(parts) == 3, parts[2]).alias("_raw_url"),
    )
    ok = (
        F.col("user").isNotNull() & (F.length("user") > 0)
        & F.col("cTime").isNotNull()
        & (F.length("_raw_url") > 0)
    )
    clicks = staged.where(ok).select("user", "cTime", "url", "file_name", "line_no")
    rejects = staged.where(~ok | ok.isNull()).select("file_name", "line_no", "line")
    return clicks, rejects


def csv_fields(line: Column) -> Column:
    """Split one CSV line into raw fields (quotes still on), or null if the line is not valid CSV."""
    valid = line.rlike(rf"\A(?:{CSV_FIELD})(?:,(?:{CSV_FIELD}))*+\z")
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({CSV_FIELD})"), 1)
    return F.when(valid, fields)


def csv_value(raw: Column) -> Column:
    """Unquote a raw CSV field: quoted fields lose their quotes and ``""`` becomes ``"``; empty unquoted is null."""
    quoted = raw.startswith('"')
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).when(raw == "", F.lit(None)).otherwise(raw)


def as_double(raw: Column) -> Column:
    """The number that a text spells, else null; type suffixes such as in ``2.5d`` make it no number."""
    return F.when(~raw.rlike(r"[0-9.][dDfF]\s*\z"), raw.try_cast("double"))


def is_integer(token: Column) -> Column:
    """An optional '-' and ASCII digits within 64 bits, with nothing around them."""
    return token.rlike(r"\A-?[0-9]+\z") & token.try_cast("long").isNotNull()


def export_rows(lines: DataFrame) -> DataFrame:
    """Export CSV lines without header and comment lines, with their raw fields in ``_fields``."""
    body = lines.where((F.col("line_no") > 1) & ~F.col("line").startswith("#"))
    return body.withColumn("_fields", csv_fields(F.col("line")))


def parse_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed export rows ``field1 string, field2 timestamp, field3 long, field4 double`` and the dropped lines."""
    rows = export_rows(lines)
    f = [csv_value(F.col("_fields")[i]) for i in range(4)]
    typed = rows.select(
        "file_name", "line_no", "line", F.size("_fields").alias("_n"),
        f[0].alias("field1"), f[1].alias("_f2"), f[2].alias("_f3"), f[3].alias("_f4"),
    ).select(
        "*",
        parse_utc(F.col("_f2"), CSV_TIME_FORMAT).alias("field2"),
        F.col("_f3").try_cast("long").alias("field3"),
        as_double(F.col("_f4")).alias("field4"),
    )

    def parses(raw: Column, val: Column) -> Column:
        return raw.isNull() | (raw == "") | val.isNotNull()

    ok = (
        F.coalesce(F.col("_n") == 4, F.lit(False))
        & parses(F.col("_f2"), F.col("field2"))
        & parses(F.col("_f3"), F.col("field3"))
        & parses(F.col("_f4"), F.col("field4"))
    )
    kept = typed.where(ok).select("file_name", "line_no", "field1", "field2", "field3", "field4")
    dropped = typed.where(~ok).select("file_name", "line_no", "line")
    return kept, dropped


def parse_export_pruned(lines: DataFrame) -> DataFrame:
    """Only positions 0 (text) and 3 (double) of the export lines; other positions are not checked."""
    rows = export_rows(lines)
    f0 = csv_value(F.col("_fields")[0])
    raw3 = csv_value(F.col("_fields")[3])
    v3 = as_double(raw3)
    ok = F.coalesce(F.size("_fields") >= 4, F.lit(False)) & (raw3.isNull() | (raw3 == "") | v3.isNotNull())
    return rows.where(ok).select("file_name", "line_no", f0.alias("field1"), v3.alias("field4"))


def parse_tab_integers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per tab-separated token that is an optional '-' and digits fitting 64 bits; the rest are rejects."""
    tokens = lines.select("file_name", "line_no", F.posexplode(F.split(F.col("line"), "\t", -1)).alias("pos", "tok"))
    value = F.when(is_integer(F.col("tok")), F.col("tok").try_cast("long"))
    staged = tokens.withColumn("v", value)
    values = staged.where(F.col("v").isNotNull()).select("file_name", "line_no", "pos", "v")
    rejects = staged.where(F.col("v").isNull()).select("file_name", "line_no", "pos", "tok")
    return values, rejects
