"""Load a folder of mixed text files, each kind into its own typed table, and account for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.clicks import _PARSED_CLICKS_SQL
from tidewater.plans.exports import CSV_DIALECT_INGEST_SQL
from tidewater.session import shared_dir
from tidewater.sources.files import is_integer, number_lines, parse_clicks, parse_export, parse_tab_integers
from tidewater.sources.tables import read_table
from tidewater.streaming.sinks import write_batch

CLICKS, EXPORTS, NUMBERS = "clicklog/", "export/", "numbers/"


def typed_tables(lines: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Lines as (typed tables by name, every line with its ``outcome``): skipped, loaded or rejected.

    The folder in ``file_name`` tells the kind. Headers and comments of export
    files are skipped; a line of numbers loads if any of its tokens is one.
    Null lines count as empty, and files of no known kind are rejected.
    """
    lines = lines.withColumn("line", F.coalesce("line", F.lit("")))

    def of(kind: str) -> DataFrame:
        return lines.where(F.col("file_name").startswith(kind))

    def outcome(rows: DataFrame, name: str) -> DataFrame:
        line = F.col("line") if "line" in rows.columns else F.lit(None).cast("string")
        return rows.select("file_name", "line_no", line.alias("line"), F.lit(name).alias("outcome"))

    clicks, bad_clicks = parse_clicks(of(CLICKS))
    exports, bad_exports = parse_export(of(EXPORTS))
    numbers, _ = parse_tab_integers(of(NUMBERS))
    any_number = F.exists(F.split("line", "\t", -1), is_integer)
    unknown = ~F.coalesce(F.col("file_name").rlike(f"^({CLICKS}|{EXPORTS}|{NUMBERS})"), F.lit(False))
    parts = [
        outcome(clicks, "loaded"), outcome(bad_clicks, "rejected"),
        outcome(of(EXPORTS).where((F.col("line_no") <= 1) | F.col("line").startswith("#")), "skipped"),
        outcome(exports, "loaded"), outcome(bad_exports, "rejected"),
        outcome(of(NUMBERS).where(any_number), "loaded"), outcome(of(NUMBERS).where(~any_number), "rejected"),
        outcome(lines.where(unknown), "rejected"),
    ]
    outcomes = parts[0]
    for part in parts[1:]:
        outcomes = outcomes.unionAll(part)
    return {"clicks": clicks, "exports": exports, "numbers": numbers}, outcomes


def landing_folder_load(spark: SparkSession, base: str) -> DataFrame:
    """What became of each line of the landed files."""
    return typed_tables(read_table(spark, base, "raw_file_lines"))[1].drop("line")


def load_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Load the files below ``folder`` (``<kind>/<file>``) that earlier calls have not loaded.

    Writes the tables ``clicks``, ``exports``, ``numbers`` and ``rejected`` below
    ``target``, where a file stream's checkpoint remembers which files are done.
    """
    shared_dir(spark)
    text = spark.readStream.text(f"{folder}/*/*").select(
        F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)$", 1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"), F.col("value").alias("line"),
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        tables, outcomes = typed_tables(number_lines(batch).checkpoint())
        rejected = outcomes.where("outcome = 'rejected'").drop("outcome")
        for name, rows in {**tables, "rejected": rejected}.items():
            write_batch(rows, f"{target}/{name}", batch_id)

    query = text.writeStream.foreachBatch(land).option("checkpointLocation", f"{target}/_loaded").trigger(availableNow=True).start()
    query.awaitTermination()


LANDING_FOLDER_LOAD_SQL = f"""
WITH k AS (
  SELECT file_name, line_no FROM ({_PARSED_CLICKS_SQL})
  UNION SELECT file_name, line_no FROM ({CSV_DIALECT_INGEST_SQL})
  UNION SELECT file_name, line_no FROM (SELECT file_name, line_no, unnest(string_split(line, chr(9))) AS tok
                                        FROM raw_file_lines WHERE starts_with(file_name, 'numbers/'))
        WHERE regexp_full_match(tok, '-?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL)
SELECT l.file_name, l.line_no,
       CASE WHEN starts_with(l.file_name, 'export/') AND (l.line_no = 1 OR starts_with(l.line, '#')) THEN 'skipped'
            WHEN k.file_name IS NOT NULL THEN 'loaded' ELSE 'rejected' END AS outcome
FROM raw_file_lines l LEFT JOIN k ON k.file_name = l.file_name AND k.line_no = l.line_no
"""
