"""Word counts over the text feed: batch, running and token pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import space_tokens, tuple_text, word_tokens
from tidewater.operators.scan import Agg, running
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def batch_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word over all lines (lower-cased, split on non-word characters)."""
    words = _lines(spark, base).select(F.explode(word_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


BATCH_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def word_count_text_export(spark: SparkSession, base: str) -> DataFrame:
    """The batch word counts as ``(word,count)`` text lines (``sinks.write_lines`` writes them)."""
    counts = batch_word_count(spark, base)
    return counts.select(tuple_text(F.col("word"), F.col("cnt")).alias("line"))


WORD_COUNT_TEXT_EXPORT_SQL = f"SELECT '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM ({BATCH_WORD_COUNT_SQL})"


def line_token_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each line turned into (word, 1) pairs with their positions, in one pass over each partition."""
    lines = _lines(spark, base)
    pairs = lines.select("line_id", F.posexplode(word_tokens(F.col("line"))).alias("pos", "word"))
    return pairs.select("line_id", "pos", "word", F.lit(1).alias("one"))


LINE_TOKEN_PAIRS_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, word, 1 AS one FROM (
  SELECT line_id, generate_subscripts(w, 1) AS pos, unnest(w) AS word
  FROM (SELECT line_id, list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '') AS w FROM text_lines))
"""


def file_running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running count of each word in line order, emitted for every occurrence.

    Frequent words are split over line ranges by the ordered scan, so the
    heavy head of the word distribution does not land in one task.
    """
    tokens = _lines(spark, base).select("line_id", F.posexplode(space_tokens(F.col("line"))).alias("pos", "word"))
    out = running(tokens, ["word"], [F.col("line_id"), F.col("pos")], "line_id",
                  [Agg("running_count", "count", F.lit(1))])
    return out.select("line_id", "pos", "word", "running_count")


FILE_RUNNING_WORD_COUNT_SQL = """
WITH t AS (SELECT line_id, generate_subscripts(w, 1) - 1 AS pos, unnest(w) AS word
           FROM (SELECT line_id, list_filter(string_split(lower(line), ' '), lambda x: x <> '') AS w FROM text_lines))
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM t
"""


def running_word_count_lines(spark: SparkSession, base: str) -> DataFrame:
    """The running word counts rendered as ``(word,running_count)`` text lines."""
    return file_running_word_count(spark, base).select(tuple_text(F.col("word"), F.col("running_count")).alias("line"))
