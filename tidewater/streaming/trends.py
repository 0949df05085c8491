"""What a text feed turns to: the words whose use grew most from one day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import word_tokens
from tidewater.session import run_dir
from tidewater.sources.arrivals import Arrivals
from tidewater.sources.tables import read_table
from tidewater.streaming.sinks import batch_folder, read_if_present, read_log, write_batch

COUNTS = "day date, word string, cnt long, is_new boolean"
RANKED = "day date, rnk int, word string, cnt long, before long"


def rank_growth(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` words of each new day that grew most since the calendar day before, most growth first, then by word."""
    day_before = counts.select(F.date_add("day", 1).alias("day"), "word", F.col("cnt").alias("before"))
    grown = counts.where("is_new").join(day_before, ["day", "word"], "left").withColumn("before", F.coalesce("before", F.lit(0)))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc(F.col("cnt") - F.col("before")), "word"))
    return grown.where("cnt > before").withColumn("rnk", place).where(F.col("rnk") <= k).select("day", "rnk", "word", "cnt", "before")


def trending_words(spark: SparkSession, base: str, k: int = 10, runs: int = 4) -> DataFrame:
    """Per day, the ten words used more than on the day before whose use grew most.

    The source hands out whole days in order of arrival. A micro-batch counts their
    words, compares them with the last day that the batch before it kept, and publishes
    a ranking for each of its days; a replayed batch replaces its own. The query stops
    and restarts ``runs`` times on the way through the table.
    """
    spark.dataSource.register(Arrivals)
    work = run_dir(spark, "trending-words")
    counted, published = f"{work}/counts", f"{work}/rankings"

    def publish(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.to_date("arrived").alias("day"), F.explode(word_tokens(F.col("line"))).alias("word"))
        counts = words.where("day is not null").groupBy("day", "word").agg(F.count("*").alias("cnt")).withColumn("is_new", F.lit(True))
        earlier = read_if_present(spark, batch_folder(counted, batch_id - 1), COUNTS)
        if earlier is not None:
            last = earlier.where(F.col("day") == F.lit(earlier.agg(F.max("day")).first()[0]))
            counts = counts.unionByName(last.withColumn("is_new", F.lit(False)))
        write_batch(counts, counted, batch_id)
        write_batch(rank_growth(spark.read.schema(COUNTS).parquet(batch_folder(counted, batch_id)), k), published, batch_id)

    lines = read_table(spark, base, "text_lines")
    stops = lines.agg(F.percentile_approx(F.unix_seconds("arrived"), [n / runs for n in range(1, runs)], 1000)).first()[0] or []
    for stop in [*stops, None]:
        source = spark.readStream.format("arrivals").schema("arrived timestamp, line string").option("column", "arrived")
        source = source.option("complete", True) if stop is None else source.option("until", stop)
        query = source.load(f"{base.rstrip('/')}/text_lines.parquet").writeStream.foreachBatch(publish)
        query.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    ranked = read_if_present(spark, published, RANKED)
    return spark.createDataFrame([], RANKED) if ranked is None else ranked.select("day", "rnk", "word", "cnt", "before")


TRENDING_WORDS_SQL = r"""
WITH w AS (SELECT CAST(arrived AS DATE) AS day, unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines),
c AS (SELECT day, word, count(*) AS cnt FROM w WHERE word <> '' AND day IS NOT NULL GROUP BY day, word),
g AS (SELECT c.*, coalesce(p.cnt, 0) AS before FROM c LEFT JOIN c p ON p.word = c.word AND p.day = c.day - 1),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt - before DESC, word) AS rnk FROM g WHERE cnt > before)
SELECT day, CAST(rnk AS INTEGER) AS rnk, word, cnt, before FROM r WHERE rnk <= 10
"""
