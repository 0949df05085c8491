"""Mix documents of several sources to target weights, counted in words.

Each source gets a budget of words. Its documents line up in a random but fixed
order, the order of a hash; the mix takes whole passes over the line while the
budget lasts and ends within a pass where the budget is used up. Running word
counts are built from sums of hash ranges, so a source of any size is spread
over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and share
    the total of all sizes. No target exceeds ``most_repeats`` times its
    source's size; what is over goes to the others by weight. The sources that
    end at that limit are those with the least size per weight, so one ordered
    pass finds the level at which the rest share.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    cap = F.col("source_size") * float(most_repeats)
    by_need = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        weighted.withColumn("level", level)
        .withColumn("full", cap <= F.col("level") * F.col("weight"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), F.col("level")))).over(everything)["level"])
        .select("source", "source_size", F.when(F.col("full"), cap).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, whole: bool = False) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).alias("place"),
        *([F.struct(*docs.columns).alias("row")] if whole else []),
    )


def _join(left: DataFrame, right: DataFrame, *names: str) -> DataFrame:
    """Inner join on equal columns, where null equals null."""
    right = right.withColumnsRenamed({n: f"right_{n}" for n in names})
    same = [F.col(n).eqNullSafe(F.col(f"right_{n}")) for n in names]
    return left.join(right, same).drop(*(f"right_{n}" for n in names))


def _cuts(sized: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Per source: size, target, whole passes, and the document within which the last pass ends."""
    partitions = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(6, math.ceil(math.log2(4 * partitions)))
    ranged = sized.withColumn("range", F.shiftright("place", 64 - bits))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    goals = targets.withColumn("passes", passes).withColumn("rest", budget - F.col("passes") * F.col("source_size"))
    line = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("ahead", F.coalesce(F.sum("words").over(line), F.lit(0)))
    last = _join(goals, sums, "source").where("rest >= ahead and rest < ahead + words").select("source", "range", "ahead", "rest")
    near = _join(ranged, last, "source", "range")
    alike = near.groupBy("source", "place", "doc_id", "size", "ahead", "rest").agg(F.count("*").alias("rows"))
    order = Window.partitionBy("source").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    alike = alike.withColumn("ahead", F.col("ahead") + F.coalesce(F.sum(F.col("size") * F.col("rows")).over(order), F.lit(0)))
    end = alike.where("rest >= ahead and rest < ahead + size * rows").select(
        F.col("source").alias("end_source"), F.struct("place", "doc_id", "size").alias("end"), F.floor((F.col("rest") - F.col("ahead")) / F.col("rows")).alias("part"))
    return goals.join(end, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        F.col("source").alias("cut_source"), "source_size", "target", "passes", "end", "part")


def _with_taken(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``taken`` for rows that have source, place, doc_id and size."""
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    own = F.struct("place", "doc_id", "size")
    more = F.when(F.col("end").isNull() | (own > F.col("end")), 0).when(own < F.col("end"), F.col("size")).otherwise(F.col("part"))
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).withColumn("taken", (F.col("passes") * F.col("size") + more).cast("long"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id, size, source_size, target, taken`` for every row. Words are
    runs of anything but ASCII white space; a null text has none. The document
    in which a source's budget ends gives only its first words, so the source's
    words come to its rounded target. Equal rows there share alike, which can
    fall short by less than a word each. Same rows and seed, same answer.
    """
    shared_dir(docs.sparkSession)
    sized = _sized(docs, id_col, text_col, source_col, seed).checkpoint()
    cuts = _cuts(sized, weights, most_repeats).checkpoint()
    return _with_taken(sized, cuts).select("doc_id", "size", "source_size", "target", "taken")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mixed documents: each as often as the mix takes it, in the columns of ``docs``.

    A document that the budget ends in comes once more with its first words
    only. Documents without words are left out.
    """
    shared_dir(docs.sparkSession)
    cuts = _cuts(_sized(docs, id_col, text_col, source_col, seed).checkpoint(), weights, most_repeats).checkpoint()
    taken = _with_taken(_sized(docs, id_col, text_col, source_col, seed, whole=True), cuts).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.col("row")[text_col]
    opening = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), words), "")
    cut = F.when(words < F.col("size"), opening).otherwise(text)
    return copies.select(*[cut.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
