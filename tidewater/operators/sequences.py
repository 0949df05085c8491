"""Find sequences of events by patterns that are put together from stages.

A pattern is a list of ``Stage``. Each event that fits the first stage starts a
match of its own; later stages take the next event, or the first later one that
fits. Stages may repeat, be optional, and stop before another kind of event.

The list is compiled from its end into steps "from here, what do the remaining
stages match?". A step looks up the first later event that fits, together with
what follows from there, by an ordered scan; so there is one scan for each event
that a pattern can take, and a busy key is spread over time ranges in all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running, with_buckets
from tidewater.session import shared_dir


@dataclass(frozen=True)
class Stage:
    """One stage: ``low`` to ``high`` events that fit ``where``.

    With ``follows="next"`` each event must come directly after the one before, with
    ``"later"`` others in between are skipped. Every allowed number of events makes a
    match of its own; a ``greedy`` stage takes as many as it can and makes one. An
    ``optional`` stage may also take none, a greedy one only if it can't take ``low``.
    No event is taken from the first one on that fits ``until``.
    """

    name: str
    where: Column
    follows: str = "later"
    low: int = 1
    high: int = 1
    greedy: bool = False
    optional: bool = False
    until: Column | None = None


def find(events: DataFrame, stages: list[Stage], key: str, order: list[str], within_us: int | None = None) -> DataFrame:
    """All matches of a pattern, per ``key`` in the order of the columns ``order``: an event time, then a unique id.

    Returns ``key`` and ``taken``, the events of the match in turn: ``stage``, and the
    order columns. With ``within_us``, the last event is at most that much later than
    the first. Events with a null time come first; a null condition doesn't fit. A
    list of stages times a number repeats it as a group. The first stage can't be optional.
    """
    if not stages or stages[0].optional or any(s.low < 1 or s.high < s.low for s in stages):
        raise ValueError("a pattern starts with a stage that takes an event, and stages repeat at least once")
    shared_dir(events.sparkSession)
    time, number = order
    fits = [F.coalesce(s.where, F.lit(False)).alias(f"fits{k}") for k, s in enumerate(stages)]
    ends = [F.coalesce(s.until, F.lit(False)).alias(f"ends{k}") for k, s in enumerate(stages) if s.until is not None]
    rows = with_buckets(events.select(F.col(key).alias("key"), F.col(time).alias("at"), F.col(number).alias("id"), *fits, *ends), "at")
    item = F.struct(F.lit("").alias("stage"), "at", "id")
    kind = rows.select(F.array(F.array(item)).alias("x")).schema["x"].dataType
    none, done = F.array().cast(kind), F.array(F.array()).cast(kind)

    def look_ahead(df: DataFrame, name: str, where: Column, *fields: str) -> DataFrame:
        place = F.struct("at", "id", *fields)
        return running(df, ["key"], [F.col("at"), F.col("id")], "at", [Agg(name, "min", F.when(where, place))], frame="following", include_current=False)

    def step(df: DataFrame, k: int) -> tuple[DataFrame, Column, Column]:
        """The event that stage ``k`` takes after each row, if any, as ``ahead``; whether there is one; and the matches through it."""
        stage = stages[k]
        where = F.lit(True) if stage.follows == "next" else F.col(f"fits{k}")
        df = look_ahead(df, "ahead", where, f"fits{k}", "tail", "enough")
        there = F.col("ahead").isNotNull() & F.coalesce(F.col(f"ahead.fits{k}"), F.lit(False))
        if stage.until is not None:
            stop = F.col(f"stop{k}")
            there &= stop.isNull() | (F.struct("ahead.at", "ahead.id") < stop)
        taken = F.array(F.struct(F.lit(stage.name).alias("stage"), F.col("ahead.at").alias("at"), F.col("ahead.id").alias("id")))
        return df, there, F.when(there, F.transform("ahead.tail", lambda rest: F.concat(taken, rest))).otherwise(none)

    for k, stage in enumerate(stages):
        if stage.until is not None:
            rows = look_ahead(rows, f"stop{k}", F.col(f"ends{k}")).checkpoint()
    # "rest": what the stages after this one match from here; "tail": the same, for a row that this stage has taken.
    rows = rows.withColumn("rest", done)
    for k in range(len(stages) - 1, -1, -1):
        stage = stages[k]
        rows = rows.withColumns({"tail": F.col("rest"), "enough": F.lit(True)})
        for taken in range(stage.high - 1, 0, -1):
            rows, there, more = step(rows, k)
            leave = F.col("rest") if taken >= stage.low else none
            tail = F.when(there, more).otherwise(leave) if stage.greedy else F.concat(leave, more)
            enough = F.lit(True) if taken >= stage.low else there & F.col("ahead.enough")
            rows = rows.withColumns({"tail": tail, "enough": enough}).drop("ahead").checkpoint()
        if k:
            rows, there, more = step(rows, k)
            if stage.optional:
                more = F.when(there & F.col("ahead.enough"), more).otherwise(F.col("rest")) if stage.greedy else F.concat(more, F.col("rest"))
            rows = rows.withColumn("rest", more).drop("ahead", "tail", "enough").checkpoint()
    first = F.array(F.struct(F.lit(stages[0].name).alias("stage"), "at", "id"))
    matches = rows.where("fits0").select("key", F.explode(F.transform("tail", lambda rest: F.concat(first, rest))).alias("taken"))
    if within_us is not None:
        matches = matches.where(F.unix_micros(F.element_at("taken", -1)["at"]) - F.unix_micros(F.col("taken")[0]["at"]) <= within_us)
    named = F.transform("taken", lambda x: F.struct(x["stage"].alias("stage"), x["at"].alias(time), x["id"].alias(number)))
    return matches.select(F.col("key").alias(key), named.alias("taken"))
