"""Event pattern matching over device events, per device in (ts, event_id) order.

Every eligible event starts its own match and matches may overlap. Stage
conditions are column predicates. "Next event" and "first later event"
relations come from ordered scans that split a hot device over time ranges;
"the k-th next matching event" relations come from numbering the matching
events and grouping each event with its few successors, so no device is
ever gathered in one task and no all-pairs product is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import interval_join
from tidewater.operators.scan import Agg, running, with_buckets
from tidewater.operators.sequences import Stage, find
from tidewater.operators.windows import us
from tidewater.session import written
from tidewater.sources.tables import read_table

KEY = ["device_id"]


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pattern_events")


def _order() -> list[Column]:
    return [F.col("ts"), F.col("event_id")]


def hot(kind: Column, temp: Column) -> Column:
    return F.coalesce((kind == "temperature") & (temp >= 35) & ~F.isnan(temp), F.lit(False))


def is_hot() -> Column:
    """A temperature event at 35 or more (null and NaN are not hot)."""
    return hot(F.col("type"), F.col("temp"))


def next_event(df: DataFrame, name: str, fields: list[str], where: Column | None = None) -> DataFrame:
    """Add ``name``: a struct of ``fields`` of the first strictly later event of the device (optionally matching ``where``)."""
    keyed = F.struct(F.col("ts").alias("_o_ts"), F.col("event_id").alias("_o_id"), *[F.col(f).alias(f) for f in fields])
    value = keyed if where is None else F.when(where, keyed)
    return running(df, KEY, _order(), "ts", [Agg(name, "min", value)], frame="following", include_current=False)


def number_events(df: DataFrame, name: str = "n") -> DataFrame:
    """1-based position of each event within its device, in (ts, event_id) order."""
    return running(df, KEY, _order(), "ts", [Agg(name, "count", F.lit(1))])


def with_successors(numbered: DataFrame, ahead: int, fields: list[str]) -> DataFrame:
    """Group each numbered event with its next ``ahead`` events: column ``seq`` holds up to ``ahead + 1`` structs.

    Each event is copied to the groups of the ``ahead + 1`` positions it can
    follow, and groups are keyed by (device, position): evenly spread keys,
    groups of at most ``ahead + 1`` rows.
    """
    fanned = numbered.select(
        *KEY, *fields, "n", F.explode(F.sequence(F.lit(0), F.lit(ahead))).alias("_k")
    ).withColumn("_first", F.col("n") - F.col("_k"))
    fanned = fanned.where(F.col("_first") >= 1)
    item = F.struct(F.col("_k").alias("k"), *[F.col(f).alias(f) for f in fields])
    grouped = fanned.groupBy(*KEY, F.col("_first").alias("n")).agg(F.array_sort(F.collect_list(item)).alias("seq"))
    # Keep only groups whose first item is the event itself.
    return grouped.where(F.col("seq")[0]["k"] == 0)


# --- sequences with strict and relaxed contiguity ---------------------------

def match_alerts(events: DataFrame) -> DataFrame:
    """A temperature event, directly followed by one at 35 or more, later followed by an event named exactly 'end'."""
    ev = with_buckets(events.select("device_id", "event_id", "ts", "type", "name", "temp"), "ts")
    ev = written(next_event(ev, "_next_end", [], F.col("name") == "end"))
    ev = next_event(ev, "_next", ["event_id", "ts", "type", "temp", "_next_end"])
    mid = F.col("_next")
    start = ev.where(
        (F.col("type") == "temperature") & mid.isNotNull()
        & hot(mid["type"], mid["temp"])
        & mid["_next_end"].isNotNull()
    )
    return start.select(
        "device_id", F.col("event_id").alias("start_id"), mid["event_id"].alias("middle_id"),
        mid["_next_end"]["_o_id"].alias("end_id"), F.col("ts").alias("start_ts"),
        mid["_next_end"]["_o_ts"].alias("end_ts"),
    )


def temperature_alerts(spark: SparkSession, base: str) -> DataFrame:
    return match_alerts(_events(spark, base))


def temperature_alert_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Temperature alert matches (``sinks.write_table`` lands them as an alerts table)."""
    return temperature_alerts(spark, base)


_NUMBERED_SQL = "WITH e AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, event_id) AS n FROM pattern_events)"

TEMPERATURE_ALERT_PATTERNS_SQL = _NUMBERED_SQL + """
SELECT a.device_id, a.event_id AS start_id, b.event_id AS middle_id, c.event_id AS end_id, a.ts AS start_ts, c.ts AS end_ts
FROM e a JOIN e b ON b.device_id = a.device_id AND b.n = a.n + 1
JOIN LATERAL (SELECT min(n) AS cn FROM e x WHERE x.device_id = a.device_id AND x.n > b.n AND x.name = 'end') m ON true
JOIN e c ON c.device_id = a.device_id AND c.n = m.cn
WHERE a.type = 'temperature' AND b.type = 'temperature' AND b.temp >= 35
"""


def alert_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Alert matches as keyed text messages: key = device, value = 'start_id,middle_id,end_id'.

    ``outputs.publish_alerts`` sends them to a message topic.
    """
    a = temperature_alerts(spark, base)
    value = F.concat_ws(",", *[F.col(c).cast("string") for c in ("start_id", "middle_id", "end_id")])
    return a.select(F.col("device_id").alias("msg_key"), value.alias("value"))


ALERT_TOPIC_PUBLISH_SQL = f"""
SELECT device_id AS msg_key, CAST(start_id AS VARCHAR) || ',' || CAST(middle_id AS VARCHAR) || ',' || CAST(end_id AS VARCHAR) AS value
FROM ({TEMPERATURE_ALERT_PATTERNS_SQL})
"""


def cep_strict_next(spark: SparkSession, base: str) -> DataFrame:
    """A 'start' event whose very next event is a temperature reading of 35 or more."""
    ev = next_event(_events(spark, base), "_next", ["event_id", "ts", "type", "temp"])
    b = F.col("_next")
    hit = ev.where(
        (F.col("name") == "start") & b.isNotNull() & hot(b["type"], b["temp"])
    )
    return hit.select("device_id", F.col("event_id").alias("a_id"), b["event_id"].alias("b_id"),
                      F.col("ts").alias("a_ts"), b["ts"].alias("b_ts"))


CEP_STRICT_NEXT_SQL = _NUMBERED_SQL + """
SELECT a.device_id, a.event_id AS a_id, b.event_id AS b_id, a.ts AS a_ts, b.ts AS b_ts
FROM e a JOIN e b ON b.device_id = a.device_id AND b.n = a.n + 1
WHERE a.name = 'start' AND b.type = 'temperature' AND b.temp >= 35
"""


# --- quantifiers over hot events ---------------------------------------------

def _hot_runs(spark: SparkSession, base: str, ahead: int) -> DataFrame:
    hot = _events(spark, base).where(is_hot())
    return with_successors(number_events(hot), ahead, ["event_id"])


def cep_times_exact(spark: SparkSession, base: str, times: int = 4) -> DataFrame:
    """Exactly ``times`` hot events in a row among the hot events (other events skipped)."""
    runs = _hot_runs(spark, base, times - 1).where(F.size("seq") == times)
    ids = F.transform("seq", lambda x: x["event_id"])
    return runs.select("device_id", ids[0].alias("first_id"), ids[times - 1].alias("last_id"), ids.alias("ids"))


_HOT_SQL = """WITH h AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, event_id) AS n
           FROM pattern_events WHERE type = 'temperature' AND temp >= 35)"""

CEP_TIMES_EXACT_SQL = _HOT_SQL + """
SELECT a.device_id, a.event_id AS first_id, d.event_id AS last_id, [a.event_id, b.event_id, c.event_id, d.event_id] AS ids
FROM h a JOIN h b ON b.device_id = a.device_id AND b.n = a.n + 1
JOIN h c ON c.device_id = a.device_id AND c.n = a.n + 2
JOIN h d ON d.device_id = a.device_id AND d.n = a.n + 3
"""


def cep_times_range(spark: SparkSession, base: str, low: int = 2, high: int = 4) -> DataFrame:
    """Every run of ``low`` to ``high`` consecutive hot events (other events skipped)."""
    runs = _hot_runs(spark, base, high - 1)
    ids = F.transform("seq", lambda x: x["event_id"])
    lens = F.sequence(F.lit(low), F.least(F.size("seq"), F.lit(high)))
    fanned = runs.where(F.size("seq") >= low).select("device_id", ids.alias("_ids"), F.explode(lens).alias("len"))
    return fanned.select("device_id", F.col("_ids")[0].alias("first_id"), F.col("len").cast("int").alias("len"),
                         F.slice("_ids", 1, F.col("len")).alias("ids"))


CEP_TIMES_RANGE_SQL = _HOT_SQL + """,
s AS (SELECT a.device_id, a.n, list(b.event_id ORDER BY b.n) AS ids
      FROM h a JOIN h b ON b.device_id = a.device_id AND b.n BETWEEN a.n AND a.n + 3 GROUP BY a.device_id, a.n)
SELECT device_id, ids[1] AS first_id, CAST(l AS INTEGER) AS len, ids[1:l] AS ids
FROM s, range(2, 5) t(l) WHERE len(ids) >= l
"""


def cep_greedy_loop(spark: SparkSession, base: str, low: int = 2, high: int = 4) -> DataFrame:
    """A greedy loop of ``low`` to ``high`` hot events, then any temperature event.

    The last stage could take a hot event too, but the loop comes first: from
    each hot event it takes as many of the following hot events as it may. The
    next temperature event of the device ends the match; without one there is
    none. Other events are skipped.
    """
    temperatures = _events(spark, base).where(F.col("type") == "temperature").select("device_id", "event_id", "ts", "type", "temp")
    followed = written(next_event(with_buckets(temperatures, "ts"), "_after", ["event_id"]).where(is_hot()))
    hot = number_events(followed.withColumn("next_id", F.col("_after.event_id")))
    runs = with_successors(hot, high - 1, ["event_id", "next_id"]).where(F.size("seq") >= low)
    ids = F.transform("seq", lambda x: x["event_id"])
    found = runs.select("device_id", ids[0].alias("first_id"), F.size("seq").cast("int").alias("len"), ids.alias("ids"),
                        F.element_at("seq", -1)["next_id"].alias("next_id"))
    return found.where("next_id is not null")


CEP_GREEDY_LOOP_SQL = _HOT_SQL + """,
t AS (SELECT device_id, event_id, lead(event_id) OVER (PARTITION BY device_id ORDER BY ts, event_id) AS next_id
      FROM pattern_events WHERE type = 'temperature'),
s AS (SELECT a.device_id, a.n, list(b.event_id ORDER BY b.n) AS ids
      FROM h a JOIN h b ON b.device_id = a.device_id AND b.n BETWEEN a.n AND a.n + 3 GROUP BY a.device_id, a.n)
SELECT s.device_id, ids[1] AS first_id, CAST(len(ids) AS INTEGER) AS len, ids, next_id
FROM s JOIN t ON t.device_id = s.device_id AND t.event_id = ids[-1] WHERE len(ids) >= 2 AND next_id IS NOT NULL
"""


def cep_one_or_more(spark: SparkSession, base: str, within_us: int = us(10, "min")) -> DataFrame:
    """Every run of one or more consecutive hot events within ten minutes of its first event.

    Runs are exactly the pairs (first, last) of hot events of a device with
    last at or after first and at most ten minutes later; they come from a
    time-binned interval self-join, so work follows the output size.
    """
    hot = number_events(_events(spark, base).where(is_hot()).select("device_id", "event_id", "ts"))
    left = hot.select("device_id", F.col("event_id").alias("first_id"), F.col("ts").alias("t0"), F.col("n").alias("n0"))
    right = hot.select(F.col("device_id").alias("_d"), F.col("event_id").alias("last_id"),
                       F.col("ts").alias("t1"), F.col("n").alias("n1"))
    pairs = interval_join(left, right, "device_id", "_d", "t0", "t1", 0, within_us).where(F.col("n1") >= F.col("n0"))
    return pairs.select("device_id", "first_id", "last_id", (F.col("n1") - F.col("n0") + 1).cast("int").alias("len"))


CEP_ONE_OR_MORE_SQL = _HOT_SQL + """
SELECT a.device_id, a.event_id AS first_id, b.event_id AS last_id, CAST(b.n - a.n + 1 AS INTEGER) AS len
FROM h a JOIN h b ON b.device_id = a.device_id AND b.n >= a.n AND epoch_us(b.ts) <= epoch_us(a.ts) + 600000000
"""


def cep_price_below_mean(spark: SparkSession, base: str, within_us: int = us(10, "min")) -> DataFrame:
    """Chains of 'condition…' events whose price stays below the mean price of the events already taken.

    Each candidate starts a chain; later candidates within ten minutes are
    considered in order and taken when their price is below the chain's
    mean. Every prefix of a chain is a match. Candidates pair up through a
    time-binned interval join; each chain is then folded in order with a
    higher-order ``aggregate`` over its (time-bounded) candidate list.
    """
    cand = number_events(
        _events(spark, base).where(F.col("name").startswith("condition") & F.col("price").isNotNull())
        .select("device_id", "event_id", "ts", "price")
    )
    left = cand.select("device_id", F.col("event_id").alias("first_id"), F.col("ts").alias("t0"),
                       F.col("n").alias("n0"), F.col("price").alias("p0"))
    right = cand.select(F.col("device_id").alias("_d"), F.col("event_id").alias("cid"), F.col("ts").alias("t1"),
                        F.col("n").alias("n1"), F.col("price").alias("p1"))
    pairs = interval_join(left, right, "device_id", "_d", "t0", "t1", 0, within_us).where(F.col("n1") > F.col("n0"))
    later = pairs.groupBy("device_id", "first_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("n1").alias("n"), F.col("cid").alias("id"), F.col("p1").alias("p"))))
        .alias("_later")
    )
    chains = left.join(later, ["device_id", "first_id"], "left").withColumn(
        "_later", F.coalesce("_later", F.array().cast("array<struct<n:bigint,id:bigint,p:double>>"))
    )
    init = F.struct(
        F.col("p0").alias("s"), F.lit(1).alias("c"),
        F.array(F.struct(F.col("first_id").alias("last_id"), F.lit(1).alias("len"), F.col("p0").alias("mean"))).alias("m"),
    )

    def take(acc, x):
        mean = acc["s"] / acc["c"]
        s2, c2 = acc["s"] + x["p"], acc["c"] + 1
        grown = F.struct(
            s2.alias("s"), c2.alias("c"),
            F.array_append(acc["m"], F.struct(x["id"].alias("last_id"), c2.alias("len"), (s2 / c2).alias("mean"))).alias("m"),
        )
        return F.when(x["p"] < mean, grown).otherwise(acc)

    folded = chains.select("device_id", "first_id", F.aggregate("_later", init, take)["m"].alias("_m"))
    out = folded.select("device_id", "first_id", F.explode("_m").alias("_x"))
    return out.select("device_id", "first_id", F.col("_x.last_id").alias("last_id"),
                      F.col("_x.len").cast("int").alias("len"), F.col("_x.mean").alias("mean_price"))


def cep_optional_stage(spark: SparkSession, base: str, low: int = 2, high: int = 4) -> DataFrame:
    """A 'start' event, then an optional run of ``low`` to ``high`` hot events, then an 'end' event.

    Each 'start' matches with the first 'end' after it. The hot events between
    them form the middle stage, the first ``high`` of them at most; fewer than
    ``low`` are skipped like any other event, and the stage is absent. Returns
    the device, the ids of start and end, and the middle ids (empty if absent).
    """
    events = with_buckets(_events(spark, base).select("device_id", "event_id", "ts", "type", "name", "temp"), "ts")
    counted = written(running(events, KEY, _order(), "ts", [Agg("hn", "count", F.when(is_hot(), F.lit(1)))]))
    before = counted.withColumn("hot_before", F.col("hn") - F.when(is_hot(), 1).otherwise(0))
    starts = next_event(before, "_end", ["event_id", "hot_before"], F.col("name") == "end").where((F.col("name") == "start") & F.col("_end").isNotNull())
    between = F.col("_end.hot_before") - F.col("hn")
    places = F.when(between >= low, F.sequence(F.col("hn") + 1, F.col("hn") + F.least(between, F.lit(high))))
    members = starts.select("device_id", F.col("event_id").alias("start_id"), F.col("_end.event_id").alias("end_id"), F.explode_outer(places).alias("hn"))
    hot = counted.where(is_hot()).select("device_id", "hn", F.col("event_id").alias("hot_id"))
    middle = F.array_sort(F.collect_list(F.when(F.col("hot_id").isNotNull(), F.struct("hn", "hot_id"))))
    return members.join(hot, ["device_id", "hn"], "left").groupBy("device_id", "start_id", "end_id").agg(
        F.transform(middle, lambda x: x["hot_id"]).alias("middle_ids")
    )


def cep_group_repeat(spark: SparkSession, base: str, times: int = 2) -> DataFrame:
    """The strict sequence (start, hot event, end) repeated ``times`` times back to back.

    A unit is three consecutive events of a device: one named 'start', a hot
    temperature event, one named 'end'. A match is ``times`` units in a row
    with no other event between them; overlapping matches are all reported.
    """
    numbered = number_events(_events(spark, base))
    tagged = numbered.withColumn(
        "_stage", F.when(F.col("name") == "start", 0).when(is_hot(), 1).when(F.col("name") == "end", 2)
    )
    span = 3 * times
    runs = with_successors(tagged, span - 1, ["event_id", "_stage"]).where(F.size("seq") == span)
    stages = F.transform("seq", lambda x: x["_stage"])
    wanted = F.array(*[F.lit(i % 3) for i in range(span)])
    hits = runs.where(F.coalesce(stages == wanted, F.lit(False)))
    ids = F.transform("seq", lambda x: x["event_id"])
    return hits.select("device_id", ids[0].alias("first_id"), ids[span - 1].alias("last_id"), ids.alias("ids"))


def device_overheat_runs(spark: SparkSession, base: str, within_us: int = us(8, "h")) -> DataFrame:
    """Device runs that overheated: a 'start', two to four hot events, then the 'end' or 'reset' that closes the run.

    Hot events count up to the first 'end' or 'reset', the first four of them at most,
    and the run closes within eight hours of its start.
    """
    start, close = F.col("name") == "start", F.col("name").isin("end", "reset")
    stages = [Stage("start", start), Stage("hot", is_hot() & ~close, low=2, high=4, greedy=True, until=close), Stage("close", close)]
    found = find(_events(spark, base), stages, "device_id", ["ts", "event_id"], within_us)
    last = F.element_at("taken", -1)
    return found.select(
        "device_id", F.col("taken")[0]["event_id"].alias("start_id"),
        F.transform(F.filter("taken", lambda x: x["stage"] == "hot"), lambda x: x["event_id"]).alias("hot_ids"),
        last["event_id"].alias("close_id"), last["ts"].alias("close_ts"),
    )


DEVICE_OVERHEAT_RUNS_SQL = _NUMBERED_SQL + """,
s AS (SELECT a.device_id, a.event_id AS start_id, a.n, a.ts, min(c.n) AS cn
      FROM e a JOIN e c ON c.device_id = a.device_id AND c.n > a.n AND c.name IN ('end', 'reset') WHERE a.name = 'start' GROUP BY ALL),
h AS (SELECT s.device_id, s.start_id, s.ts, s.cn, list(x.event_id ORDER BY x.n)[1:4] AS hot_ids
      FROM s JOIN e x ON x.device_id = s.device_id AND x.n > s.n AND x.n < s.cn AND x.type = 'temperature' AND x.temp >= 35 GROUP BY ALL)
SELECT h.device_id, start_id, hot_ids, c.event_id AS close_id, c.ts AS close_ts
FROM h JOIN e c ON c.device_id = h.device_id AND c.n = h.cn WHERE len(hot_ids) >= 2 AND epoch_us(c.ts) - epoch_us(h.ts) <= 28800000000
"""
