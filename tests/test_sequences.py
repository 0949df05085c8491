"""Patterns put together from stages: against a plain matcher on random events, and against the fixed pattern jobs."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.sequences import Stage, find
from tidewater.plans import patterns
from tidewater.plans.patterns import is_hot

LETTERS = "abcx"


def plain_matches(word, stages):
    """Every match of stages (letters, follows, low, high, greedy, optional, until) in a word, by following the rules one event at a time."""

    def after(i, k, entered=None):
        if k == len(stages):
            return [[]]
        letters, follows, low, high, greedy, optional, until = stages[k]

        def ahead(i):
            stop = next((j for j in range(i + 1, len(word)) if until and word[j] in until), len(word))
            j = i + 1 if follows == "next" else next((j for j in range(i + 1, len(word)) if word[j] in letters), len(word))
            return j if j < stop and j < len(word) and word[j] in letters else None

        def repeat(i, taken):
            """What follows once event i is taken, and whether the stage can get enough."""
            leave, more, enough = after(i, k + 1) if taken >= low else [], [], taken >= low
            j = ahead(i) if taken < high else None
            if j is not None:
                rest, reached = repeat(j, taken + 1)
                more, enough = [[j, *m] for m in rest], enough or reached
            return (more if greedy and j is not None else leave + more), enough

        if entered is not None:
            return [[entered, *m] for m in repeat(entered, 1)[0]]
        j = ahead(i)
        rest, enough = repeat(j, 1) if j is not None else ([], False)
        more = [[j, *m] for m in rest]
        if optional:
            return more if greedy and enough else after(i, k + 1) if greedy else more + after(i, k + 1)
        return more

    return sorted(m for i, letter in enumerate(word) if letter in stages[0][0] for m in after(None, 0, i))


def random_stages(dice):
    out = []
    for k in range(dice.randint(1, 3)):
        low = dice.randint(1, 2)
        letters = "".join(dice.sample(LETTERS, dice.randint(1, 2)))
        out.append((letters, dice.choice(["next", "later"]), low, low + dice.randint(0, 1), dice.random() < 0.4, k > 0 and dice.random() < 0.4, dice.choice([None, None, "x"])))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_random_patterns(spark, seed):
    dice = random.Random(seed)
    words = {f"d{k}": "".join(dice.choice(LETTERS) for _ in range(dice.randint(0, 14))) for k in range(12)}
    stages = random_stages(dice)
    rows = [(d, i // 2, i, letter) for d, word in words.items() for i, letter in enumerate(word)]  # pairs of events share a time
    events = spark.createDataFrame(rows, "d string, s long, n long, letter string").withColumn("t", F.timestamp_seconds("s"))
    fits = lambda letters: F.col("letter").isin(*letters)
    pattern = [Stage(str(k), fits(s[0]), s[1], s[2], s[3], s[4], s[5], fits(s[6]) if s[6] else None) for k, s in enumerate(stages)]
    found = {d: [] for d in words}
    for r in find(events, pattern, "d", ["t", "n"]).collect():
        found[r.d].append([x.n for x in r.taken])
    assert {d: sorted(m) for d, m in found.items()} == {d: plain_matches(word, stages) for d, word in words.items()}, stages


def fixed_patterns():
    hot, start, end, temperature = is_hot(), F.col("name") == "start", F.col("name") == "end", F.col("type") == "temperature"
    unit = [Stage("start", start, "next"), Stage("hot", hot, "next"), Stage("end", end, "next")]
    return {
        "cep_strict_next": ([Stage("a", start), Stage("b", hot, "next")], lambda r: [r.a_id, r.b_id]),
        "temperature_alert_patterns": ([Stage("a", temperature), Stage("b", hot, "next"), Stage("c", end)], lambda r: [r.start_id, r.middle_id, r.end_id]),
        "cep_times_exact": ([Stage("hot", hot, low=4, high=4)], lambda r: r.ids),
        "cep_times_range": ([Stage("hot", hot, low=2, high=4)], lambda r: r.ids),
        "cep_greedy_loop": ([Stage("hot", hot, low=2, high=4, greedy=True), Stage("after", temperature)], lambda r: [*r.ids, r.next_id]),
        "cep_optional_stage": ([Stage("start", start), Stage("hot", hot, low=2, high=4, greedy=True, optional=True, until=end), Stage("end", end)], lambda r: [r.start_id, *r.middle_ids, r.end_id]),
        "cep_group_repeat": (unit * 2, lambda r: r.ids),
    }


@pytest.mark.parametrize("name", ["cep_strict_next", "temperature_alert_patterns", "cep_times_exact", "cep_times_range", "cep_greedy_loop", "cep_optional_stage", "cep_group_repeat"])
def test_fixed_patterns_as_stages(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    events = spark.read.parquet(f"{base}/pattern_events.parquet")
    stages, ids = fixed_patterns()[name]
    found = sorted([x.event_id for x in r.taken] for r in find(events, stages, "device_id", ["ts", "event_id"]).collect())
    assert found == sorted(list(ids(r)) for r in getattr(patterns, name)(spark, base).collect())
