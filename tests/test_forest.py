"""Pointers in made-up tables of chains, trees and cycles, against a walk from every node."""

import random

import pytest

from tidewater.operators.forest import cycles, nearest_above, sums_below


def walk(up, node):
    seen = []
    while node is not None and node not in seen:
        seen.append(node)
        node = up.get(node)
    return seen, node


def made_up_links(seed):
    dice = random.Random(seed)
    up = {k: dice.choice([None, *range(max(0, k - 5), k)]) if k else None for k in range(60)}
    up |= {k: k + 1 for k in range(100, 170)} | {170: None}  # a long chain
    up |= {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 210: 210, 220: 221, 221: 220}  # cycles, one with people below it
    return up


@pytest.mark.parametrize("seed", [1, 2])
def test_cycles_and_inherited_values(spark, seed):
    up = made_up_links(seed)
    value = {k: f"v{k}" for k in up if random.Random(k).random() < 0.2 and k < 200} | {170: "top", 220: "own"}
    links = spark.createDataFrame([(k, u, value.get(k)) for k, u in up.items()], "node long, up long, value string")
    on_cycle = {k: min(c) for k in up for c in [walk(up, k)[0]] if up.get(c[-1]) == k}
    assert {r.node: r.cycle for r in cycles(links).collect()} == on_cycle
    nearest = {k: next(((value[n], n) for n in walk(up, k)[0] if n in value), None) for k in up}
    assert {r.node: (r.value, r.source) for r in nearest_above(links, "value").collect()} == {k: v for k, v in nearest.items() if v}


def test_sums_below_every_node(spark):
    up = {k: u for k, u in made_up_links(3).items() if k < 200}
    rows = spark.createDataFrame([(k, u, k, 1.5) for k, u in up.items()], "node long, up long, n long, x double")
    below = {k: [d for d in up if d != k and k in walk(up, d)[0]] for k in up}
    assert {r.node: (r.below_n, r.below_x) for r in sums_below(rows, ["n", "x"]).collect()} == {k: (sum(b), 1.5 * len(b)) for k, b in below.items()}
