"""The filter audit against a plain count over all orders, document by document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tidewater.llm import filter_audit

DICE = random.Random(8)
WORDS = ["river", "Stone", "a&b", "LOUD", "calm", "wind", "x"]
# Made-up texts of every kind the filters tell apart.
TEXTS = [None, "", " \t", "LOUD", "É" * 60 + "A"]
TEXTS += [" ".join(f"w{DICE.randint(0, 400)}" if DICE.random() < variety else DICE.choice(WORDS[: DICE.randint(1, 7)]) for _ in range(size)) for size in (5, 199, 200, 260) for variety in (0.2, 0.5, 0.9, 1.0)]
ROWS = [(k, DICE.choice(TEXTS), DICE.choice([None, "", "web", "books"])) for k in range(120)] + [(5, "LOUD", "web"), (5, "LOUD", "web"), (None, "LOUD", "web"), (None, None, None)]
LABELS = [(k, DICE.choice([0, 1, None]), DICE.choice([0, 1])) for k in range(0, 120, 2)] + [(4, 1, 0), (None, 1, 1), (900, 1, 1)]


def failures(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = any((t or "") == text and i is not None and doc_id is not None and i < doc_id for i, t, _ in ROWS)
    tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search("[#$%&*|]", text)), copy]
    return {letter for letter, failed in zip("ABCDE", tests) if failed}


def test_every_order_and_step(spark):
    docs = spark.createDataFrame([(*r, 7, "clash") for r in ROWS], "doc_id long, text string, source string, failed int, part string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    want, shapley = Counter(), Counter()
    for doc_id, text, part in ROWS:
        part, failed = part or "", failures(doc_id, text)
        good, toxic = (any(x[0] == doc_id and x[k] == 1 for x in LABELS) and doc_id is not None for k in (1, 2))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                at, fails = (part, "".join(order), step), letter in failed
                removed = fails and not gone
                want.update({(*at, "redundant"): fails and gone, (*at, "unique_fails"): failed == {letter}, (*at, "removed"): removed, (*at, "good_lost"): removed and good, (*at, "toxic_lost"): removed and toxic})
                shapley[part, letter] += removed
                gone |= fails
                want[*at, "kept"] += not gone
    rows = filter_audit.audit(docs, labels).collect()
    assert len(rows) == len({(r.part, r.filter_order, r.step) for r in rows}) == 600 * len({p or "" for _, _, p in ROWS})
    for r in rows:
        assert {name: r[name] for name in filter_audit.OUTCOMES} == {name: want[r.part, r.filter_order, r.step, name] for name in filter_audit.OUTCOMES}
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit(docs.where("doc_id = -1"), labels).count() == 0


@pytest.mark.parametrize("count", [1, 1 << 62])
def test_fields_do_not_run_into_each_other(count):
    one = filter_audit.unpack("ABC", filter_audit.packed_outcomes("ABC", 5, True, False))
    assert (filter_audit.unpack("ABC", count * filter_audit.packed_outcomes("ABC", 5, True, False)) == one * count).all()
