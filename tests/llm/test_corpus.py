"""Corpus operators on small made-up rows, checked against brute force, exact round trips or held-out rows."""

import hashlib
import html
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import bpe, hyperminhash, language_filters, license_scan, mixing, page_text, recurrent_lm, repeated_spans, spot_signatures, vector_dedup
from tidewater.llm.components import connected_components
from tidewater.llm.words import split_words

DOCS = "doc_id long, text string, source string, lang string, size string, taken long, score string, target string"
random_ = random.Random(3)
WORDS = ["the", "of", "and"] + ["".join(random_.choice("abdeilmnorst") for _ in range(random_.randint(3, 8))) for _ in range(400)]


def prose(seed: int, words: int) -> str:
    dice = random.Random(seed)
    out = []
    while len(out) < words:
        sentence = [dice.choice(WORDS) for _ in range(dice.randint(4, 12))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out)


def edited(text: str, every: int) -> str:
    return " ".join("changed" if k % every == every - 1 else w for k, w in enumerate(text.split(" ")))


BASE = prose(1, 120)
TEXTS = [
    (1, BASE), (2, BASE), (3, edited(BASE, 100)), (4, prose(2, 90)), (5, None), (6, ""), (7, " \t\n"), (8, "one"), (9, "One"), (10, "one two"),
    (None, prose(3, 60)), (None, BASE), (11, prose(4, 30_000)), (12, "Été \U0001F600 naïve 中文"), (4, prose(2, 90)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if k % 5 == 0 else f"s{k % 3}", "en", "clash", 7, "clash", "clash") for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id = -1")


def test_words_match_plain_splitting():
    texts = [t for _, t in TEXTS]
    words = split_words(pa.array(texts, pa.string()))
    assert list(np.diff(words.bounds)) == [len((t or "").split()) for t in texts]
    seen = {}
    for text, a, b in zip(texts, words.bounds[:-1], words.bounds[1:]):
        for word, h in zip((text or "").split(), words.hashes[a:b]):
            low = "".join(c.lower() if c < "\x80" else c for c in word)
            assert seen.setdefault(low, h) == h
    assert len(set(seen.values())) == len(seen)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def test_near_duplicates_match_brute_force(docs, none):
    def shingles(text):
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    rows = hyperminhash.near_duplicates(docs, shingle=3, percent=85).collect()
    sets = [(i, shingles(t)) for i, t in TEXTS]
    assert Counter((r.doc_id, r.n_shingles) for r in rows) == Counter((i, len(s)) for i, s in sets)
    found = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert found == {k: {2: 1, 3: 1, 9: 8}.get(k, k) for k in range(1, 13)}
    assert {r.component_id for r in rows if r.doc_id is None} == {None, 1}
    assert hyperminhash.near_duplicates(none).count() == 0


def test_large_group_of_near_copies_keeps_every_link(spark):
    texts = [edited(BASE, 40 + k) + f" tail{k}" for k in range(900)]
    groups = hyperminhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle=2, percent=80)
    sets = hyperminhash.shingle_sets(pa.array(texts), 2)
    shared, sizes = hyperminhash.common_items(sets), np.array([len(s) for s in sets])
    a, b = np.nonzero(np.triu(100 * shared >= 80 * (sizes[:, None] + sizes - shared), 1))
    want = hyperminhash.local_roots(len(texts), a, b)
    assert {r.doc_id: r.component_id for r in groups.collect()} == dict(enumerate(want.tolist()))


def test_repeated_passages_go_and_the_rest_stays(spark, docs, none):
    passage = prose(50, 60)
    rows = [(1, prose(51, 40) + " " + passage + " " + prose(52, 40)), (2, prose(53, 40) + " " + passage), (3, prose(54, 80)), (4, None), (5, "")]
    found = {r.doc_id: r for r in repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].text for k in (1, 3, 4, 5)] == [rows[k - 1][1] for k in (1, 3, 4, 5)]
    assert found[2].text.strip() == rows[1][1].removesuffix(passage).strip() and found[2].n_removed > 0
    out = repeated_spans.remove_repeats(docs)
    assert out.count() == len(TEXTS) and out.columns == [*docs.columns, "n_removed"]
    assert repeated_spans.remove_repeats(none).count() == 0


def test_mix_meets_targets_and_repeats_documents(spark, docs, none):
    rows = [(k, prose(k, 20 + k % 7), f"s{min(k % 9, 4)}") for k in range(300)] + [(900, None, None), (901, "a b c", None), (901, "a b c", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(table).join(table.select("doc_id", "source").distinct(), "doc_id").collect()
    total = sum(r.size for r in plan)
    by_source = {}
    for r in plan:
        by_source.setdefault(r.source, []).append(r)
        assert 0 <= r.taken <= 3 * r.size
    assert math.isclose(sum(rows[0].target for rows in by_source.values()), total)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1.5 and own[0].target <= 3 * own[0].source_size + 1e-6
    mixed = Counter()
    for r in mixing.mix(table).collect():
        mixed[r.doc_id] += len(r.text.split())
    taken = Counter()
    for r in plan:
        taken[r.doc_id] += r.taken
    assert mixed == +taken
    assert mixing.plan_mix(docs).count() == len(TEXTS) and mixing.plan_mix(none).count() == 0 and mixing.mix(none).count() == 0
    assert mixing.mix(docs).columns == docs.columns


def test_bpe_matches_the_tokenizers_library(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, other = bpe.read_vocabulary(path), Tokenizer.from_file(path)
    encoder, dice = bpe.Encoder(vocabulary), random.Random(1)
    texts = [t or "" for _, t in TEXTS] + ["aaaa aaa aaaaaaa", "<|endoftext|>x <|endoftext|>", "it's  \n\n we'll\t"]
    texts += ["".join(chr(dice.choice([32, dice.randrange(1, 0x300), dice.randrange(1, 0xD800)])) for _ in range(40)) for _ in range(300)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode(text, add_special_tokens=False).ids
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS) and all(r.decoded == (r.text or "") for r in rows)
    assert bpe.encode(none, vocabulary).count() == 0


def test_languages_of_held_out_texts(spark, none):
    letters = {"xa": "aeimnop", "xb": "bcdfgu", "xc": "абвгде"}
    rows = []
    for k in range(240):
        dice, lang = random.Random(k), ["xa", "xb", "xc"][k % 3]
        rows.append((k, " ".join("".join(dice.choice(letters[lang]) for _ in range(dice.randint(2, 4))) for _ in range(60)), lang))
    table = spark.createDataFrame(rows + [(900, None, "xa"), (901, "12 %", None), (902, "", "xb")], "doc_id long, text string, lang string")
    filters = language_filters.fit(table.where("doc_id < 120"))
    found = {r.doc_id: r for r in language_filters.identify(table, filters).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows) and all(0 <= r.score <= 1 for r in found.values())
    assert {found[k].lang_pred for k in (900, 901, 902)} == {"und"}
    assert language_filters.identify(none, language_filters.fit(none)).count() == 0


def test_repeats_after_a_capitalised_word_go_whole(spark):
    # Made-up passage, pasted after words without a closing mark.
    passage = "The " + "old mill by the river grinds no more corn since the " * 2 + "flood. Its wheel " + "stands still in the dry bed " * 2 + "now."
    rows = [(1, f"Some words of Schung {passage} Then more."), (2, f"Other words by {passage} Then less."), (3, f"Few words of Miller {passage} Then none.")]
    found = {r.doc_id: r.text for r in repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "Other words by Then less.", 3: "Few words of Miller Then none."}


def test_language_model_scores(spark, docs, none):
    # Two made-up languages: what a document has said so far tells which words can follow.
    speak = lambda k: " ".join(random.Random(k).choices(WORDS[200 * (k % 2) :][:200], k=150))
    rows = spark.createDataFrame([(k, speak(k)) for k in range(120)] + [(500, None), (501, "")], "doc_id long, text string")
    training = rows.where("doc_id < 100 or doc_id = 501")
    texts = [r.text for r in training.collect()]
    counts = Counter(w for t in texts for w in [*t.lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    scored = recurrent_lm.score(rows.withColumn("copy", F.col("text")), training).collect()
    for r in scored:
        words = [*(r["copy"] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words), rel_tol=1e-9)
    held_out = [r for r in scored if 100 <= r.doc_id < 500]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)
    clashing = docs.withColumn("more", F.lit("own")).withColumn("row_number", F.lit("own"))
    assert [(r.more, r.row_number) for r in recurrent_lm.score(clashing, none).collect()] == [("own", "own")] * len(TEXTS)
    assert recurrent_lm.score(none, training).count() == 0


def test_language_model_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "REPLICA_TOKENS", 512)
    monkeypatch.setattr(recurrent_lm, "LANES", 1)
    texts = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(120)]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = recurrent_lm.frequent_words(recurrent_lm.count_words(training, "text"))
    before, after = recurrent_lm.first_weights(counts), recurrent_lm.fit(training, counts, "text")
    learned = (before.read != after.read).any(axis=1)[: counts.distinct]
    # All words differ, so only a text that is read changes its words' rows; the very first window has nothing to pass back yet.
    assert learned.sum() >= counts.distinct - 2 * recurrent_lm.WINDOW



def test_language_model_gradients_match_differences():
    random = np.random.default_rng(3)
    words = np.array([5, 7, 70, 700, 4000, recurrent_lm.REST])
    known = recurrent_lm.Counts(np.arange(6), np.full(6, 10), words, 60, 6, 10, 1)
    w = recurrent_lm.first_weights(known)
    w.classes[:], w.words[:], w.word_bias[:] = (random.standard_normal(x.shape) * 0.3 for x in (w.classes, w.words, w.word_bias))
    ids, goals = random.choice(words, (4, 9)), random.choice(words, (4, 9))
    start = np.zeros((9, recurrent_lm.HIDDEN), np.float32)

    def loss():
        state, total = start, 0.0
        for now, goal in zip(ids, goals):
            state = recurrent_lm.step(w, state, now)[0]
            total -= recurrent_lm.log_chances(w, state, goal).astype(np.float64).sum()
        return total / ids.size

    slopes = recurrent_lm.Weights(*(np.zeros_like(x) for x in w))
    _, rows, read = recurrent_lm._gradients(w, slopes, start, ids, goals)
    slopes.read[rows] = read
    assert rows.tolist() == sorted(set(ids.ravel().tolist()))
    for values, slope in zip(w, slopes):
        for place in np.argsort(-np.abs(slope), axis=None)[:3]:
            old, ends = values.flat[place], []
            for change in (0.02, -0.02):
                values.flat[place] = old + change
                ends.append(loss())
            values.flat[place] = old
            assert abs((ends[0] - ends[1]) / 0.04 - slope.flat[place]) < 1e-3 + 0.02 * abs(slope.flat[place])


def test_scores_search_once_for_each_group_of_texts(monkeypatch):
    w = recurrent_lm.first_weights(recurrent_lm.Counts(np.arange(2), np.full(2, 10), np.arange(2), 20, 2, 0, 0))
    search, calls = np.searchsorted, []
    monkeypatch.setattr(np, "searchsorted", lambda *args: calls.append(1) or search(*args))
    scores = recurrent_lm.score_texts(w, np.zeros(330, int), np.array([0, 300, 300, 330]))
    assert np.allclose(scores, np.array([300, 0, 30]) * np.log(10 / 20.5), rtol=1e-5)
    assert len(calls) <= 1 + -(-300 // 64)

def test_near_vectors_match_brute_force(spark):
    dice = np.random.default_rng(0)
    base = dice.standard_normal((300, 30))
    x = np.concatenate([base, base[:80] + 0.15 * dice.standard_normal((80, 30)), base[:1] + 0.2 * dice.standard_normal((700, 30))])
    odd = [(5000, None), (5001, [0.0] * 30), (5002, [float("nan")] + [1.0] * 29), (5003, [None] + [1.0] * 29), (5004, [1.0]), (5005, [])]
    rows = vector_dedup.near_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    roots = vector_dedup.local_roots(len(x), *np.nonzero(linked))
    found = {r.vec_id: r for r in rows}
    got = np.array([found[k].n_links for k in range(len(x))])
    assert (got <= linked.sum(axis=1)).all() and got.sum() >= 0.99 * linked.sum()
    assert [found[k].component_id for k in range(len(x))] == roots.tolist()
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k, _ in odd)


def test_fingerprints_and_edits(spark, docs, none):
    rows = {r.doc_id: r for r in spot_signatures.compare_with_edits(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    texts = {i: t or "" for i, t in TEXTS if i is not None}
    order = sorted(texts, reverse=True)
    for k, i in enumerate(order):
        text, after = texts[i], texts[order[(k + 1) % len(order)]]
        half = len(text) // 2
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert rows[1].fingerprint == rows[2].fingerprint != rows[4].fingerprint
    assert rows[2].near_next == 1 and rows[3].near_next > 0.5 and rows[4].near_next < 0.1 < rows[4].near_edited
    assert spot_signatures.compare_with_edits(docs).count() == len(TEXTS)
    assert spot_signatures.compare_with_edits(none).count() == 0


def test_articles_of_unseen_pages(spark):
    model, dice = page_text.train(), random.Random(77)
    wrong = total = 0
    for _ in range(100):
        page, answers = page_text.practice_page(dice)
        found = page_text.blocks(page)
        want = "\n".join(text for (_, text), main in zip(found, answers) if main)
        total += 1
        wrong += page_text.article_texts(model, [page], {})[0] != want
    assert wrong <= 0.05 * total
    made_up = "<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>Some\n <b>bold</b> text<p>More text here</article><div class=comments><p>So true</p></div><script>x('</p>')</script><footer>2020</footer>"
    pages = spark.createDataFrame([(1, made_up), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in page_text.extract(pages, model).collect()} == {1: f"A {html.unescape('&amp;')} B\nSome bold text\nMore text here", 2: "", 3: ""}


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.py", prose(1, 50)), ("a/b/c/y.py", prose(2, 50)), ("a/b/COPYING.txt", license_scan.NOTICES["GPL-3.0"][1]),
        ("a/z.py", prose(3, 20) + "\nLicensed under the Apache License, Version 2.0.\n" + prose(4, 20)), ("other.py", None), (None, ""), ("ab/w.py", "the license of the law"),
    ]
    found = {r.path: r for r in license_scan.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {p: r.license for p, r in found.items()} == {
        "a/LICENSE": "MIT", "a/x.py": "MIT", "a/b/c/y.py": "GPL-3.0", "a/b/COPYING.txt": "GPL-3.0", "a/z.py": "Apache-2.0", "other.py": None, None: None, "ab/w.py": None}
    assert found["a/b/c/y.py"].license_folder == "a/b" and found["a/z.py"].license_folder is None


def test_near_vectors_of_several_lengths_and_of_none(spark):
    schema = "vec_id long, embedding array<double>"
    vectors = [[1.0, 0.0, 2.0, 5.0, 0.0]] * 3 + [[0.0, 9.0, 0.0, 0.0, 1.0], [1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [1.0, -2.0, 3.0], [1.0], [4.0], [-1.0]]
    rows = list(enumerate(vectors))
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (0, 9)}
    assert vector_dedup.near_vectors(spark.createDataFrame([], schema)).count() == 0
