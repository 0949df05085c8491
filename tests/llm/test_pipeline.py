"""The stages of the corpus pipeline on a few made-up documents: what each keeps, cuts or adds."""

import random

import corpus_pipeline
import pytest

DICE = random.Random(6)
WORDS = ["".join(DICE.choice("abdeilmnorst") for _ in range(DICE.randint(3, 9))) for _ in range(500)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(sentences, seed):
    dice = random.Random(seed)
    return " ".join(" ".join(dice.choices(WORDS, k=9)).capitalize() + "." for _ in range(sentences))


def table(spark, texts, source="a"):
    return spark.createDataFrame([(k, t, "en", source, len(t or "")) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def plain():
    return [prose(12, k) for k in range(40)]


def test_language_stage_drops_texts_without_letters(spark, plain):
    found = corpus_pipeline.keep_known_languages(spark, table(spark, [*plain, None, "", "12 34 !"]), "")
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"] and {r.doc_id for r in found.collect()} == set(range(40))


def test_one_near_copy_stays(spark, plain):
    copies = [*plain, plain[3], plain[4] + " More.", None, None]
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, table(spark, copies), "").collect()} == {*range(40), 42, 43}


def test_later_passages_are_cut(spark, plain):
    shared = prose(4, 99)
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, table(spark, [f"{plain[0]} {shared}", f"{plain[1]} {shared}", None]), "").collect()}
    assert found[0].text == f"{plain[0]} {shared}" and found[1].text.strip() == plain[1] and found[2].text is None
    assert found[1].n_chars == len(found[1].text)


def test_mix_follows_the_weights(spark, plain):
    docs = table(spark, plain, "a").union(table(spark, plain, "b"))
    words = {"a": 0, "b": 0}
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        words[r.source] += len(r.text.split())
    assert abs(words["a"] / words["b"] - 2.5) < 0.1


def test_tokens_decode_to_the_text(spark, plain):
    rows = corpus_pipeline.tokenize(spark, table(spark, [*plain, None, ""]), "").collect()
    assert len(rows) == 42 and all(r.round_trip and len(r.token_ids) == 4 * r.n_tokens for r in rows)
