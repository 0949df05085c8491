"""Language identification by Bloom filters that answer for all languages at once.

The filters of all languages are sliced by bit: one table holds, for each
position, a mask of the languages whose filter has that bit set. The masks at a
run of letters' positions, combined with AND, are the languages that know it.
A text belongs to the language that knows most of its letter runs, after taking
away the answers that filters of that fill give by chance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import row_slices
from tidewater.llm.words import mix64

RUN = 4
PROBES = 3
TABLE_BITS = 21
UNKNOWN = "und"
_letters: dict[str, np.ndarray] = {}


class Filters(NamedTuple):
    """``masks[word, position]``: bit ``k`` of ``word`` is language ``64 * word + k``."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray
    commonest: int


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters["table"] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters["table"]


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``RUN`` characters, the texts' bounds among them, and which texts have letters.

    Letters are lower-cased; whatever lies between words counts as one space,
    and spaces also surround each text.
    """
    edge = "\n" * (RUN - 1)
    lowered = [t.lower() for t in texts]
    points = np.frombuffer((edge + edge.join(lowered) + edge).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.fromiter(map(len, lowered), dtype=np.int64, count=len(texts)) + len(edge)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    letter = _is_letter()[points]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    for k in range(len(edge)):
        kept[starts + k] = True
    bounds = np.concatenate([[0], np.cumsum(kept)])[starts]
    codes = np.where(letter, points, 32)[kept].astype(np.uint64)
    n = len(codes) - RUN + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(RUN):
        total = total * np.uint64(0x110000 | 1) + codes[k : k + n]
    has_letter = np.add.reduceat(letter, starts[:-1], dtype=np.int64) > 0 if len(texts) else np.zeros(0, bool)
    return mix64(total), bounds, has_letter


def _positions(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(TABLE_BITS * k)) & np.uint64((1 << TABLE_BITS) - 1) for k in range(PROBES)]


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 2000, runs_per_language: int = 200_000, least_share: float = 0.25) -> Filters:
    """Fill one filter per value of ``lang_col`` from labelled texts.

    About ``texts_per_language`` texts of each language are read, chosen by
    hash, which bounds the cost at any size of ``docs``. A language knows a
    letter run that at least two of its texts hold and whose share of its texts
    is no less than ``least_share`` of the share in the language that uses it
    most: foreign passages in a text teach nothing. At most
    ``runs_per_language`` runs are kept, the most frequent first. Rows without
    text or language are left out; without any labelled text no language is known.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.hash(*docs.columns).alias("pick")).where("text is not null and lang is not null")
    totals = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    words = max(1, -(-len(languages) // 64))
    masks = np.zeros((words, 1 << TABLE_BITS), dtype=np.uint64)
    if not languages:
        return Filters([], masks, np.zeros(0), 0)
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, texts_per_language / totals[lang])]), F.col("lang"))
    sample = known.where((F.xxhash64("pick") % 1_000_003 + 1_000_003) % 1_000_003 < share * 1_000_003)

    def count(batches):
        for batch in batches:
            column, langs = batch.column("text"), np.array(batch.column("lang").to_pylist(), dtype=object)
            for s in row_slices(column, 1 << 18):
                hashes, bounds, _ = letter_runs(column[s].to_pylist())
                each = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                for lang in set(langs[s]):
                    own = [h for h, name in zip(each, langs[s]) if name == lang]
                    runs, times = np.unique(np.concatenate(own), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(times)], names=["lang", "run", "texts"])

    counts = sample.select("text", "lang").mapInArrow(count, "lang string, run long, texts long")
    sizes = {lang: max(1.0, min(totals[lang], texts_per_language)) for lang in languages}
    size = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(sizes[lang]))]), F.col("lang"))
    per_run = counts.groupBy("run", "lang").agg(F.sum("texts").alias("texts")).withColumn("share", F.col("texts") / size)
    best = per_run.withColumn("most", F.max("share").over(Window.partitionBy("run")))
    chosen = best.where((F.col("share") >= least_share * F.col("most")) & ((F.col("texts") > 1) | (size < 20)))
    tally = chosen.groupBy("lang", "texts").agg(F.count("*").alias("runs")).orderBy("lang", F.desc("texts")).collect()
    least = {}
    for lang in languages:
        own = [(r["texts"], r["runs"]) for r in tally if r["lang"] == lang]
        least[lang] = min((t for (t, _), total in zip(own, np.cumsum([n for _, n in own])) if total <= runs_per_language), default=0)
    enough = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, least[lang])]), F.col("lang"))
    number = F.element_at(F.create_map(*[F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)]), F.col("lang"))
    kept = chosen.where(F.col("texts") >= enough).select(number.alias("number"), "run").toArrow()
    chance = np.zeros(len(languages))
    for k in range(len(languages)):
        runs = kept.column("run").to_numpy()[kept.column("number").to_numpy() == k].view(np.uint64)
        bit = np.zeros(1 << TABLE_BITS, dtype=bool)
        for at in _positions(runs):
            bit[at] = True
        masks[k // 64] |= bit.astype(np.uint64) << np.uint64(k % 64)
        chance[k] = bit.mean() ** PROBES
    return Filters(languages, masks, chance, languages.index(max(languages, key=lambda x: (totals[x], x))))


def judge(filters: Filters, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The language of each text and the share of its letter runs that this language knows."""
    hashes, bounds, has_letter = letter_runs(texts)
    if not filters.languages or not texts:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    at = _positions(hashes)
    share = np.zeros((len(filters.languages), len(texts)))
    total = np.maximum(1, np.diff(bounds))
    for w, table in enumerate(filters.masks):
        mask = table[at[0]]
        for more in at[1:]:
            mask &= table[more]
        for k in range(64 * w, min(64 * w + 64, len(filters.languages))):
            hits = np.concatenate([[0], np.cumsum((mask >> np.uint64(k % 64)) & np.uint64(1), dtype=np.int64)])
            share[k] = (hits[bounds[1:]] - hits[bounds[:-1]]) / total
    share = np.clip((share - filters.chance[:, None]) / np.maximum(1e-9, 1 - filters.chance[:, None]), 0, 1)
    best = np.where(share.max(axis=0) > 0, share.argmax(axis=0), filters.commonest)
    return [filters.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)], np.where(has_letter, share.max(axis=0), 0.0)


def identify(docs: DataFrame, filters: Filters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, from its whole text.

    A null text or one without a letter is ``und`` with score 0. A text whose
    letter runs no language knows gets the commonest language, with score 0.
    Equal shares go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(filters))

    def run(texts: pa.Array) -> pa.Array:
        own = Filters(*shared.value)
        parts = [judge(own, [t or "" for t in texts[s].to_pylist()]) for s in row_slices(texts, 1 << 18)]
        return pa.StructArray.from_arrays([pa.array([x for names, _ in parts for x in names], pa.string()), pa.array(np.concatenate([s for _, s in parts]))], ["lang_pred", "score"])

    # Only the texts go to Python and only the verdicts come back.
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    verdict = F.arrow_udf(run, "lang_pred string, score double")(F.col(text_col))
    return docs.withColumn("lang_pred", verdict).select(*kept, "lang_pred.lang_pred", "lang_pred.score")
