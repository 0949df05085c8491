"""Remove passages that repeat across a corpus, sentence by sentence.

Every run of consecutive sentences is hashed. A run that occurs again, in any
document, marks its sentences wherever it is not the first; marked sentences
leave the text. Sentences are compared by their words, whatever their case and
white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import row_slices, with_columns
from tidewater.llm.words import flat_bytes, mix64, powers, split_words
from tidewater.session import shared_dir

# A word that ends in one of these ends its sentence, and so does a line.
ENDS = np.zeros(256, dtype=bool)
ENDS[[ord(c) for c in ".!?"]] = True
# A capital starts a sentence too: pasted passages often follow words that lack
# their closing mark, and must be cut alike whatever these are. Latin-1 capitals
# are C3 80-9E.
CAPITAL = np.zeros(256, dtype=bool)
CAPITAL[ord("A") : ord("Z") + 1] = True


def _capital(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    after = data[np.minimum(at + 1, len(data) - 1)]
    return CAPITAL[data[at]] | ((data[at] == 0xC3) & (after >= 0x80) & (after <= 0x9E))


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of each sentence, the texts' bounds among sentences, and all word hashes and starts."""
    data, _ = flat_bytes(texts)
    words = split_words(texts)
    n = len(words.starts)
    first = np.zeros(n, dtype=bool)
    if n:
        lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
        first[1:] = ENDS[data[words.ends[:-1] - 1]] | (lines[words.starts[1:]] > lines[words.ends[:-1]]) | _capital(data, words.starts[1:])
        first[words.bounds[:-1][words.bounds[:-1] < n]] = True
    heads = np.flatnonzero(first)
    return heads, np.searchsorted(heads, words.bounds), words.hashes, words.starts


def spans(texts: pa.Array, least_sentences: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first sentence, sentence after the last, and hash of each span.

    From every sentence on, and back from every sentence, the shortest run that
    has enough sentences and words is a span; a sentence of twice the words counts
    as several. Running back as well covers a
    repeated passage to its last sentence.
    """
    heads, bounds, hashes, _ = sentences(texts)
    if not len(heads):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    edge = np.append(heads, len(hashes))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    low, high = bounds[text], bounds[text + 1]
    at = np.arange(len(heads))
    several = np.where(np.diff(edge) >= 2 * least_words, 1, least_sentences)
    ahead = np.maximum(np.searchsorted(edge, edge[at] + least_words), at + several)
    back = np.minimum(np.searchsorted(edge, edge[at + 1] - least_words, side="right") - 1, at + 1 - several)
    start = np.concatenate([at[ahead <= high], back[back >= low]])
    stop = np.concatenate([ahead[ahead <= high], at[back >= low] + 1])
    start, stop = np.divmod(np.unique(start * (len(heads) + 1) + stop), len(heads) + 1)
    power, inverse = powers(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[: len(hashes)], dtype=np.uint64)])
    key = mix64((total[edge[stop]] - total[edge[start]]) * inverse[edge[start]] + (edge[stop] - edge[start]).astype(np.uint64))
    return text[start], start - low[start], stop - low[start], key.view(np.int64)


def _without(texts: pa.Array, marked: pa.Array) -> list[str | None]:
    """The texts without the marked sentences, each given as a number within its text."""
    heads, bounds, _, starts = sentences(texts)
    out = []
    for k, (text, gone) in enumerate(zip(texts.to_pylist(), marked.to_pylist())):
        if not gone:
            out.append(text)
            continue
        raw = text.encode()
        begin = int(starts[heads[bounds[k]]])
        cuts = [0, *(int(starts[h]) - begin for h in heads[bounds[k] + 1 : bounds[k + 1]])]
        lead = len(raw) - len(raw.lstrip(b" \t\n\v\f\r"))
        cuts = [0, *(c + lead for c in cuts[1:]), len(raw)]
        drop = set(gone)
        out.append(b"".join(raw[a:b] for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if i not in drop).decode())
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_sentences: int = 2, least_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text_col``, plus ``n_removed`` sentences.

    A span is a run of at least ``least_sentences`` sentences and ``least_words``
    words. Its first occurrence, by document id and then by place, stays. Rows
    come back in any order, all of them, with an empty text where everything
    repeated; a null text stays null. Rows that repeat both id and text count as
    one document. Null ids come after all others.
    """
    shared_dir(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    named = named.select("text", F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text_key")).alias("doc"))

    def run(texts: pa.Array) -> list[pa.Array]:
        rows = [[] for _ in range(len(texts))]
        for s in row_slices(texts):
            text, start, stop, key = spans(texts[s], least_sentences, least_words)
            turns = np.searchsorted(text, np.arange(s.stop - s.start + 1))
            for k, (a, b) in enumerate(zip(turns[:-1], turns[1:])):
                rows[s.start + k] = (start[a:b], stop[a:b], key[a:b])
        sizes = [len(r[0]) if r else 0 for r in rows]
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        part = lambda k: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *(r[k] for r in rows if r)])))
        return [part(0), part(1), part(2)]

    lists = with_columns(named, ["text"], {"start": "array<long>", "stop": "array<long>", "key": "array<long>"}, run).drop("text")
    found = lists.select("doc", F.explode(F.arrays_zip("key", "start", "stop")).alias("s")).select("doc", F.col("s.key").alias("key"), F.col("s.start").cast("int").alias("start"), F.col("s.stop").cast("int").alias("stop"))
    place = F.struct("doc", "start")
    repeated = found.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("key", "first").checkpoint()
    later = found.join(repeated, "key").where(place != F.col("first"))
    marked = later.groupBy("doc").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("stop") - 1))))).alias("marked"))

    rows = docs.withColumn("row", F.struct(*docs.columns)).select("row")
    text = F.col("row")[text_col]
    same = (F.xxhash64(text) == F.col("doc.text_key")) & F.col("row")[id_col].eqNullSafe(F.col("doc.doc_id")) & text.isNotNull()
    joined = rows.join(marked, same, "left").select(F.col("row"), text.alias("text"), "marked")
    # Only texts and marks go to Python, and only the new texts come back.
    cut = F.arrow_udf(lambda t, m: pa.array([x for s in row_slices(t) for x in _without(t[s], m[s])], pa.string()), "string")("text", "marked")
    return joined.withColumn("cut", cut).select(*[(F.col("cut") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "n_removed"], F.coalesce(F.size("marked"), F.lit(0)).alias("n_removed"))
