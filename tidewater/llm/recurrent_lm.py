"""A recurrent language model that scores whole documents.

A gated recurrent unit reads a document word by word. Its output is factored by
classes: one softmax picks a class of words of similar frequency, another picks
the word within the class. Words outside the model's vocabulary form a class of
their own, in which corpus counts give each word its share. Counts and weights
both come from all training texts: the weights learn by truncated backpropagation,
in replicas that read texts of their own and whose weights are averaged.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import row_slices, with_columns
from tidewater.llm.words import split_words
from tidewater.session import shared_dir

HIDDEN = 32
CLASSES, PER_CLASS = 64, 64
VOCABULARY = CLASSES * PER_CLASS
REST, START = VOCABULARY, VOCABULARY + 1
COUNTED = 1 << 17
END = -1  # stands for the end of a text among word hashes
LANES, WINDOW = 256, 16
REPLICA_TOKENS = 1 << 20
SLICE = 1 << 12  # weights in a row, where replicas are averaged


class Weights(NamedTuple):
    """Rows of ``read`` are what a word adds to the gates; ``words`` holds output rows class by class."""

    read: np.ndarray
    carry: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray


class Counts(NamedTuple):
    """The most frequent words, sorted by hash, with their counts and places in the vocabulary."""

    words: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    tokens: int
    distinct: int
    rest_tokens: int
    rest_distinct: int


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """How often each word, and the end of a text, occurs: ``word`` (a hash) and ``count``."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                found = [split_words(batch.column(0)[s]).hashes for s in row_slices(batch.column(0))]
                words, counts = np.unique(np.concatenate(found).view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(words, END)), pa.array(np.append(counts, batch.num_rows))], names=["word", "count"])

    return docs.select(text_col).mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame) -> Counts:
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # Words by size of their count, in steps of a tenth or so, tell where the most frequent ones begin.
    size = F.floor(F.log("count") * 10)
    steps = sorted(((r["size"], r["words"]) for r in counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect()), reverse=True)
    enough = [s for (s, _), total in zip(steps, np.cumsum([n for _, n in steps])) if total <= COUNTED]
    top = counts.where(size >= min(enough, default=0)).toArrow()
    words, times = top.column("word").to_numpy(), top.column("count").to_numpy()
    order = np.lexsort((words, -times))[:COUNTED]
    words, times = words[order], times[order]
    order = np.argsort(words)
    places = np.minimum(np.arange(len(words)), REST)
    return Counts(words[order], times[order], places[order], tokens, distinct, tokens - int(times[:VOCABULARY].sum()), distinct - len(words[:VOCABULARY]))


def first_weights(counts: Counts) -> Weights:
    """Weights whose predictions are the words' frequencies, whatever came before."""
    random = np.random.default_rng(1)
    size = np.full(VOCABULARY, 1e-9)
    known = counts.places < REST
    size[counts.places[known]] = counts.counts[known]
    by_class = size.reshape(CLASSES, PER_CLASS)
    share = np.append(by_class.sum(axis=1), counts.rest_tokens + 0.5) + 1e-6
    small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    return Weights(small(VOCABULARY + 2, 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN), np.zeros((HIDDEN, CLASSES + 1), np.float32), np.log(share / share.sum()).astype(np.float32), np.zeros((CLASSES, PER_CLASS, HIDDEN), np.float32), np.log(by_class / by_class.sum(axis=1, keepdims=True)).astype(np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function of each value, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def step(w: Weights, state: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after reading one word per row, and the values that backpropagation needs."""
    carried, seen = state @ w.carry, w.read.take(ids, axis=0)
    gates = _sigmoid(seen[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
    reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = reset * carried[:, 2 * HIDDEN :]
    new += seen[:, 2 * HIDDEN :]
    np.tanh(new, out=new)
    after = state - new
    after *= keep
    after += new
    return after, reset, keep, new, carried[:, 2 * HIDDEN :]


def _log_softmax_at(x: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The logarithm of each column's softmax at one place; overwrites ``x``."""
    x -= x.max(axis=0)
    there = x[places, np.arange(len(places))]
    np.exp(x, out=x)
    return there - np.log(x.sum(axis=0))


def _by_class(targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Rows of known words in order of their class, and where each class begins and ends among them."""
    order = np.argsort(targets.astype(np.int16), kind="stable")  # short integers sort by their digits
    cuts = np.searchsorted(targets[order], np.arange(CLASSES + 1) * PER_CLASS).tolist()
    return order[: cuts[-1]], [(c, a, b) for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def _of_classes(w: Weights, states: np.ndarray) -> np.ndarray:
    """Scores of all classes, in a column for each state: totals over long rows take fewer steps than over short ones."""
    out = w.classes.T @ states.T
    out += w.class_bias[:, None]
    return out


def _within_class(w: Weights, states: np.ndarray, parts: list[tuple[int, int, int]]) -> np.ndarray:
    """Scores of all words of each state's class, in a column for each state; states are in order of their class."""
    out = np.empty((PER_CLASS, len(states)), np.float32)
    for c, a, b in parts:
        np.add(w.words[c] @ states[a:b].T, w.word_bias[c][:, None], out=out[:, a:b])
    return out


def log_chances(w: Weights, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural logarithm of each target's chance; for words outside the vocabulary, of their class."""
    out = _log_softmax_at(_of_classes(w, states), np.minimum(targets // PER_CLASS, CLASSES))
    order, parts = _by_class(targets)
    out[order] += _log_softmax_at(_within_class(w, states.take(order, axis=0), parts), targets[order] % PER_CLASS)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    """The softmax of each column, in place."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x *= 1 / x.sum(axis=0)
    return x


def _sum_by(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids, and the sum of the rows of each; most ids have a single row, which needs no adding."""
    order = np.argsort(ids.astype(np.int16), kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    times = np.diff(np.append(first, len(ids)))
    sums, often = rows.take(order[first], axis=0), times > 1
    if often.any():
        sums[often] = np.add.reduceat(rows.take(order[np.repeat(often, times)], axis=0), np.cumsum(times[often]) - times[often])
    return ids[first], sums


def _gradients(w: Weights, grads: Weights, state: np.ndarray, ids: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Backpropagate one window of ``ids[time, lane]`` into ``grads``, which are zero before.

    The state before the window is taken as given. Returns the state after it, the
    rows of ``read`` that the window used, and their gradients, which are not in ``grads``.
    """
    kept, states = [], []
    for now in ids:
        state = state * (now != START)[:, None]
        after, *values = step(w, state, now)
        kept.append((state, *values))
        states.append(after)
        state = after
    flat, goal = np.concatenate(states), targets.ravel()
    counted = goal != START
    scale = np.float32(1 / max(1, int(counted.sum())))
    chance = _softmax(_of_classes(w, flat))
    chance[np.minimum(goal // PER_CLASS, CLASSES), np.arange(len(goal))] -= 1
    chance *= counted * scale
    grads.classes[:], grads.class_bias[:] = (chance @ flat).T, chance.sum(axis=1)
    back = chance.T @ w.classes.T
    order, parts = _by_class(goal)
    if parts:
        seen = flat.take(order, axis=0)
        inner = _softmax(_within_class(w, seen, parts))
        inner[goal[order] % PER_CLASS, np.arange(len(order))] -= 1
        inner *= scale
        grads.word_bias[[c for c, _, _ in parts]] = np.add.reduceat(inner, [a for _, a, _ in parts], axis=1).T
        up = np.empty_like(seen)
        for c, a, b in parts:
            np.matmul(inner[:, a:b], seen[a:b], out=grads.words[c])
            np.matmul(inner[:, a:b].T, w.words[c], out=up[a:b])
        back[order] += up
    back = back.reshape(*ids.shape, HIDDEN)
    before, reset, keep, new, carried = (np.stack(x) for x in zip(*kept))
    # What does not depend on later words, for all words at once.
    to_new, to_reset, to_keep = (1 - keep) * (1 - new * new), carried * reset * (1 - reset), (before - new) * keep * (1 - keep)
    going = (ids != START)[:, :, None].astype(np.float32)
    later, read, carry, back_carry = np.zeros_like(state), np.empty((*ids.shape, 3 * HIDDEN), np.float32), np.empty((*ids.shape, 3 * HIDDEN), np.float32), np.ascontiguousarray(w.carry.T)
    for t in range(len(ids) - 1, -1, -1):
        up = back[t] + later
        d_new = up * to_new[t]
        np.multiply(d_new, to_reset[t], out=carry[t, :, :HIDDEN])
        np.multiply(up, to_keep[t], out=carry[t, :, HIDDEN : 2 * HIDDEN])
        np.multiply(d_new, reset[t], out=carry[t, :, 2 * HIDDEN :])
        read[t, :, 2 * HIDDEN :] = d_new
        later = (up * keep[t] + carry[t] @ back_carry) * going[t]
    read[:, :, : 2 * HIDDEN] = carry[:, :, : 2 * HIDDEN]
    grads.carry[:] = before.reshape(-1, HIDDEN).T @ carry.reshape(-1, 3 * HIDDEN)
    return state, *_sum_by(ids.ravel(), read.reshape(-1, 3 * HIDDEN))


def _shaped(flat: np.ndarray, like: Weights) -> Weights:
    """Views of ``flat`` in the shapes of ``like``."""
    cuts = np.cumsum([0, *(x.size for x in like)])
    return Weights(*(flat[a:b].reshape(x.shape) for a, b, x in zip(cuts[:-1], cuts[1:], like)))


def train(w: Weights, stream: np.ndarray, rate: float = 0.02) -> Weights:
    """Train once on each word of a stream of texts, each from ``START`` to its end, cut into parallel lanes (Adam).

    Short streams get fewer lanes, so that they too make for as many steps.
    """
    lanes = min(LANES, max(1, len(stream) * LANES // REPLICA_TOKENS))
    stream = np.append(stream, np.full(-len(stream) % lanes, START))
    ids, targets = (x.reshape(lanes, -1).T for x in (stream, np.append(stream[1:], START)))
    flat = np.concatenate([x.ravel() for x in w])
    slope, mean, power, change = (np.zeros_like(flat) for _ in range(4))
    values, grads, means, powers = (_shaped(x, w) for x in (flat, slope, mean, power))
    # The weights after ``read``, in pieces small enough for the processor's cache.
    pieces = [tuple(x[a : a + (1 << 14)] for x in (flat, slope, mean, power, change)) for a in range(w.read.size, len(flat), 1 << 14)]
    state, turns = np.zeros((lanes, HIDDEN), np.float32), -(-len(ids) // WINDOW)
    for turn in range(1, turns + 1):
        window = slice((turn - 1) * WINDOW, turn * WINDOW)
        state, rows, slopes = _gradients(values, grads, state, ids[window], targets[window])
        pace = rate * (1 - 0.9 * turn / turns) * (1 - 0.99**turn) ** 0.5 / (1 - 0.9**turn)
        for x, g, m, p, d in pieces:
            m *= 0.9
            p *= 0.99
            np.multiply(g, 0.1, out=d)
            m += d
            g *= d
            g *= 0.1
            p += g
            np.sqrt(p, out=d)
            d += 1e-6
            np.divide(m, d, out=d)
            d *= pace
            x -= d
            g[:] = 0
        # Words that the window lacks keep their weights.
        means.read[rows] = m = means.read[rows] * 0.9 + slopes * 0.1
        powers.read[rows] = p = powers.read[rows] * 0.99 + slopes * slopes * 0.01
        values.read[rows] -= pace * m / (np.sqrt(p) + 1e-6)
    return values


def _places(counts: Counts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in the vocabulary, and index among the counted words or -1."""
    if not len(counts.words):
        return np.full(len(hashes), REST), np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(counts.words, hashes), len(counts.words) - 1)
    at = np.where(counts.words[at] == hashes, at, -1)
    return np.where(at >= 0, counts.places[at], REST), at


def _with_ends(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by its end, and the texts' bounds."""
    words = split_words(column)
    hashes = np.insert(words.hashes.view(np.int64), words.bounds[1:], END)
    return hashes, words.bounds + np.arange(len(words.bounds))


def fit(docs: DataFrame, counts: Counts, text_col: str) -> Weights:
    """Recurrent weights from all texts, each read once.

    One replica learns first, from about ``REPLICA_TOKENS`` words. If there are more,
    further replicas start from its weights, each on as many words of its own, and
    their mean is the result; so the work grows with the corpus and runs in parallel.
    A task trains as many replicas, one by one, as its texts make, and passes on their mean.
    """
    weights = first_weights(counts)
    if not counts.tokens:
        return weights
    spark = docs.sparkSession
    replicas = max(1, round(counts.tokens / REPLICA_TOKENS))
    lot = F.pmod(F.xxhash64(*docs.columns, F.lit("lot")), F.lit(1 << 30)) / (1 << 30)
    texts = docs.select(F.col(text_col).alias("text"), lot.alias("lot"))

    def learn(texts: DataFrame, start: Weights, tasks: int) -> Weights:
        shared = spark.sparkContext.broadcast((tuple(start), tuple(counts)))

        def run(batches):
            w, own = Weights(*shared.value[0]), Counts(*shared.value[1])
            total, words, parts, waiting = 0, 0, [], 0

            def replica() -> None:
                nonlocal total, words, parts, waiting
                total = total + np.concatenate([x.ravel() for x in train(w, np.concatenate(parts))]).astype(np.float64) * waiting
                words, parts, waiting = words + waiting, [], 0

            for batch in batches:
                for s in row_slices(batch.column("text")):
                    hashes, bounds = _with_ends(batch.column("text")[s])
                    parts.append(np.insert(_places(own, hashes)[0], bounds[:-1], START))
                    waiting += len(parts[-1])
                    if waiting >= REPLICA_TOKENS:
                        replica()
            if parts:
                replica()
            if words:
                cuts, mean = range(0, len(total), SLICE), (total / words).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array(cuts, pa.int64()), pa.array([words] * len(cuts)), pa.array([mean[a : a + SLICE].tobytes() for a in cuts])], names=["slot", "words", "weights"])

        def average(batches):
            sums, words = {}, Counter()
            for batch in batches:
                for slot, n, part in zip(*(batch.column(c).to_pylist() for c in ("slot", "words", "weights"))):
                    sums[slot] = sums.get(slot, 0) + np.frombuffer(part, np.float32).astype(np.float64) * n
                    words[slot] += n
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([(x / words[slot]).astype(np.float32).tobytes() for slot, x in sums.items()])], names=["slot", "weights"])

        rows = texts.select("text").repartition(tasks).mapInArrow(run, "slot long, words long, weights binary").repartition("slot").mapInArrow(average, "slot long, weights binary").collect()
        return _shaped(np.frombuffer(b"".join(r.weights for r in sorted(rows)), np.float32), start) if rows else start

    weights = learn(texts.where(F.col("lot") < 1 / replicas), weights, 1)
    return learn(texts.where(F.col("lot") >= 1 / replicas), weights, min(replicas - 1, 4 * spark.sparkContext.defaultParallelism)) if replicas > 1 else weights


def score_texts(w: Weights, ids: np.ndarray, bounds: np.ndarray, lanes: int = 256, window: int = 64) -> np.ndarray:
    """Log-likelihood of each text, natural, without the shares within the class of other words.

    Texts of similar length run side by side; their states go on from window to
    window until each text ends.
    """
    out = np.zeros(len(bounds) - 1)
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    for group in (order[k : k + lanes] for k in range(0, len(order), lanes)):
        state, last = np.zeros((len(group), HIDDEN), np.float32), np.full(len(group), START)
        places, going_at = bounds[group], np.searchsorted(-sizes[group], -np.arange(sizes[group[0]])).tolist()
        for begin in range(0, int(sizes[group[0]]), window):
            states, goals, rows = [], [], []
            for t in range(begin, min(begin + window, int(sizes[group[0]]))):
                going = going_at[t]
                state = step(w, state[:going], last[:going])[0]
                last = ids[places[:going] + t]
                states.append(state)
                goals.append(last)
                rows.append(group[:going])
            out += np.bincount(np.concatenate(rows), log_chances(w, np.concatenate(states), np.concatenate(goals)), minlength=len(out))
    return out


def score(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """Score every whole text of ``docs`` by a model of the texts of ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those that training texts
    have), ``train_tokens``, ``base_score`` and ``score``: log10 chances of the text by
    smoothed word frequencies and by the recurrent model. A null text counts as
    empty, which is just an end. Columns of these names are replaced.
    """
    shared_dir(docs.sparkSession)
    table = count_words(training, text_col).checkpoint()
    counts = frequent_words(table)
    weights = fit(training, counts, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(weights), tuple(counts)))
    all_of, rest_of = np.log10(counts.tokens + 0.5 * (counts.distinct + 1)), np.log10(counts.rest_tokens + 0.5 * (counts.rest_distinct + 1))

    def run(texts: pa.Array) -> list[pa.Array]:
        w, own = Weights(*shared.value[0]), Counts(*shared.value[1])
        parts = []
        for s in row_slices(texts, 1 << 24):
            hashes, bounds = _with_ends(texts[s])
            ids, at = _places(own, hashes)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            total = lambda x: np.bincount(text, x, minlength=len(bounds) - 1)
            weight = np.where(at >= 0, np.log10(own.counts[at] + 0.5) if len(own.counts) else 0.0, 0.0)
            model = score_texts(w, ids, bounds) / np.log(10) + total(np.where(ids == REST, weight - rest_of, 0.0))
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(total(at < 0))]).astype(np.int32)), pa.array(hashes[at < 0]))
            parts.append((np.diff(bounds), total(at >= 0).astype(np.int64), total(weight - all_of), model, rare))
        join = lambda k: pa.array(np.concatenate([p[k] for p in parts]))
        return [*(join(k) for k in range(4)), pa.concat_arrays([p[4] for p in parts])]

    made = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "rare_words": "array<long>"}
    kept = [c for c in docs.columns if c not in {text_col, "train_tokens", *made} - {"rare_words"}]
    whole = docs.select((F.struct(*kept) if kept else F.lit(0)).alias("row"), F.col(text_col).alias("text"))
    rows = with_columns(whole, ["text"], made, run).drop("text").withColumn("row_number", F.monotonically_increasing_id()).checkpoint()
    rare = rows.select("row_number", F.explode("rare_words").alias("word")).join(table, "word", "left")
    more = rare.groupBy("row_number").agg(F.count("count").alias("more_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more"))
    return rows.join(more, "row_number", "left").select(
        *[F.col("row")[c].alias(c) for c in kept],
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )
