"""Hard negatives: rows of another label that score just below an anchor's positives.

Every row keeps its angles to a few reference directions. By the triangle
inequality for angles, an anchor's angle to a row lies between the difference and
the sum of their angles to any reference. Rows lie in order of their nearest
reference and their angle to it, in windows; cosine intervals times norms bound
all scores in a window. Integer scores are worked out only for windows whose
bounds overlap what an anchor looks for.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_dir

REFERENCES = 16
WINDOW = 256
BLOCK_ROWS, BLOCK_QUERIES = 1 << 16, 1 << 14  # the most that a task compares at a time
LEAST_BLOCKS = 32
TOGETHER = 512
EXACT = float(1 << 53)


class Rows(NamedTuple):
    """Rows of one block, in order of the windows they form; ``low`` and ``high`` bound each window's angles."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Wanted(NamedTuple):
    """What each query looks for: the best ``most`` rows of its own label, or of others, with scores in a range."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    same_label: bool
    most: int


def spread_directions(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors from the sample, each the farthest from those before it."""
    units = sample / np.maximum(np.linalg.norm(sample, axis=1), 1e-300)[:, None]
    picked = [0]
    nearest = units @ units[0]
    while len(picked) < min(count, len(units)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[picked[-1]])
    return units[picked]


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each vector to each reference; a zero vector counts as at right angles to all."""
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)
    return np.arccos(np.clip(vectors @ references.T / norms[:, None], -1, 1))


def in_windows(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, stored: np.ndarray) -> Rows:
    nearest = stored.argmin(axis=1)
    order = np.lexsort((stored[np.arange(len(ids)), nearest], nearest))
    starts = np.arange(0, len(ids), WINDOW)
    stored, vectors = stored[order], vectors[order]
    return Rows(ids[order], labels[order], vectors, np.linalg.norm(vectors, axis=1), np.minimum.reduceat(stored, starts), np.maximum.reduceat(stored, starts))


def score_bounds(queries: np.ndarray, own: np.ndarray, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """No score of a query (row) with a vector of a window (column) is outside these bounds.

    ``own`` has the queries' angles. The bounds are wider than the angles say by a
    share that covers rounding.
    """
    norms = np.linalg.norm(queries, axis=1)[:, None]
    least, greatest = np.zeros((len(queries), len(rows.low))), np.full((len(queries), len(rows.low)), np.pi)
    for k in range(own.shape[1]):
        angle, low, high = own[:, k, None], rows.low[:, k], rows.high[:, k]
        np.maximum(least, np.maximum(angle - high, low - angle), out=least)
        np.minimum(greatest, np.minimum(angle + high, 2 * np.pi - angle - low), out=greatest)
    starts = np.arange(0, len(rows.norms), WINDOW)
    shortest, longest = np.minimum.reduceat(rows.norms, starts), np.maximum.reduceat(rows.norms, starts)
    slack = norms * longest * 1e-6 + 1e-6
    bound = lambda cosine, pick: pick(cosine * shortest, cosine * longest) * norms
    return bound(np.cos(greatest), np.minimum) - slack, bound(np.cos(least), np.maximum) + slack


def best_rows(wanted: Wanted, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its best rows as (query, score, id), higher scores first, ties by smaller id."""
    low, high = score_bounds(wanted.vectors, wanted.angles, rows)
    most = wanted.most
    query, score, row_id = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = wanted.least.copy()
    # Windows that promise the highest scores first, so that the others have more to beat.
    for w in np.argsort(-high.max(axis=0), kind="stable"):
        asked = np.flatnonzero((high[:, w] >= least) & (low[:, w] <= wanted.greatest))
        if not len(asked):
            continue
        here = slice(w * WINDOW, (w + 1) * WINDOW)
        q, x = wanted.vectors[asked], rows.vectors[here]
        exact = np.linalg.norm(q, axis=1).max() * rows.norms[here].max() < EXACT
        found = (q @ x.T if exact else q.astype(np.int64) @ x.astype(np.int64).T).astype(np.int64)
        fits = (found >= least[asked, None]) & (found <= wanted.greatest[asked, None])
        fits &= (wanted.labels[asked, None] == rows.labels[here]) == wanted.same_label
        fits &= wanted.ids[asked, None] != rows.ids[here]
        a, b = np.nonzero(fits)
        if not len(a):
            continue
        query, score, row_id = np.append(query, asked[a]), np.append(score, found[a, b]), np.append(row_id, rows.ids[here][b])
        order = np.lexsort((row_id, -score, query))
        query, score, row_id = query[order], score[order], row_id[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == most - 1
        least[query[last]] = np.maximum(least[query[last]], score[last])
        query, score, row_id = query[place < most], score[place < most], row_id[place < most]
    return query, score, row_id


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _placed(rows: DataFrame, references: np.ndarray) -> tuple[DataFrame, int]:
    """Add each row's ``angles`` and its ``block``; and the number of blocks.

    A block holds rows with the same nearest reference. A reference near very many
    rows, such as copies of one vector, has several blocks.
    """
    shared = rows.sparkSession.sparkContext.broadcast(references)

    def run(batches):
        for batch in batches:
            stored = angles(_matrix(batch.column("vector")), shared.value)
            offsets = np.arange(len(stored) + 1, dtype=np.int32) * stored.shape[1]
            made = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(stored.ravel())), pa.array(stored.argmin(axis=1), pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, "angles", "nearest"])

    placed = rows.mapInArrow(run, f"{rows._jdf.schema().toDDL()}, angles array<double>, nearest int").checkpoint()
    sizes = {r["nearest"]: r["n"] for r in placed.groupBy("nearest").agg(F.count("*").alias("n")).collect()}
    most = min(BLOCK_ROWS, -(-sum(sizes.values()) // LEAST_BLOCKS))
    parts = np.array([-(-sizes.get(k, 0) // most) for k in range(len(references))])
    pick = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("nearest") + 1)
    return placed.withColumn("block", pick(parts.cumsum() - parts) + F.pmod(F.xxhash64("vec_id"), pick(parts)).cast("int")), int(parts.sum())


def _search(rows: DataFrame, blocks: int, queries: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best rows for each query: ``anchor_id, label, vector, angles, least, greatest``, where the last two bound the score.

    Every query meets every block once. Queries are cut into lots, so that no group is large.
    """
    lots = max(1, -(-queries.count() // BLOCK_QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("block", each(lots).alias("lot"), "vec_id", "label", "vector", "angles")
    right = queries.select(each(blocks).alias("block"), F.pmod(F.xxhash64("anchor_id", "greatest"), F.lit(lots)).cast("int").alias("lot"), "anchor_id", "label", "vector", "angles", "least", "greatest")
    right = right.toDF(*right.columns)  # both sides come from one table, so their columns need names of their own

    def compare(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        out = [pa.schema([(name, pa.int64()) for name in ("anchor_id", "greatest", "score", "vec_id")]).empty_table()]
        if mine.num_rows and theirs.num_rows:
            column = lambda table, name: table.column(name).to_numpy()
            block = in_windows(column(mine, "vec_id"), column(mine, "label"), _matrix(mine.column("vector")), _matrix(mine.column("angles")))
            for part in (theirs.slice(k, TOGETHER) for k in range(0, theirs.num_rows, TOGETHER)):
                ids, greatest = column(part, "anchor_id"), column(part, "greatest")
                wanted = Wanted(ids, column(part, "label"), _matrix(part.column("vector")), _matrix(part.column("angles")), column(part, "least"), greatest, same_label, most)
                query, score, found = best_rows(wanted, block)
                out.append(pa.table({"anchor_id": ids[query], "greatest": greatest[query], "score": score, "vec_id": found}))
        return pa.concat_tables(out)

    found = left.groupBy("block", "lot").cogroup(right.groupBy("block", "lot")).applyInArrow(compare, "anchor_id long, greatest long, score long, vec_id long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "greatest").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def mine(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, sample: int = 2_000) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label that score no higher.

    ``anchor`` picks the anchors. Components become ``floor(scale * x)``, and a score
    is the inner product of two rows. An anchor's positives are the ``positives``
    best other rows of its label; negatives score from ``least_percent`` per cent of
    the positive's score up to all of it. Higher scores come first, ties by smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no row.

    Ids are integers; of several rows with one id, the least by label and vector counts. Rows without an id or a label, with a null or
    empty vector or a null or non-finite component take no part, nor do those so long
    that a score might exceed a 64-bit integer. Vectors of several lengths are compared
    within each. About ``sample`` rows choose the reference directions, on which
    only the speed depends. Other columns are not read.
    """
    shared_dir(vectors.sparkSession)
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector_col) > 0)
    whole = F.transform(wide, lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.struct(F.xxhash64(label_col).alias("label"), whole.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < float(1 << 62)).checkpoint()
    found = [_mined(rows.where(F.size("vector") == r["width"]), sample / r["n"], positives, negatives, least_percent) for r in rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).collect()]
    names = {"anchor_id": "long", "positive_id": "long", "rank": "int", "negative_id": "long", "positive_score": "long", "negative_score": "long"}
    none = rows.where("false").select(*[F.lit(None).cast(kind).alias(name) for name, kind in names.items()])
    return reduce(DataFrame.union, found, none)


def _mined(rows: DataFrame, share: float, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The result for usable rows of one vector length; ``share`` of them choose the reference directions."""
    picked = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toArrow()
    sample = picked if picked.num_rows else rows.limit(1).select("vector").toArrow()
    placed, blocks = _placed(rows, spread_directions(_matrix(sample.column("vector"))))
    anchors = placed.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", "angles")
    unbounded = anchors.withColumns({"least": F.lit(-(1 << 63)), "greatest": F.lit((1 << 63) - 1)})
    best = _search(placed, blocks, unbounded, True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    ranges = best.where("positive_score >= 0").select("anchor_id", least.alias("least"), F.col("positive_score").alias("greatest")).distinct()
    below = _search(placed, blocks, anchors.join(ranges, "anchor_id"), False, negatives)
    pairs = best.join(below.withColumnRenamed("greatest", "positive_score"), ["anchor_id", "positive_score"])
    return pairs.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
