"""Near-duplicate vectors by product quantisation, confirmed by exact cosines.

Every vector lies in the list of its nearest centre and keeps a short code for
each slice of what the centre leaves over. A vector searches the lists that can
hold a near copy, reads approximate distances from tables of its own slices'
distances to the codes, and compares in full only what these leave.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import local_roots, whole_groups
from tidewater.llm.components import connected_components
from tidewater.session import shared_dir

SLICE = 4
CODES = 256
MEMBERS, QUERIES = 1024, 4096  # the most that a task compares at a time


class Index(NamedTuple):
    """``codes[slice, code]`` are the slices' code words; centres are unit vectors' means."""

    centres: np.ndarray
    codes: np.ndarray


def _square_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T, 0)


def _means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` centres of the rows of ``x`` (Lloyd's rounds from spread-out rows)."""
    centres = x[np.random.default_rng(0).choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = np.concatenate([_square_distances(part, centres).argmin(1) for part in np.array_split(x, max(1, len(x) // 2048))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def fit_index(sample: np.ndarray, lists: int) -> Index:
    """Centres and codes from a sample of unit vectors, one per row."""
    centres = _means(sample, lists)
    rest = sample - centres[_square_distances(sample, centres).argmin(1)]
    slices = [_means(rest[:, k : k + SLICE], CODES) for k in range(0, rest.shape[1], SLICE)]
    return Index(centres, np.stack([np.pad(s, ((0, CODES - len(s)), (0, 0)), constant_values=1e3) for s in slices]))


def place(index: Index, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """List, codes, and coding error of each unit vector, and which lists it has to search.

    A vector within ``reach`` lies in another list only if the plane between the
    two centres is no farther than that. Its offset points anywhere, so along one
    direction it is hardly ever over ``4.5 / sqrt(dimensions)`` of its length.
    """
    far = _square_distances(x, index.centres)
    own = far.argmin(1)
    between = np.sqrt(_square_distances(index.centres, index.centres))[own]
    margin = (far - far[np.arange(len(x)), own][:, None]) / np.maximum(2 * between, 1e-9)
    search = margin <= reach * min(1.0, 4.5 / np.sqrt(x.shape[1])) + 1e-6
    rest = x - index.centres[own]
    codes = np.stack([_square_distances(rest[:, SLICE * k : SLICE * k + SLICE], words).argmin(1) for k, words in enumerate(index.codes)], axis=1)
    error = np.sqrt(((rest - np.concatenate([words[codes[:, k]] for k, words in enumerate(index.codes)], axis=1)) ** 2).sum(1))
    return own, codes.astype(np.uint8), error, search


def links_within(index: Index, centre: int, queries: np.ndarray, members: np.ndarray, codes: np.ndarray, errors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, member) of unit vectors whose cosine is ``least`` or more."""
    rest = queries - index.centres[centre]
    far = np.zeros((len(members), len(queries)), np.float32)
    for k, words in enumerate(index.codes):  # a row for each code, so that looking one up copies a whole row
        far += _square_distances(words, rest[:, SLICE * k : SLICE * k + SLICE]).astype(np.float32)[codes[:, k]]
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + errors + 1e-3
    m, q = np.nonzero(far <= (reach * reach).astype(np.float32)[:, None])
    near = np.concatenate([np.einsum("ij,ij->i", queries[a], members[b]) >= least for a, b in zip(np.array_split(q, len(q) // 65536 + 1), np.array_split(m, len(q) // 65536 + 1))])
    return q[near], m[near]


def _links(usable: DataFrame, width: int, total: int, least: float, sample: int) -> DataFrame:
    """Links among ``total`` vectors of ``width`` components, told as (a, b, links): a node, one it is grouped with, its links."""
    spark = usable.sparkSession
    pad = -width % SLICE
    lot = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
    picked = usable.where(lot < max(1000, sample) / total * (1 << 30)).select("vector").toArrow().column("vector")
    def units(column: pa.Array) -> np.ndarray:
        flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), width)
        return np.pad(x / np.sqrt((x * x).sum(1))[:, None], ((0, 0), (0, pad)))

    index = fit_index(units(picked), lists=int(np.clip(np.sqrt(total) / 4, 1, 4096)))
    shared, reach = spark.sparkContext.broadcast(tuple(index)), float(np.sqrt(max(0.0, 2 - 2 * least)))

    def deal(batches):
        own_index = Index(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                own, codes, errors, search = place(own_index, units(part.column("vector")), reach)
                search[np.arange(len(own)), own] = True
                row, lists = np.nonzero(search)
                home = own[row] == lists
                yield pa.RecordBatch.from_arrays([part.column("node").take(pa.array(row)), pa.array(lists), pa.array(home), pa.array([c.tobytes() for c in codes], pa.binary()).take(pa.array(row)), pa.array(errors[row])], names=["node", "list", "home", "codes", "error"])

    dealt = usable.select("node", "vector").mapInArrow(deal, "node long, list long, home boolean, codes binary, error double")
    dealt = dealt.checkpoint()
    parts = lambda count, most: F.greatest(F.lit(1), F.ceil(count / F.lit(most))).cast("long")
    sizes = dealt.groupBy("list").agg(parts(F.count_if("home"), MEMBERS).alias("member_parts"), parts(F.count("*"), QUERIES).alias("query_parts"))
    lot, each = F.xxhash64("node", F.lit(3)), lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    sized = dealt.join(sizes, "list")
    as_query = sized.select("node", "list", F.lit(False).alias("member"), F.pmod(lot, "query_parts").alias("q"), each("member_parts").alias("m"), F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("double").alias("error"))
    as_member = sized.where("home").select("node", "list", F.lit(True).alias("member"), each("query_parts").alias("q"), F.pmod(lot, "member_parts").alias("m"), "codes", "error")
    work = as_query.unionByName(as_member).withColumn("block", F.xxhash64("list", "q", "m")).drop("q", "m").join(usable.select("node", "vector"), "node")

    def search(batches):
        own_index = Index(*shared.value)
        for table in whole_groups(batches, "block", least_rows=1):
            block, node = table.column("block").to_numpy(), table.column("node").to_numpy()
            member, lists = table.column("member").to_numpy(), table.column("list").to_numpy()
            x = units(table.column("vector"))
            turns = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]]))
            for start, stop in zip(turns[:-1], turns[1:]):
                here = np.arange(start, stop)
                queries, members = here[~member[start:stop]], here[member[start:stop]]
                if not len(queries) or not len(members):
                    continue
                codes = np.frombuffer(b"".join(table.column("codes").take(pa.array(members)).to_pylist()), np.uint8).reshape(len(members), -1)
                errors = table.column("error").take(pa.array(members)).to_numpy()
                q, m = links_within(own_index, int(lists[start]), x[queries], x[members], codes, errors, least)
                q, m = queries[q], members[m]
                other = node[q] != node[m]
                q, m = q[other] - start, m[other] - start
                names, at = np.unique(node[start:stop], return_inverse=True)
                roots, count = local_roots(len(names), at[q], at[m]), np.bincount(at[q], minlength=len(names))
                told = np.flatnonzero((count > 0) | (roots != np.arange(len(names))))
                yield pa.RecordBatch.from_arrays([pa.array(names[told]), pa.array(names[roots[told]]), pa.array(count[told])], names=["a", "b", "links"])

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return work.repartition(partitions, "block").sortWithinPartitions("block").mapInArrow(search, "a long, b long, links long").checkpoint()


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95, sample: int = 20_000) -> DataFrame:
    """Links between vectors whose cosine, in double precision, is ``least`` or more.

    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (its id is the component's). Vectors that are null, zero, or hold null
    or non-finite components link with nothing, and vectors only with those of
    their own length, which has an index of its own. Repeated rows link with each
    other. Centres and codes are fit on about ``sample`` vectors of each length;
    every vector is indexed and searched for.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when((length > 0) & (length < float("inf")), F.col(vector_col)).alias("vector"))
    rows = rows.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    sizes = rows.where("vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy("size").collect()
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.union, [_links(rows.where(F.size("vector") == size), size, count, least, sample) for size, count in sizes])
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("a", "b")).join(rows.select("node", "vec_id"), "node")
    least_id = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = groups.join(least_id, "component").select("node", "component_id").join(counts, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("node", "vec_id").join(named, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
