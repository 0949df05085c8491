"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document is the set of its word shingles. Its sketch has one small register
per hash bucket: the leading-zero count of the bucket's smallest hash and a few
bits after it. Documents whose registers agree in a whole band are compared by
their sketches; those that seem alike form clusters, and within a cluster the
full sets decide. Large groups are compared block by block, each pair of blocks
in a task of its own, and a block reports links as a forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import local_roots, row_slices, whole_groups, with_columns
from tidewater.llm.components import connected_components
from tidewater.llm.words import mix64, shingle_hashes, split_words
from tidewater.session import shared_dir

REGISTERS = 128
BUCKET_BITS = 7
MANTISSA_BITS = 11
BLOCK = 400
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# Two different smallest hashes give the same register about this often.
CHANCE = 0.4 / (1 << MANTISSA_BITS)


def _compress(value: np.ndarray) -> np.ndarray:
    """Leading zeros (0 to 30) and the bits after the first one, in 16 bits."""
    value = np.maximum(value, np.uint64(1 << 33))
    zeros = 63 - np.floor(np.log2((value >> np.uint64(11)).astype(np.float64)) + 11).astype(np.int64)
    after = (value << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS) | after).astype(np.uint16)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each non-empty set of hashes.

    A bucket that stays empty is filled by further rounds of hashing, which only
    empty buckets take part in, and at last by a round for each bucket. So two
    registers agree as often as the sets overlap, for small sets too.
    """
    out = np.zeros(len(sets) * REGISTERS, dtype=np.uint16)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    open_ = np.ones(len(out), dtype=bool)
    open_[np.repeat([len(s) == 0 for s in sets], REGISTERS)] = False
    turn = 0
    while len(items):
        hashes = mix64(items + np.uint64(turn * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF))
        bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) if turn < REGISTERS else turn - REGISTERS
        slots = owners * REGISTERS + bucket
        wanted = open_[slots]
        least = np.full(len(out), EMPTY)
        np.minimum.at(least, slots[wanted], hashes[wanted] << np.uint64(BUCKET_BITS))
        filled = np.flatnonzero(open_ & (least != EMPTY))
        out[filled] = _compress(least[filled]) if turn == 0 else (31 << MANTISSA_BITS) | (mix64(least[filled] + np.uint64(turn)) >> np.uint64(64 - MANTISSA_BITS)).astype(np.uint16)
        open_[filled] = False
        going = open_.reshape(-1, REGISTERS).any(axis=1)[owners]
        items, owners, turn = items[going], owners[going], turn + 1
    return out.reshape(-1, REGISTERS)


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    words = split_words(texts)
    return [np.unique(shingle_hashes(words.hashes[a:b], shingle)) for a, b in zip(words.bounds[:-1], words.bounds[1:])]


def sketch_documents(docs: DataFrame, text_col: str, shingle: int) -> DataFrame:
    """Add ``n_shingles``, ``set_key`` (a hash of the whole set) and ``registers`` to documents."""

    def run(texts: pa.Array) -> list[pa.Array]:
        sizes, keys, registers = [], [], []
        for s in row_slices(texts):
            sets = shingle_sets(texts[s], shingle)
            sizes += map(len, sets)
            keys += [int(mix64(np.sum(mix64(x), keepdims=True)).view(np.int64)[0]) if len(x) else None for x in sets]
            registers += [r.tobytes() for r in sketch(sets)]
        return [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(registers, pa.binary())]

    return with_columns(docs, [text_col], {"n_shingles": "long", "set_key": "long", "registers": "binary"}, run)


def band_rows(threshold: float) -> int:
    """The most registers per band that still miss a pair at the threshold less than once in a million."""
    return max([1, *(r for r in range(1, 17) if (1 - threshold**r) ** (REGISTERS // r) < 1e-6)])


def _blocks(members: DataFrame, group: Column, rows: Column) -> DataFrame:
    """Deal the members of each group to pairs of blocks; ``pair`` names the pair of blocks."""
    parts = F.ceil(rows / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("set_key", F.lit(1)), parts).cast("int")
    return (
        members.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("pair", F.xxhash64(group, F.least("own", "with"), F.greatest("own", "with"))).drop("own", "with")
    )


def _compare(members: DataFrame, columns: list[str], links) -> DataFrame:
    """Within each ``pair`` of blocks, link every member to the smallest index it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            keys = table.column("set_key").to_numpy()
            roots = links(table)
            moved = np.flatnonzero(roots != np.arange(len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[moved]), pa.array(keys[roots[moved]])], names=["a", "b"])

    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.select("pair", "set_key", *columns).repartition(partitions, "pair").sortWithinPartitions("pair").mapInArrow(run, "a long, b long")


def _alike_by_sketch(least: float):
    def links(table: pa.Table) -> np.ndarray:
        pair = table.column("pair").to_numpy()
        registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
        last = np.flatnonzero(np.concatenate([pair[1:] != pair[:-1], [True]]))
        ends = np.repeat(last, np.diff(last, prepend=-1))
        a, b, here, step = [], [], np.arange(len(pair)), 1
        while len(here := here[here + step <= ends[here]]):
            same = (registers[here] == registers[here + step]).mean(axis=1)
            found = here[(same - CHANCE) / (1 - CHANCE) >= least]
            a.append(found)
            b.append(found + step)
            step += 1
        return local_roots(len(pair), np.concatenate([*a, np.zeros(0, np.int64)]), np.concatenate([*b, np.zeros(0, np.int64)]))

    return links


def common_items(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many items every two sets share, by products of their membership matrices."""
    items, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[times[place] > 1]
    place = number[place[times[place] > 1]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int((times > 1).sum()), columns):
        part = slice(*np.searchsorted(place, [start, start + columns]))
        matrix = np.zeros((len(sets), columns), dtype=np.float32)
        matrix[owner[part], place[part] - start] = 1
        shared += matrix @ matrix.T
    return shared


def _alike_by_sets(shingle: int, percent: int):
    def links(table: pa.Table) -> np.ndarray:
        pair = table.column("pair").to_numpy()
        turns = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1], [True]]))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, stop in zip(turns[:-1], turns[1:]):
            sets = shingle_sets(table.column("text").slice(start, stop - start).combine_chunks(), shingle)
            sizes, shared = np.array([len(s) for s in sets]), common_items(sets)
            i, j = np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared), 1))
            a.append(i + start)
            b.append(j + start)
        return local_roots(len(pair), np.concatenate(a), np.concatenate(b))

    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by ``100 * intersection >= percent * union`` of their shingle sets.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (its id is the
    component's). A text with fewer words than ``shingle`` is one shingle; a null
    or blank text has none, links with nothing and is kept. Rows that repeat an id
    share its fate; null ids never name a component that has another id.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = sketch_documents(docs.withColumn("text_key", F.xxhash64("text")), "text", shingle).drop("text").checkpoint()
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first"), F.first("registers").alias("registers"))
    sets = sets.checkpoint()

    per_band = band_rows(percent / 100)
    bands = [F.xxhash64(F.lit(k), F.substring("registers", 2 * per_band * k + 1, 2 * per_band)) for k in range(REGISTERS // per_band)]
    banded = sets.select("set_key", F.explode(F.array(*bands)).alias("band"))
    full = banded.groupBy("band").agg(F.count("*").alias("rows")).where("rows > 1")
    met = _blocks(banded.join(full, "band"), F.col("band"), F.col("rows")).select("pair", "set_key").join(sets.select("set_key", "registers"), "set_key")
    spread = 4 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    clusters = connected_components(_compare(met, ["registers"], _alike_by_sketch(percent / 100 - spread))).toDF("set_key", "cluster").checkpoint()

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("rows"))
    dealt = _blocks(clusters.join(sizes, "cluster"), F.col("cluster"), F.col("rows")).select("pair", "set_key").join(sets.select("set_key", "first"), "set_key")
    texts = docs.withColumn("text_key", F.xxhash64("text"))
    same = (texts["text_key"] == dealt["first"]["text_key"]) & texts["doc_id"].eqNullSafe(dealt["first"]["doc_id"])
    linked = connected_components(_compare(dealt.join(texts, same), ["text"], _alike_by_sets(shingle, percent)))

    named = linked.toDF("set_key", "component").join(sets.select("set_key", F.col("first")["doc_id"].alias("id")), "set_key")
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("set_key", "component_id")
    alone = sets.select("set_key", F.col("first")["doc_id"].alias("id")).join(named, "set_key", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    keyed = rows.select("doc_id", "n_shingles", F.coalesce("set_key", F.xxhash64("doc_id", F.lit("blank"))).alias("set_key"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return keyed.join(alone, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
