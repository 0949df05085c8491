"""A delta trigger split over order ranges: exact, and parallel within a key.

The trigger fires on a key's first row, then on each row whose value is more
than ``threshold`` away from the value at the previous firing. Once row i
fires, the next firing is the first later row j with |v_j - v_i| > threshold,
a pointer that does not depend on anything before i. So:

1. Rows are cut into (key, range) groups by quantiles of the order column.
   Inside each group, numpy computes every row's next-firing pointer (binary
   lifting over max/min sparse tables) and where the chain from each row ends.
2. The first firing in a group, given the reference value carried in, is the
   first row whose value leaves the band around it; that is always a new
   running maximum or minimum of the group. Each group therefore reduces to
   its running-extreme records (row, value, chain-end value). One small pass
   per key carries the reference through its groups in order.
3. Each group walks its chain from its entry row and emits the firings.

Comparisons use ``v_j - v_i`` exactly as the sequential rule does; floating
subtraction is monotone, so max and min tables give identical decisions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET, with_buckets


def _sparse(v: np.ndarray, op) -> list[np.ndarray]:
    tables = [v]
    k = 1
    while (1 << k) <= len(v):
        prev = tables[-1]
        half = 1 << (k - 1)
        tables.append(op(prev[:-half], prev[half:]))
        k += 1
    return tables


def next_firing(v: np.ndarray, threshold: float) -> np.ndarray:
    """For each i, the first j > i with |v_j - v_i| > threshold (len(v) if none)."""
    n = len(v)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    mx, mn = _sparse(v, np.maximum), _sparse(v, np.minimum)
    pos = np.arange(1, n + 1, dtype=np.int64)
    for k in range(len(mx) - 1, -1, -1):
        width = 1 << k
        table_mx, table_mn = mx[k], mn[k]
        can = pos + width <= n
        idx = np.where(can, pos, 0)
        inside = can & (table_mx[np.minimum(idx, len(table_mx) - 1)] - v <= threshold) \
            & (v - table_mn[np.minimum(idx, len(table_mn) - 1)] <= threshold)
        pos = np.where(inside, pos + width, pos)
    return pos


def chain_end(nf: np.ndarray) -> np.ndarray:
    """For each i, the last row of the chain i -> nf(i) -> ... inside the group."""
    n = len(nf)
    step = np.append(nf, n)
    jumps = [step]
    while (1 << len(jumps)) <= n:
        jumps.append(jumps[-1][jumps[-1]])
    cur = np.arange(n + 1, dtype=np.int64)
    for table in reversed(jumps):
        cand = table[cur]
        cur = np.where(cand != n, cand, cur)
    return cur[:n]


def _sorted_group(rows: pd.DataFrame, order: list[str]) -> pd.DataFrame:
    return rows.sort_values(order, na_position="first", kind="stable").reset_index(drop=True)


def delta_trigger(
    df: DataFrame, key: str, order: list[str], value: str, threshold: float, payload: list[str],
    n_buckets: int | None = None, split_rows: int = 200_000,
) -> DataFrame:
    """Firings of a delta trigger per ``key`` in ``order`` (leading column timestamp or number).

    Keys with at most ``split_rows`` rows are one group each; larger keys are
    split over the order ranges, so no group grows with the largest key.
    Output: key, payload columns, value, and ``ref`` (the value at the previous
    firing, null for a key's first firing).
    """
    valued = df.where(F.col(value).isNotNull())
    sizes = valued.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    staged = with_buckets(valued, order[0], n_buckets).join(sizes, key)
    staged = staged.withColumn(BUCKET, F.when(F.col("_rows") > split_rows, F.col(BUCKET)).otherwise(F.lit(0)))
    cols = list(dict.fromkeys([key, BUCKET, *order, value, *payload]))
    staged = staged.select(*cols)
    spark_types = dict(staged.dtypes)

    def summarize(rows: pd.DataFrame) -> pd.DataFrame:
        g = _sorted_group(rows, order)
        v = g[value].to_numpy(dtype=float)
        ends = v[chain_end(next_firing(v, threshold))]
        upper = np.flatnonzero(v > np.maximum.accumulate(np.concatenate([[-np.inf], v[:-1]])))
        lower = np.flatnonzero(v < np.minimum.accumulate(np.concatenate([[np.inf], v[:-1]])))
        pos = np.concatenate([[0], upper, lower])
        kind = np.concatenate([[0], np.ones(len(upper), int), np.full(len(lower), 2)])
        return pd.DataFrame({key: g[key].iloc[0], BUCKET: g[BUCKET].iloc[0], "kind": kind, "pos": pos,
                             "v": v[pos], "out": ends[pos]})

    summaries = staged.groupBy(key, BUCKET).applyInPandas(
        summarize, f"{key} {spark_types[key]}, {BUCKET} int, kind int, pos long, v double, out double")

    def compose(recs: pd.DataFrame) -> pd.DataFrame:
        out = []
        ref = None
        for bucket, grp in recs.sort_values([BUCKET, "kind", "pos"]).groupby(BUCKET, sort=True):
            if ref is None:
                first = grp[grp["kind"] == 0].iloc[0]
                out.append((bucket, int(first["pos"]), np.nan))
                ref = float(first["out"])
                continue
            up = grp[grp["kind"] == 1]
            lo = grp[grp["kind"] == 2]
            hit_up = up["pos"][(up["v"].to_numpy() - ref) > threshold]
            hit_lo = lo["pos"][(ref - lo["v"].to_numpy()) > threshold]
            cands = [int(x.iloc[0]) for x in (hit_up, hit_lo) if len(x)]
            if not cands:
                out.append((bucket, -1, ref))
                continue
            entry = min(cands)
            out.append((bucket, entry, ref))
            ref = float(grp[grp["pos"] == entry]["out"].iloc[0])
        frame = pd.DataFrame(out, columns=[BUCKET, "entry", "in_ref"])
        frame.insert(0, key, recs[key].iloc[0])
        return frame

    entries = summaries.groupBy(key).applyInPandas(
        compose, f"{key} {spark_types[key]}, {BUCKET} int, entry long, in_ref double")

    out_schema = ", ".join(f"{c} {spark_types[c]}" for c in [key, *payload, value]) + ", ref double"

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        g = _sorted_group(rows, order)
        entry = int(g["entry"].iloc[0])
        if entry < 0:
            empty = g.iloc[0:0][[key, *payload, value]].copy()
            empty["ref"] = np.array([], dtype=float)
            return empty
        v = g[value].to_numpy(dtype=float)
        nf = next_firing(v, threshold)
        fires, refs = [], []
        ref = g["in_ref"].iloc[0]
        i = entry
        while i < len(v):
            fires.append(i)
            refs.append(ref)
            ref = v[i]
            i = int(nf[i])
        res = g.iloc[fires][[key, *payload, value]].copy()
        res["ref"] = np.array(refs, dtype=float)
        return res.reset_index(drop=True)

    joined = staged.join(entries, [key, BUCKET], "inner")
    return joined.groupBy(key, BUCKET).applyInPandas(walk, out_schema)

