"""Byte-level BPE: texts to token ids and back, with a public tokenizer's vocabulary.

The pieces that the split pattern finds repeat a lot, so each task encodes a
piece once and then looks it up. New pieces are encoded together: the symbols
of all of them lie in one flat array, and every round joins, within each piece,
the adjacent pair that comes first in the merge list, until no pair is listed.
"""

from __future__ import annotations

import json
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidewater.llm.batches import row_slices, with_columns

# The split pattern of the byte-level vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 1 << 18
NO_PAIR = np.iinfo(np.int64).max


class Vocabulary(NamedTuple):
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    token_bytes: np.ndarray
    token_offsets: np.ndarray
    whole: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file in JSON form: byte-level BPE without a normaliser or prefix space."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    splitter = spec.get("pre_tokenizer") or {}
    if spec["model"].get("type") != "BPE" or splitter.get("type") != "ByteLevel" or spec.get("normalizer") or splitter.get("add_prefix_space"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    letters, ids = byte_letters(), spec["model"]["vocab"]
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    spelled = {i: bytes(letters[c] for c in t) for t, i in ids.items()} | {i: t.encode() for t, i in added.items()}
    tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    return Vocabulary(
        byte_ids=np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], dtype=np.int64),
        pair_keys=keys[order],
        pair_ranks=order.astype(np.int64),
        pair_ids=np.array([ids[a + b] for a, b in merges], dtype=np.int64)[order],
        token_bytes=np.frombuffer(b"".join(tokens), dtype=np.uint8),
        token_offsets=np.concatenate([[0], np.cumsum([len(t) for t in tokens])]),
        whole=added,
    )


def ragged(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows end to end, and how many each row has."""
    sizes = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(sizes)
    shift = np.repeat(offsets[rows] - (ends - sizes), sizes)
    return values[np.arange(len(shift)) + shift], sizes


def merge_pieces(vocabulary: Vocabulary, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces end to end, and how many each piece has."""
    raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    owners = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    ready = []
    while len(symbols):
        first = np.concatenate([[True], owners[1:] != owners[:-1]])
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), len(vocabulary.pair_keys) - 1)
        ranks = np.full(len(symbols), NO_PAIR)
        ranks[:-1] = np.where(~first[1:] & (vocabulary.pair_keys[at] == keys), vocabulary.pair_ranks[at], NO_PAIR)
        lowest = np.minimum.reduceat(ranks, np.flatnonzero(first))[np.cumsum(first) - 1]
        still = lowest != NO_PAIR
        picked = np.flatnonzero(still & (ranks == lowest))
        if len(picked):  # of overlapping pairs, as in "aaa", take every other one from the left
            new_run = np.concatenate([[True], np.diff(picked) != 1])
            place = np.arange(len(picked))
            picked = picked[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
        symbols[picked] = vocabulary.pair_ids[at[picked]]
        ready.append((owners[~still], symbols[~still]))
        still[picked + 1] = False
        symbols, owners = symbols[still], owners[still]
    owner = np.concatenate([o for o, _ in ready]) if ready else np.zeros(0, np.int64)
    order = np.argsort(owner, kind="stable")
    ids = np.concatenate([s for _, s in ready])[order] if ready else np.zeros(0, np.int64)
    return ids, np.bincount(owner, minlength=len(raw))


class Encoder:
    """Encodes texts and remembers the pieces it has met, up to ``REMEMBERED`` of them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find = regex.compile(PIECES).findall
        names = sorted(vocabulary.whole, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")").split if names else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.ids, self.offsets, self.merged = np.zeros(0, np.uint32), np.zeros(1, np.int64), 0

    def pieces(self, text: str) -> list[str]:
        if self.cut is None or not any(name in text for name in self.vocabulary.whole):
            return self.find(text)
        parts = self.cut(text)
        return [p for k, part in enumerate(parts) for p in ([f"\0{part}"] if k % 2 else self.find(part))]

    def learn(self) -> None:
        """Encode the pieces that came up since the last call."""
        new = list(self.known)[self.merged :]
        if not new:
            return
        whole = {k: self.vocabulary.whole[p[1:]] for k, p in enumerate(new) if p[:1] == "\0" and p[1:] in self.vocabulary.whole}
        ids, sizes = merge_pieces(self.vocabulary, ["" if k in whole else p for k, p in enumerate(new)])
        if whole:
            at = np.cumsum(sizes) - sizes
            ids = np.insert(ids, [at[k] for k in whole], list(whole.values()))
            sizes[list(whole)] = 1
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
        self.merged = len(self.known)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.merged > REMEMBERED:
            self.forget()
        rows = []
        for text in texts:
            found = self.pieces(text)
            rows.append(np.fromiter(map(self.known.__getitem__, found), dtype=np.int64, count=len(found)))
        self.learn()
        return [ragged(self.ids, self.offsets, r)[0].astype("<u4").tobytes() for r in rows]


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text, as packed little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. Names of added tokens within a
    text become those tokens. Other columns pass through; one named ``out`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    state: dict[str, Encoder] = {}

    def run(texts: pa.Array) -> list[pa.Array]:
        encoder = state.get("encoder") or state.setdefault("encoder", Encoder(Vocabulary(*shared.value)))
        return [pa.array([x for s in row_slices(texts) for x in encoder.encode([t or "" for t in texts[s].to_pylist()])], pa.binary())]

    return with_columns(df, [text_col], {out: "binary"}, run)


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text that packed token ids spell; null ids spell an empty text.

    Ids that end within a character give U+FFFD there, as every UTF-8 reader does.
    """
    shared = df.sparkSession.sparkContext.broadcast((vocabulary.token_bytes, vocabulary.token_offsets))

    def run(packed: pa.Array) -> list[pa.Array]:
        spelled, offsets = shared.value
        return [pa.array([ragged(spelled, offsets, np.frombuffer(ids.as_py() or b"", "<u4").astype(np.int64))[0].tobytes().decode("utf-8", "replace") for ids in packed], pa.string())]

    return with_columns(df, [ids_col], {out: "string"}, run)
