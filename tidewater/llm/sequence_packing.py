"""Pack tokenized documents into training sequences of a fixed length, leaving little room unused.

Documents become token ids by a public tokenizer, and only those longer than a
sequence are cut. The pieces are dealt to lots by hash; within a lot each piece,
the longest first, goes to the open sequence that it fills best. A bitset tells
which free spaces the open sequences have, so that finding the best takes one
shift. Their number is fixed: when all are open and none has room, the fullest
closes first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidewater.llm.batches import row_slices
from tidewater.llm.bpe import byte_letters, ragged
from tidewater.session import shared_dir

LENGTH = 4096
OPEN_SEQUENCES = 4096
LOT_TOKENS = 1 << 22
REMEMBERED = 1 << 20
AT_ONCE = 1 << 14


PLAIN = regex.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
_caches: dict[str, WordCache] = {}


class WordCache:
    """Encodes texts between spaces, each distinct word once; words never merge over a space."""

    def __init__(self, specification: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(specification)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {b: letter for letter, b in byte_letters().items()}
        self.marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in (".", ",")}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words.

        Words of Latin letters, with or without an end mark, need no normalising but
        lower case, so the tokenizer's merges do; the others take all of its steps.
        """
        merge, letters, marks = self.tokenizer.model.tokenize, self.letters, self.marks
        plain, others, ids, sizes = [], [], [], []
        for word in words:
            mark = word[-1:]
            body = word[:-1] if mark in marks else word
            if body.isascii() and body.isalpha():
                found = merge(body.lower())
            elif PLAIN(body):
                found = merge(body.lower().encode().decode("latin-1").translate(letters))
            else:
                others.append(word)
                continue
            before = len(ids)
            ids.extend([t.id for t in found])
            if body is not word:
                ids.extend(marks[mark])
            plain.append(word)
            sizes.append(len(ids) - before)
        ids, sizes = [self.ids, np.array(ids, np.uint32)], [np.array(sizes, np.int64)]
        for part in (others[k : k + AT_ONCE] for k in range(0, len(others), AT_ONCE)):
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, dtype=np.uint32))
            sizes.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(part)))
        self.known.update(zip(plain + others, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate(ids)
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has; a null text has none."""
        if len(self.known) > REMEMBERED:
            self.forget()
        words = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if new:
            self.learn(new)
        rows = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        ids, sizes = ragged(self.ids, self.offsets, rows)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        per_text = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        return ids, np.diff(ends[per_text])


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and ``end_id`` after them, cut only where they exceed ``length``.

    ``tokenizer`` is the path of a tokenizer file that drops white space between
    words. Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (packed little-endian unsigned 32-bit
    integers). A null or empty text is just ``end_id``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        # A Python process runs many tasks, and what it has encoded serves them all.
        cache = _caches.get(shared.value) or _caches.setdefault(shared.value, WordCache(shared.value))
        for batch in batches:
            for s in row_slices(batch.column("text"), 1 << 24):
                ids, sizes = cache.encode(batch.column("text")[s])
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // length)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(length, sizes[doc] - piece * length)
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(4 * np.concatenate([[0], np.cumsum(lengths)])), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[s].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * length), pa.array(lengths), packed.cast(pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    id_field = StructField("doc_id", docs.schema[id_col].dataType)
    fields = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType())]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, StructType([id_field, *fields]).add("ids", "binary"))


class OpenSequences:
    """Open sequences by the room they have left; bit ``r`` of ``rooms`` is set if one has room ``r``."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.rooms, self.count, self.made = 0, 0, 0
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def take(self, room: int) -> int:
        here = self.by_room[room]
        number = here.pop()
        if not here:
            self.rooms ^= 1 << room
        self.count -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece of this size, and the piece's offset in it."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = self.take(room)
        else:
            if self.count == self.most:
                self.take((self.rooms & -self.rooms).bit_length() - 1)
            room, number = self.length, self.made
            self.made += 1
        left = room - size
        if left:
            self.by_room[left].append(number)
            self.rooms |= 1 << left
            self.count += 1
        return number, self.length - room


def pack(pieces: DataFrame, length: int = LENGTH, open_sequences: int = OPEN_SEQUENCES, lot_tokens: int = LOT_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have a ``length`` from 1 to that of a sequence.

    No two pieces overlap, and a sequence has no gap from 0 to its last token.
    Lots hold about ``lot_tokens`` tokens, and only the last sequences of a lot are
    partly empty for want of pieces. Lots depend on the rows' values alone, so a task
    that runs again gives the same places. Repeated rows are packed each; columns
    named like the new ones are replaced. An empty table stays empty.
    """
    shared_dir(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").checkpoint()
    lots = max(1, round((rows.agg(F.sum("length")).first()[0] or 0) / lot_tokens))
    lot = F.pmod(F.xxhash64(*rows.columns), F.lit(lots))
    dealt = rows.select(F.struct(*rows.columns).alias("row"), F.col("length").cast("long").alias("size"), lot.alias("lot"))
    ordered = dealt.repartition("lot").sortWithinPartitions("lot", F.desc("size"), F.xxhash64("row"))

    def run(batches):
        lot, bins = None, None
        for batch in batches:
            numbers, offsets = [], []
            for own, size in zip(batch.column("lot").to_pylist(), batch.column("size").to_pylist()):
                if own != lot:
                    lot, bins = own, OpenSequences(length, open_sequences)
                number, offset = bins.place(size)
                numbers.append(lot << 32 | number)
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())], names=["row", "sequence_id", "offset"])

    made = StructType([dealt.schema["row"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ordered.mapInArrow(run, made).select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that have their ``ids``."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: F.hex(x["ids"]))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias("ids"), F.sum("length").alias("length"))
