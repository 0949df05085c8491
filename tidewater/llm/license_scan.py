"""Which license covers each file of a tree: its own notice, or the nearest folder's.

Lines and paragraphs are compared with license notices by the cosine of their
TF-IDF vectors. A file without a notice of its own inherits from the license
file in its folder or, failing that, in the nearest folder above.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import row_slices, with_columns
from tidewater.llm.words import flat_bytes, split_words

# Usual notices by SPDX identifier: statements as files carry them, and the openings of full texts.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Licensed under the BSD 3-Clause License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LICENSE_FILE = r"(?i)^(licen[cs]es?|copying|unlicense)([._-].*)?$"


def _plain(text: str) -> str:
    return text.translate(str.maketrans(PUNCTUATION, " " * len(PUNCTUATION)))


class Templates:
    """TF-IDF vectors of the notices over their own words, sorted by hash."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        words = split_words(pa.array([_plain(t) for texts in notices.values() for t in texts], pa.string()))
        self.words, at = np.unique(words.hashes, return_inverse=True)
        self.counts = np.zeros((len(self.names), len(self.words)))
        np.add.at(self.counts, (np.repeat(np.arange(len(self.names)), np.diff(words.bounds)), at), 1)

    def weigh(self, files_with: np.ndarray, files: int) -> None:
        self.rarity = np.log((files + 1) / (files_with + 1)) + 1
        self.rarest = np.log(files + 1) + 1
        self.vectors = self.counts * self.rarity
        self.vectors /= np.sqrt((self.vectors**2).sum(axis=1, keepdims=True))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


def best_match(templates: Templates, at: np.ndarray, hashes: np.ndarray, first: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments whose cosine with a notice is ``least`` or more: number, notice and cosine.

    ``first`` holds the first word of each segment. Repeated words only lengthen
    a vector, so a bound that takes each word by itself rules out most segments.
    """
    rarity = np.append(templates.rarity, templates.rarest)[at]
    shared = np.append(templates.vectors * templates.rarity, np.zeros((len(templates.names), 1)), axis=1)
    known = np.flatnonzero(at >= 0)
    segment = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
    length = np.sqrt(np.bincount(segment, rarity**2, minlength=len(first)))
    bound = np.bincount(segment[known], shared.max(axis=0)[at[known]], minlength=len(first)) / length
    hopeful = np.flatnonzero(bound >= least)
    ends = np.append(first, len(at))[1:]
    out = []
    for s in hopeful:
        own, weight = at[first[s] : ends[s]], rarity[first[s] : ends[s]]
        _, where, times = np.unique(hashes[first[s] : ends[s]], return_index=True, return_counts=True)
        cosine = shared[:, own[own >= 0]].sum(axis=1) / np.sqrt(((times * weight[where]) ** 2).sum())
        if cosine.max() >= least:
            out.append((s, int(cosine.argmax()), float(cosine.max())))
    return tuple(np.array(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def notices(files: DataFrame, text_col: str = "text", least: float = 0.7, templates: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Add ``own_license`` and ``cosine``: the notice most like a line or paragraph of each file.

    How rare a word is comes from counts over all files. Without a match of
    ``least`` or more both are null, as for null and empty texts. Of equal cosines
    the first wins.
    """
    plain = files.withColumn("plain", F.translate(F.col(text_col), PUNCTUATION, " " * len(PUNCTUATION)))
    own = Templates(templates)
    vocabulary = own.words

    def count(batches):
        for batch in batches:
            total = np.zeros(len(vocabulary), np.int64)
            for s in row_slices(batch.column(0)):
                words = split_words(batch.column(0)[s])
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == words.hashes)
                text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[known]
                total += np.bincount(np.unique(text * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(vocabulary))), pa.array(np.append(batch.num_rows, total))], names=["word", "files"])

    counted = {r["word"]: r["files"] for r in plain.select("plain").mapInArrow(count, "word long, files long").groupBy("word").agg(F.sum("files").alias("files")).collect()}
    own.weigh(np.array([counted.get(k, 0) for k in range(len(vocabulary))]), counted.get(-1, 0))
    shared = files.sparkSession.sparkContext.broadcast(own)

    def run(texts: pa.Array) -> list[pa.Array]:
        known, names, scores = shared.value, [None] * len(texts), [None] * len(texts)
        for s in row_slices(texts):
            data, _ = flat_bytes(texts[s])
            words = split_words(texts[s])
            if not len(words.starts):
                continue
            at, text = known.find(words.hashes), np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
            line = np.concatenate([[0], np.cumsum(data == 0x0A)])[words.starts]
            for gap in (1, 2):  # words on another line, and beyond an empty line
                first = np.flatnonzero(np.concatenate([[True], (np.diff(line) >= gap) | (np.diff(text) > 0)]))
                for segment, notice, cosine in zip(*best_match(known, at, words.hashes, first, least)):
                    k = s.start + int(text[first[segment]])
                    if scores[k] is None or cosine > scores[k]:
                        names[k], scores[k] = known.names[notice], float(cosine)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_columns(plain, ["plain"], {"own_license": "string", "cosine": "double"}, run).drop("plain")


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """The license of every file: its own notice, else that of the nearest license file above it.

    Adds ``own_license``, ``cosine``, ``license`` and ``license_folder`` (the folder it
    is inherited from; null for a file's own). Paths are separated by "/". Where a
    folder has several license files, the first by path counts. A null path
    inherits nothing.
    """
    folder = F.regexp_replace(path_col, r"(^|/)[^/]*$", "")
    found = notices(files, text_col, least).withColumn("folder", folder)
    named = F.regexp_extract(path_col, r"([^/]*)$", 1).rlike(LICENSE_FILE)
    given = found.where(named & F.col("own_license").isNotNull()).groupBy("folder").agg(F.min_by("own_license", path_col).alias("given")).select(F.col("folder").alias("license_folder"), "given")
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    folders = files.select(folder.alias("folder")).where("folder is not null").distinct()
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("license_folder")).join(given, "license_folder").groupBy("folder").agg(F.max_by(F.struct("given", "license_folder"), F.length("license_folder")).alias("from"))
    alone = F.col("own_license").isNull()
    return found.join(nearest, "folder", "left").withColumns({
        "license": F.coalesce("own_license", F.col("from.given")),
        "license_folder": F.when(alone, F.col("from.license_folder")),
    }).drop("folder", "from")
