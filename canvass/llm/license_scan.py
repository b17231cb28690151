"""License notices in documents, found by MinHash over overlapping windows.

A notice and a stretch of text that holds it share most of their five-word shingles. For each size of
notice, texts are covered by overlapping windows, one of which holds the whole notice and is at most
about three times as long. Their similarity is then at least 0.28, and since every one of 32 bands has a
single coordinate, a notice is missed with a probability below one in 30,000. A notice found this way
counts only if the text really has the wanted share of its shingles. Short notices differ from those of
other licenses or versions by a word or two, so they have to be there whole.

Short wordings such as "under the MIT License" are looked up word by word.

Texts are scanned whole, in blocks of bounded size, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.blocks import (
    LOWER, find_words, mix, running_hash, span_hash, text_blocks, word_hashes)
from canvass.llm.license_names import license_phrases, license_texts
from canvass.llm.tables import corpus_table

SHINGLE_WORDS = 5
BANDS = 32
#: Below so many shingles, a notice has to be whole.
LOOSE_SHINGLES = 4 * SHINGLE_WORDS

#: Notices by the identifier of their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT/grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction"),
    "BSD/grant": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL/grant": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-4.0/long": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License"),
}

_NO_WORD = np.ones(256, bool)
_NO_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def ordered_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(shingles, bounds, begins, ends)``: hashes of the word shingles of each text in order, and
    the bytes they cover. Texts of fewer words than a shingle have none."""
    lowered = LOWER[data]
    starts, ends, words = find_words(lowered, offsets, _NO_WORD)
    counts = np.maximum(np.diff(words) - SHINGLE_WORDS + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(bounds[-1]) + np.repeat(words[:-1] - bounds[:-1], counts)
    sums = running_hash(word_hashes(lowered, starts, ends))
    return (span_hash(sums, first, first + SHINGLE_WORDS), bounds, starts[first],
            ends[first + SHINGLE_WORDS - 1])


def window_size(shingles: int) -> int:
    """Smallest power of two so that windows a quarter apart hold any run of ``shingles``."""
    size = 1
    while size < shingles + max(1, size // 4) - 1:
        size *= 2
    return size


def window_minima(values: np.ndarray, largest: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(size, step, minima)`` of the windows of each power of two up to ``largest``; window ``k``
    starts at ``k * step`` and is filled up with the largest value at the end."""
    size, step, minima = 1, 1, values
    while True:
        yield size, step, minima
        if size >= largest:
            return
        wider = max(1, size // 2)
        later = np.full(len(minima), np.iinfo(values.dtype).max, values.dtype)
        later[:max(0, len(minima) - size // step)] = minima[size // step:]
        minima = np.minimum(minima, later)[::wider // step]
        size, step = size * 2, wider


class PhraseTable:
    """Finds exact sequences of words, whatever stands between the words."""

    def __init__(self, phrases: Mapping[str, str]) -> None:
        by_size: dict[int, dict[int, str]] = {}
        first = set()
        for phrase, name in phrases.items():
            data = LOWER[np.frombuffer(phrase.encode(), np.uint8)]
            starts, ends, _ = find_words(data, np.array([0, len(data)]), _NO_WORD)
            words = word_hashes(data, starts, ends)
            whole = span_hash(running_hash(words), np.array([0]), np.array([len(words)]))
            by_size.setdefault(len(words), {})[int(whole[0])] = name
            first.add(int(words[0]))
        self.first = np.array(sorted(first), np.uint64)
        self.by_size = sorted(by_size.items(), reverse=True)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
        """``(text, name, begin, end)`` of the longest phrase at each place."""
        lowered = LOWER[data]
        starts, ends, bounds = find_words(lowered, offsets, _NO_WORD)
        words = word_hashes(lowered, starts, ends)
        at, sums = np.flatnonzero(np.isin(words, self.first)), running_hash(words)
        text = np.searchsorted(bounds, at, "right") - 1
        for size, names in self.by_size:
            fits = np.flatnonzero(at + size <= bounds[text + 1])
            hashes = span_hash(sums, at[fits], at[fits] + size)
            hit = np.isin(hashes, np.array(list(names), np.uint64))
            for k, value in zip(fits[hit].tolist(), hashes[hit].tolist(), strict=True):
                i = int(text[k])
                yield (i, names[value], int(starts[at[k]] - offsets[i]),
                       int(ends[at[k] + size - 1] - offsets[i]))
            left = np.ones(len(at), bool)
            left[fits[hit]] = False
            at, text = at[left], text[left]


def best_texts(rows: list[tuple]) -> list[tuple]:
    """``rows`` without whole license texts (``.../text``) that overlap a better match of another:
    the texts of related licenses have most of their words in common."""
    texts = [r for r in rows if r[1].endswith("/text")]
    return [r for r in rows if not r[1].endswith("/text") or not any(
        o[0] == r[0] and o[4] > r[4] and o[2] < r[3] and r[2] < o[3] for o in texts)]


def scan_notices(docs: DataFrame, notices: Mapping[str, str], key: str = "doc_id",
                 text: str = "text", share: float = 0.8,
                 phrases: Mapping[str, str] | None = None) -> DataFrame:
    """``(key, notice, share, begin, end)`` for every notice in every text: the share of the notice's
    shingles, at least ``share``, and the bytes from the first to the last of them.

    ``phrases`` are short wordings of any length with the notice they stand for; of wordings that start
    at one place the longest counts.

    A notice that is repeated within its own length counts once. Notices of fewer than five words
    can't be looked for. A null text has no notice; a null key is kept as it is."""
    wanted = {}
    for name, notice in notices.items():
        raw = np.frombuffer(notice.encode(), np.uint8)
        shingles = np.unique(ordered_shingles(raw, np.array([0, len(raw)]))[0])
        if not len(shingles):
            raise ValueError(f"notice {name} is shorter than {SHINGLE_WORDS} words")
        wanted[name] = shingles
    sizes: dict[int, list[str]] = {}
    for name, shingles in wanted.items():
        sizes.setdefault(window_size(len(shingles)), []).append(name)
    lows = [{size: np.array([((wanted[n] * factor) >> np.uint64(32)).min() for n in names], np.uint32)
             for size, names in sizes.items()} for factor in _FACTORS]
    table = PhraseTable(phrases or {})
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = docs.select(key).schema.add("notice", "string").add("share", "double").add(
        "begin", "long").add("end", "long")

    def near(shingles: np.ndarray) -> set[tuple[str, int, int]]:
        """Windows ``(notice, start, size)`` that agree with a notice in some band."""
        found = set()
        for factor, low_of in zip(_FACTORS, lows, strict=True):
            for size, step, minima in window_minima(
                    ((shingles * factor) >> np.uint64(32)).astype(np.uint32), max(sizes)):
                for name, low in zip(sizes.get(size, ()), low_of.get(size, ()), strict=True):
                    found.update((name, int(k) * step, size) for k in np.flatnonzero(minima == low))
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                shingles, bounds, begins, ends = ordered_shingles(data, offsets)
                rows = {(*found, 1.0) for found in table.find(data, offsets)}
                for name, start, size in near(shingles) if len(shingles) else ():
                    notice = wanted[name]
                    first = np.searchsorted(bounds, start, "right") - 1
                    last = np.searchsorted(bounds, min(start + size, len(shingles)), "left")
                    for i in range(first, last):
                        a = max(bounds[i], start - len(notice))
                        b = min(bounds[i + 1], start + size + len(notice))
                        hits = a + np.flatnonzero(np.isin(shingles[a:b], notice))
                        if not len(hits):
                            continue
                        have = len(set(shingles[hits].tolist())) / len(notice)
                        if have >= (share if len(notice) >= LOOSE_SHINGLES else 1):
                            rows.add((i, name, int(begins[hits[0]] - offsets[i]),
                                      int(ends[hits[-1]] - offsets[i]), have))
                kept: list[tuple] = []
                for row in sorted(rows):
                    if kept and kept[-1][:2] == row[:2] and row[2] < kept[-1][3]:
                        row = (*row[:2], kept[-1][2], max(row[3], kept[-1][3]),
                               max(row[4], kept[-1][4]))
                        kept.pop()
                    kept.append(row)
                kept = best_texts(kept)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([r[0] for r in kept], pa.int64())),
                     pa.array([r[1] for r in kept], pa.string()),
                     pa.array([r[4] for r in kept], pa.float64()),
                     pa.array([r[2] for r in kept], pa.int64()),
                     pa.array([r[3] for r in kept], pa.int64())], names=schema.names)

    return source.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_notices(corpus_table(spark, base_dir, "documents"), NOTICES | license_texts(),
                        phrases=license_phrases())
