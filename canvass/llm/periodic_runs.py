"""Periodic runs in texts: stretches in which the same words come round again and again.

A run has a smallest period ``q`` (words ``q`` apart are equal), is at least ``exponent`` periods and
``min_length`` words long, and no neighbouring word extends it. Loops of generated or broken text look
like this, whatever they repeat.

Runs are found by pattern matching inside the text. Blocks of ``m`` words start at regular places, with
``m`` at powers of two and halfway between them; each is looked up in the window of ``m`` words behind
its start. Its occurrences there form a progression whose step is the period of the text around them.
The next occurrence is a range successor: the smallest position behind the block among the neighbours
in the suffix array that share the whole block, read from a wavelet matrix. Every run of period ``q``
holds a block of ``q`` to ``4 / 3 q`` or ``3 / 2 q`` words, so each run is found.

Only stretches that can hold a run are indexed: those covered by strings of words that occur twice in
their text. Hashes choose these stretches; runs are found on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from canvass.llm.blocks import IS_SPACE, find_words, running_hash, span_hash, spread, text_blocks, word_hashes

RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))


class WaveletMatrix:
    """Order queries on ranges of an array of numbers from 0 on."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            one = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~one)])
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate([values[~one], values[one]])

    def count_below(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range ``[left, right)`` are below ``limit``."""
        count = np.zeros(len(left), np.int64)
        for bit, zeros, n_zeros in self.levels:
            one = (limit >> bit & 1).astype(bool)
            a, b = zeros[left], zeros[right]
            count += np.where(one, b - a, 0)
            left, right = np.where(one, n_zeros + left - a, a), np.where(one, n_zeros + right - b, b)
        return count

    def nth_smallest(self, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones in each range ``[left, right)``."""
        value = np.zeros(len(left), np.int64)
        for bit, zeros, n_zeros in self.levels:
            a, b = zeros[left], zeros[right]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            value |= one.astype(np.int64) << bit
            left, right = np.where(one, n_zeros + left - a, a), np.where(one, n_zeros + right - b, b)
        return value


class RepeatIndex:
    """Suffix array of a sequence, with the names of all its strings of 1, 2, 4, ... words: strings are
    equal if their names are. The sequence ends with a word that occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        name = np.unique(words, return_inverse=True)[1].astype(np.int32)
        self.names = [name]
        while name.max() + 1 < self.size:
            width = 1 << len(self.names) - 1
            key = name.astype(np.int64) * (self.size + 1)
            key[:-width] += name[width:] + 1
            order = np.argsort(key)
            ordered = key[order]
            name = np.empty(self.size, np.int32)
            name[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
            self.names.append(name)
        self.suffixes = np.empty(self.size, np.int64)
        self.suffixes[name] = np.arange(self.size)

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from two different positions on."""
        start = a
        for level in reversed(range(len(self.names))):
            equal = (self.names[level][a] == self.names[level][b]).astype(np.int64) << level
            a, b = a + equal, b + equal
        return a - start

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words just before two positions ``a < b``."""
        start = a
        for level in reversed(range(len(self.names))):
            width, name = 1 << level, self.names[level]
            equal = (a >= width) & (name[np.maximum(a - width, 0)] == name[np.maximum(b - width, 0)])
            a, b = a - equal * width, b - equal * width
        return start - a


def block_sizes(longest: int, min_length: int, exponent: int) -> Iterator[tuple[int, int, int]]:
    """``(shorter, size, step)``: blocks of ``size`` words, one at every ``step``, that find all runs with
    periods above ``shorter`` and up to ``size``."""
    kink = max(1, min_length // exponent)
    shorter = 0
    for size, larger in pairwise([1, *(s << k for k in range(60) for s in (2, 3))]):
        if larger <= kink:
            continue
        if exponent * (shorter + 1) > longest:
            return
        periods = {min(max(q, shorter + 1), size) for q in (1, kink, kink + 1, size)}
        yield shorter, size, min(max(min_length, exponent * q) - q for q in periods) - size + 1
        shorter = size


def find_runs(words: np.ndarray, longest: int, min_length: int, exponent: int) -> tuple[np.ndarray, ...]:
    """``(starts, lengths, periods)`` of the runs in a sequence of word numbers, in which no run is longer
    than ``longest`` and the last word occurs nowhere else."""
    index = RepeatIndex(words)
    shared = index.common_after(index.suffixes[1:], index.suffixes[:-1])
    rank = np.empty(index.size, np.int64)
    rank[index.suffixes] = np.arange(index.size)
    queries = [np.zeros((0, 5), np.int64)]
    for shorter, size, step in block_sizes(longest, min_length, exponent):
        block = np.arange(0, index.size, step)
        edges = np.flatnonzero(np.concatenate([[True], shared < size, [True]]))
        group = np.searchsorted(edges, rank[block], "right")
        left, right = edges[group - 1], edges[group]
        queries.append(np.column_stack([block, left, right, np.full(len(block), shorter),
                                        np.full(len(block), size)])[right - left > 1])
    at, left, right, shorter, size = np.concatenate(queries).T
    matrix = WaveletMatrix(index.suffixes)
    passed = matrix.count_below(left, right, at + 1)
    some = passed < right - left
    at, shorter, size = at[some], shorter[some], size[some]
    period = matrix.nth_smallest(left[some], right[some], passed[some]) - at
    near = (period > shorter) & (period <= size)
    at, period = at[near], period[near]
    start = at - index.common_before(at, at + period)
    length = at + period + index.common_after(at, at + period) - start
    found = np.column_stack([start, length, period])[length >= np.maximum(min_length, exponent * period)]
    return tuple(np.unique(found, axis=0).T)


def repeated_stretches(codes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, ends)`` of the stretches of words covered by ``width``-word strings that occur twice in
    the same text. ``codes`` are hashes of the words, those of text ``i`` between its ``bounds``."""
    none = np.zeros(0, np.int64)
    if len(codes) <= width:
        return none, none
    sums = running_hash(codes)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = np.flatnonzero(text[:len(codes) - width + 1] == text[width - 1:])
    hashes = span_hash(sums, first, first + width)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    same &= text[first[order[1:]]] == text[first[order[:-1]]]
    change = np.zeros(len(codes) + 1, np.int64)
    repeated = np.zeros(len(first), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    np.add.at(change, first[repeated], 1)
    np.add.at(change, first[repeated] + width, -1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    starts = np.flatnonzero(covered[1:] & ~covered[:-1])
    ends = np.flatnonzero(covered[:-1] & ~covered[1:])
    # neighbouring texts may both be covered where they meet
    cuts = np.unique(bounds[covered[bounds] & covered[bounds + 1]])
    return np.union1d(starts, cuts), np.union1d(ends, cuts)


def runs_of_texts(data: np.ndarray, words: tuple[np.ndarray, np.ndarray, np.ndarray], min_length: int,
                  exponent: int) -> tuple[np.ndarray, ...]:
    """``(first words, lengths, periods)`` of all runs in a block of texts, in order."""
    starts, ends, bounds = words
    first, past = repeated_stretches(word_hashes(data, starts, ends), bounds,
                                     min_length - min_length // exponent)
    if not len(first):
        return first, first, first
    inside = spread(first, past - first)
    sizes = ends[inside] - starts[inside]
    text = pa.Array.from_buffers(pa.large_binary(), len(inside), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])),
        pa.py_buffer(data[spread(starts[inside], sizes)])])
    numbers = text.dictionary_encode().indices.to_numpy().astype(np.int64)
    # a word of its own behind each stretch keeps runs within it
    edge = np.cumsum(past - first)
    sequence = np.insert(numbers, edge, len(numbers) + np.arange(len(edge)))
    place = np.insert(inside, edge, past)
    found, lengths, periods = find_runs(sequence, int((past - first).max()), min_length, exponent)
    return place[found], lengths, periods


def collapse_runs(data: np.ndarray, offsets: np.ndarray, words: tuple[np.ndarray, np.ndarray, np.ndarray],
                  dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of the words that are not dropped, with one space between words."""
    starts, ends, bounds = words
    left = np.flatnonzero(~dropped)
    kept = ~IS_SPACE[data]
    if dropped.any():
        kept[spread(starts[dropped], ends[dropped] - starts[dropped])] = False
    text = np.searchsorted(bounds, left, "right")
    spaces = ends[left[:-1][text[1:] == text[:-1]]]
    out = data.copy()
    out[spaces], kept[spaces] = ord(" "), True
    return out[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def find_periodic_runs(docs: DataFrame, text: str = "text", min_length: int = 24, exponent: int = 3,
                       runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` plus two columns, which replace existing ones of these names:

    * ``runs``: start (the number of its first word, from 0), length and period of every run of at least
      ``exponent`` periods (3 or more) and ``min_length`` words, by start and period;
    * ``collapsed``: the words of the text with one space between them, without those that repeat the first
      period of a run.

    Words are separated by ASCII white space. A null or empty text has no runs and an empty collapsed
    text."""
    if exponent < 3:
        raise ValueError("runs of fewer than three periods are not found")
    names = [c for c in docs.columns if c not in (runs, collapsed)]
    source = docs.select(*names, F.col(text).alias("_searched_text"))
    schema = docs.select(*names).schema.add(runs, RUNS).add(collapsed, "string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "_searched_text"):
                words = find_words(data, offsets)
                first, lengths, periods = runs_of_texts(data, words, min_length, exponent)
                bounds = words[2]
                order = np.lexsort((periods, first))
                first, lengths, periods = first[order], lengths[order], periods[order]
                change = np.zeros(len(words[0]) + 1, np.int64)
                np.add.at(change, first + periods, 1)
                np.add.at(change, first + lengths, -1)
                kept, ends = collapse_runs(data, offsets, words, np.cumsum(change[:-1]) > 0)
                owner = np.searchsorted(bounds, first, "right") - 1
                found = pa.StructArray.from_arrays(
                    [pa.array(first - bounds[owner]), pa.array(lengths), pa.array(periods)],
                    names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:-1],
                    pa.ListArray.from_arrays(np.searchsorted(first, bounds).astype(np.int32), found),
                    pa.Array.from_buffers(pa.large_string(), part.num_rows, [
                        None, pa.py_buffer(ends), pa.py_buffer(kept)]).cast(pa.string())],
                    names=[*names, runs, collapsed])

    return source.mapInArrow(search, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """One line for each document of :func:`find_periodic_runs`: the number of its runs, the one that repeats
    most often, and digests of all runs and of the collapsed text."""
    # exact comparison of length / period
    leading = F.expr("""array_sort(runs, (a, b) -> case
        when a.length * b.period > b.length * a.period then -1
        when a.length * b.period < b.length * a.period then 1
        when (a.start, a.period) < (b.start, b.period) then -1 else 1 end)""").getItem(0)
    listed = F.expr("""array_join(transform(runs, r -> concat(
        r.start, ',', r.length, ',', r.period, '\n')), '')""")
    top = found.withColumn("_top", F.when(F.size("runs") > 0, leading))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
