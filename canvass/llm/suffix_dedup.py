"""Removal of passages that occur more than once in a corpus, found with suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is removed.
Sorting all suffixes of a corpus at once can't be dealt out, so equal strings are first brought
together:

1. Each start of a ``length``-byte string is filed under the smallest hash of the
   ``length // 2``-byte strings inside it. Equal strings get equal hashes, and neighbouring
   starts mostly share one, so a text becomes a short list of runs.
2. Runs whose hash occurs once can't repeat and are left. Of equal runs one stands for all.
3. Tasks receive the texts of the remaining runs of a hash together, sort their suffixes in two
   stages and compare neighbours. The answer goes back to every place of the run.
4. Very many runs can share a hash, as around a short footer that stands in much of the corpus.
   Their starts are dealt out again by two hashes of the whole ``length``-byte string, so that no
   task has to hold such a group.

Nothing is sampled or capped: the hashes only decide which strings meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.blocks import (
    BYTE_CODES, find_runs_of_minimum, mix, running_hash, span_hash, text_blocks)
from canvass.llm.tables import corpus_table, stored

#: Starts that a task compares at once; a hash with more of them is crowded.
BLOCK_STARTS = 1 << 18
BATCH_STRINGS = 1 << 15
_OTHER_CODES = mix(BYTE_CODES)


def smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """For each suffix of ``data``, whether it is smaller than the next shorter one."""
    rise = np.zeros(len(data), np.int8)
    rise[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1])
    rise[-1] = -1
    place = np.where(rise != 0, np.arange(len(data)), len(data) - 1)
    return rise[np.minimum.accumulate(place[::-1])[::-1]] > 0


def sort_suffixes(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` suffixes of ``data`` (a mask) and the few needed to place them, in the order
    of their first ``depth`` bytes.

    Two stages: suffixes smaller than their successors are sorted directly. The others follow
    from a scan of the buckets by first byte: whoever precedes a suffix in the text, and is larger
    than it, comes next in the bucket of its own first byte."""
    ascending = smaller_than_successor(data)
    needed = wanted.copy()
    while True:  # a larger suffix is placed by its successor, which then is needed too
        more = np.flatnonzero(needed[:-1] & ~ascending[:-1] & ~needed[1:]) + 1
        if not len(more):
            break
        needed[more] = True
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    direct = np.flatnonzero(needed & ascending)
    keys = np.ascontiguousarray(sliding_window_view(padded, depth)[direct]).view(f"S{depth}")[:, 0]
    direct = direct[np.argsort(keys, kind="stable")]
    del keys
    edges = np.searchsorted(data[direct], np.arange(257))
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[-1]:
        placed[data[-1]].append(np.array([len(data) - 1]))
    ordered = []
    for byte in range(256):
        levels = [np.concatenate(placed[byte])] if placed[byte] else []
        while levels and len(levels[-1]):  # runs of one byte place each other
            before = levels[-1] - 1
            before = before[before >= 0]
            levels.append(before[(data[before] == byte) & needed[before] & ~ascending[before]])
        bucket = np.concatenate([*levels, direct[edges[byte]:edges[byte + 1]]]).astype(np.int64)
        if not len(bucket):
            continue
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & ~ascending[before] & (data[before] > byte)]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        cuts = np.searchsorted(np.sort(first), np.arange(257))
        for other in np.unique(first):
            placed[other].append(before[cuts[other]:cuts[other + 1]])
    return np.concatenate(ordered) if ordered else np.zeros(0, np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it, at most ``depth``."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    windows, shared = sliding_window_view(padded, depth), np.zeros(len(order), np.int64)
    for at in range(1, len(order), 1 << 15):
        rows = windows[order[at - 1:at + (1 << 15)]]
        same = rows[1:] == rows[:-1]
        shared[at:at + len(same)] = np.where(same.all(1), depth, same.argmin(1))
    return shared


def repeated_starts(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Mask of the ``wanted`` starts whose next ``depth`` bytes also follow another of them."""
    order = sort_suffixes(data, wanted, depth)
    order = order[wanted[order]]
    twin = common_prefixes(data, order, depth) >= depth
    twin[:-1] |= twin[1:]
    found = np.zeros(len(data), bool)
    found[order[twin]] = True
    return found


def _runs(docs: DataFrame, text: str, length: int) -> DataFrame:
    """Runs of starts that share their smallest inner hash: ``anchor``, ``run`` (hash of the whole
    run), ``start``, ``starts`` and ``weight`` (2 if the run may repeat within itself)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, text):
                sums = running_hash(BYTE_CODES[data])
                owner, start, count, anchor, twice = find_runs_of_minimum(
                    sums, offsets, length, length // 2)
                if not len(owner):
                    continue
                run = span_hash(sums, start, start + count - 1 + length)
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index("_key")).take(pa.array(owner)),
                     pa.array((start - offsets[owner]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)),
                     pa.array(run.view(np.int64)), pa.array((1 + twice).astype(np.int32))],
                    names=["_key", "start", "starts", "anchor", "run", "weight"])

    return docs.select("_key", text).mapInArrow(
        find, "_key long, start int, starts int, anchor long, run long, weight int")


def _struct_lists(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """``(lengths, fields)`` of a column of lists of structs; a null list is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    items = column.flatten()
    return lengths.astype(np.int64), {
        field.name: items.field(i).to_numpy(zero_copy_only=False) if items.offset == 0
        else pc.struct_field(items, field.name).to_numpy(zero_copy_only=False)
        for i, field in enumerate(items.type)}


def _texts_of_runs(docs: DataFrame, runs: DataFrame, text: str, length: int) -> DataFrame:
    """The bytes of each distinct run, cut from the text that stands for it."""
    wanted = runs.groupBy("place._key").agg(F.collect_list(F.struct(
        F.col("place.start").alias("start"), "starts", "anchor", "run", "copies",
        "crowded")).alias("_runs"))
    found = docs.join(wanted, "_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, text):
                lengths, runs_of = _struct_lists(part.column(part.num_columns - 1))
                begin = np.repeat(offsets[:-1], lengths) + runs_of["start"]
                end = begin + runs_of["starts"] - 1 + length
                raw = data.tobytes()
                pieces = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(runs_of[c]) for c in ("anchor", "run", "starts", "copies", "crowded")),
                     pa.array(pieces, pa.binary())],
                    names=["anchor", "run", "starts", "copies", "crowded", "piece"])

    return found.mapInArrow(
        cut, "anchor long, run long, starts int, copies long, crowded boolean, piece binary")


def _repeated_in_group(pieces: list[bytes], starts: np.ndarray, length: int) -> list[np.ndarray]:
    """Mask of repeated starts for each piece."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    begin = np.cumsum([0, *map(len, pieces)])[:-1]
    steps = np.zeros(len(data) + 1, np.int32)
    np.add.at(steps, begin, 1)
    np.add.at(steps, begin + starts, -1)
    found = repeated_starts(data, np.cumsum(steps[:-1]) > 0, length)
    return [found[b:b + n] for b, n in zip(begin, starts, strict=True)]


def _match_runs(pieces: DataFrame, length: int) -> DataFrame:
    """``(run, first, past)``: ranges of starts in a run that are repeated. Runs of one anchor are
    compared together, so an anchor must not have more starts than a block."""

    def solve(rows: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
        starts = np.array([r[2] for r in rows])
        masks = [np.full(n, copies > 1) for _, _, n, copies, _ in rows]
        anchors = np.array([r[0] for r in rows])
        single = np.ones(len(rows), bool)
        single[1:] &= anchors[1:] != anchors[:-1]
        single[:-1] &= anchors[1:] != anchors[:-1]
        open_rows = np.flatnonzero(~single | np.array([r[3] == 1 for r in rows]))
        if len(open_rows):
            for row, mask in zip(open_rows, _repeated_in_group(
                    [rows[k][4] for k in open_rows], starts[open_rows], length), strict=True):
                masks[row] = masks[row] | mask
        flags = np.concatenate([np.append(m, False) for m in masks])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], flags]).astype(np.int8)))
        first, past = edges[::2], edges[1::2]
        base = np.cumsum([0, *(starts + 1)])
        owner = np.searchsorted(base, first, "right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r[1] for r in rows])[owner]),
             pa.array((first - base[owner]).astype(np.int32)),
             pa.array((past - base[owner]).astype(np.int32))], names=["run", "first", "past"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BLOCK_STARTS and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += row[2]
        if rows:
            yield solve(rows)

    columns = pieces.select("anchor", "run", "starts", "copies", "piece")
    return columns.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        match, "run long, first int, past int")


def _match_crowded_runs(pieces: DataFrame, length: int) -> DataFrame:
    """The same ranges as :func:`_match_runs`, for anchors with any number of runs: strings are
    counted one by one, by 128 bits of hash."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "piece"):
                sums = [running_hash(codes[data]) for codes in (BYTE_CODES, _OTHER_CODES)]
                bounds = np.cumsum([0, *(np.diff(offsets) - length + 1)])
                for begin in range(0, bounds[-1], BATCH_STRINGS):
                    string = np.arange(begin, min(begin + BATCH_STRINGS, bounds[-1]))
                    owner = np.searchsorted(bounds, string, "right") - 1
                    at = string - bounds[owner]
                    start = offsets[owner] + at
                    low, high = (span_hash(x, start, start + length).view(np.int64) for x in sums)
                    run, copies = (part.column(i).take(pa.array(owner)) for i in (0, 1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(low), pa.array(high), run, copies, pa.array(at.astype(np.int32))],
                        names=["low", "high", "run", "copies", "at"])

    strings = pieces.select("run", "copies", "piece").mapInArrow(
        spell, "low long, high long, run long, copies long, at int")
    repeated = stored(strings.groupBy("low", "high").agg(F.sum("copies").alias("n")).where(
        "n > 1").select("low", "high"), "repeated-strings")
    places = strings.join(repeated, ["low", "high"]).select("run", "at")
    stretch = F.col("at") - F.row_number().over(Window.partitionBy("run").orderBy("at"))
    return places.withColumn("stretch", stretch).groupBy("run", "stretch").agg(
        F.min("at").alias("first"), (F.max("at") + 1).alias("past")).select("run", "first", "past")


def find_repeated_passages(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with ``_key`` (a hash of the row's text and its first column) and ``_spans``: the
    byte ranges covered by repeated strings of ``length`` bytes, unordered and overlapping."""
    keyed = docs.withColumn("_key", F.xxhash64(text, docs.columns[0]))
    runs = _runs(keyed, text, length)
    shared = runs.groupBy("anchor").agg(
        F.sum("weight").alias("n"), (F.sum("starts") > BLOCK_STARTS).alias("crowded")).where(
        "n > 1").select("anchor", "crowded")
    candidates = stored(runs.join(shared, "anchor"), "repeated-runs")
    distinct = candidates.groupBy("run").agg(
        F.first("anchor").alias("anchor"), F.first("starts").alias("starts"),
        F.first("crowded").alias("crowded"), F.count("*").alias("copies"), F.min(F.struct("_key", "start")).alias("place"))
    pieces = stored(_texts_of_runs(keyed, distinct, text, length), "run-texts")
    repeated = _match_runs(pieces.where("not crowded"), length).union(
        _match_crowded_runs(pieces.where("crowded"), length))
    spans = candidates.select("_key", "start", "run").join(repeated, "run").groupBy("_key").agg(
        F.collect_list(F.struct((F.col("start") + F.col("first")).alias("begin"), (
            F.col("start") + F.col("past") - 1 + length).alias("end"))).alias("_spans"))
    return keyed.join(spans, "_key", "left")


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``docs`` without the bytes of repeated passages in ``text``, plus ``n_bytes`` (before),
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the remaining bytes).

    Passages never cross documents. A null text counts as empty and stays null. Where a removal
    splits a UTF-8 character, the text loses the rest of that character; ``kept_sha256`` is of the
    exact bytes. Existing columns with the added names are replaced."""
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.select(*[c for c in docs.columns if c not in (*added, "_key", "_spans")])
    found = find_repeated_passages(docs, text, length)
    names, schema = docs.columns, docs.schema
    for name in added[:3]:
        schema = schema.add(name, "long")
    schema = schema.add("kept_sha256", "string")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, text):
                lengths, span = _struct_lists(part.column(part.schema.get_field_index("_spans")))
                cuts, raw = np.cumsum([0, *lengths]), data.tobytes()
                nulls = part.column(part.schema.get_field_index(text)).is_null().to_pylist()
                texts, removed, spans, digests = [], [], [], []
                for i in range(part.num_rows):
                    body = raw[offsets[i]:offsets[i + 1]]
                    gone = parts = 0
                    if lengths[i]:
                        steps = np.zeros(len(body) + 1, np.int32)
                        np.add.at(steps, span["begin"][cuts[i]:cuts[i + 1]], 1)
                        np.add.at(steps, span["end"][cuts[i]:cuts[i + 1]], -1)
                        covered = np.cumsum(steps[:-1]) > 0
                        gone = int(covered.sum())
                        parts = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                        body = np.frombuffer(body, np.uint8)[~covered].tobytes()
                    texts.append(None if nulls[i] else body.decode("utf-8", "ignore"))
                    removed.append(gone)
                    spans.append(parts)
                    digests.append(hashlib.sha256(body).hexdigest())
                columns = {n: part.column(part.schema.get_field_index(n)) for n in names}
                columns[text] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*columns.values(), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                    names=[*names, *added])

    return found.mapInArrow(remove, schema)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what is left."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).drop("text")
