"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

A document is the set of its five-word shingles. A signature needs one random order of the
shingles per coordinate; here two permutations make them all: the first scatters the shingles over
a circle, the second, shifted by one step per coordinate, ranks them. Documents that agree on a
whole band of coordinates are candidates. A pair with the wanted similarity is missed with a
probability below one in a million.

Candidates are linked only by the exact similarity of their full sets:

* Documents with equal sets are linked at once and one of them stands for all.
* Candidates that hang together are compared in one task, as a product of membership matrices. A
  large cluster is cut into blocks and every block meets every other, so that memory stays bounded.
  Only enough links to hold a component together leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from canvass.llm.blocks import (
    LOWER, find_words, mix, running_hash, span_hash, text_blocks, word_hashes)
from canvass.llm.tables import corpus_table, stored
from canvass.operators.graph import connected_components

SHINGLE_WORDS = 5
BANDS, ROWS_PER_BAND = 32, 6
CIRCLE = 1 << 20
BLOCK_MEMBERS = 512

_ranks = np.zeros(0, np.uint32)


def _shifted_ranks() -> np.ndarray:
    """Row ``x`` holds the ranks of place ``x`` under all shifts of the second permutation."""
    global _ranks
    if not len(_ranks):
        order = np.argsort(mix(np.arange(CIRCLE, dtype=np.uint64) + np.uint64(1)), kind="stable")
        circle = np.empty(CIRCLE, np.uint32)
        circle[order] = np.arange(CIRCLE, dtype=np.uint32)
        _ranks = np.concatenate([circle, circle[:BANDS * ROWS_PER_BAND]])
    return sliding_window_view(_ranks, BANDS * ROWS_PER_BAND)


def shingle_sets(data: np.ndarray, offsets: np.ndarray,
                 size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, bounds)``: the sorted distinct shingle hashes of text ``i`` are those from
    ``bounds[i]`` to ``bounds[i + 1]``. A text of fewer words is one shingle, one without words none."""
    lowered = LOWER[data]
    starts, ends, bounds = find_words(lowered, offsets)
    counts = np.diff(bounds)
    pieces = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), pieces)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + bounds[owner]
    sums = running_hash(word_hashes(lowered, starts, ends))
    shingles = span_hash(sums, first, np.minimum(first + size, bounds[owner + 1]))
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1))


def circulant_signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``(texts, coordinates)`` smallest ranks of each text's shingles."""
    ranks = _shifted_ranks()
    place = (mix(shingles) >> np.uint64(44)).astype(np.int64)
    smallest = np.full((len(bounds) - 1, ranks.shape[1]), CIRCLE, np.uint32)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for at in range(0, len(place), 4096):
        texts = owner[at:at + 4096]
        first = np.flatnonzero(np.concatenate([[True], texts[1:] != texts[:-1]]))
        low = np.minimum.reduceat(ranks[place[at:at + 4096]], first, axis=0)
        smallest[texts[first]] = np.minimum(smallest[texts[first]], low)
    return smallest


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """``(texts, BANDS)`` hashes of the coordinates of each band and its number."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS_PER_BAND)
    found = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for i in range(ROWS_PER_BAND):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return found


def _describe(docs: DataFrame) -> DataFrame:
    """``(id, n, content, bands)`` of each row: set size, hash of the whole set, band hashes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                shingles, bounds = shingle_sets(data, offsets)
                sizes = np.diff(bounds)
                content = span_hash(running_hash(shingles), bounds[:-1], bounds[1:])
                bands = band_hashes(circulant_signatures(shingles, bounds)).view(np.int64)
                some = np.flatnonzero(sizes > 0)
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(sizes > 0) * BANDS]).astype(np.int32),
                    pa.array(bands[some].ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(content.view(np.int64)), lists],
                    names=["id", "n", "content", "bands"])

    return docs.mapInArrow(describe, docs.select("id").schema.add("n", "long").add(
        "content", "long").add("bands", ArrayType(LongType())))


def linked_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one it is connected with by pairs of sets whose
    intersection has at least ``percent`` percent of their union."""
    sizes = np.array([len(s) for s in sets])
    member = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    member, values = member[order], values[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    shared = np.bincount(column)[column] > 1
    member, column = member[shared], column[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + 2048, 2048))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            rows = np.zeros((len(sets), 2048), np.float32)
            rows[member[a:b], column[a:b] % 2048] = 1
            common += rows @ rows.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common.astype(np.float64) >= percent * union.astype(np.float64)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label, len(sets)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _verified_links(docs: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect what belongs together among the members of each cluster."""
    blocks = clusters.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1),
                      lambda i: (i != F.col("own")) | (F.col("n_blocks") == 1))
    dealt = clusters.join(blocks, "component").withColumn("own", own).select(
        F.col("node").alias("id"), F.transform(others, lambda i: F.xxhash64(
            "component", F.least(i, "own"), F.greatest(i, "own"))).alias("groups"))
    members = docs.join(dealt, "id").select("id", "text", F.explode("groups").alias("group"))

    def compare(group: list[tuple[object, np.ndarray]]) -> tuple[list, list]:
        group.sort(key=lambda x: x[0])
        first = linked_members([s for _, s in group], percent)
        moved = np.flatnonzero(first != np.arange(len(group)))
        return [group[i][0] for i in moved], [group[first[i]][0] for i in moved]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, left, right = None, [], [], []
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                shingles, bounds = shingle_sets(data, offsets)
                for i, (name, key) in enumerate(zip(
                        part.column(0).to_pylist(), part.column(2).to_pylist(), strict=True)):
                    if key != current and group:
                        a, b = compare(group)
                        left += a
                        right += b
                        group = []
                    current = key
                    group.append((name, shingles[bounds[i]:bounds[i + 1]].copy()))
            yield pa.RecordBatch.from_arrays([pa.array(left, part.column(0).type), pa.array(
                right, part.column(0).type)], names=["a", "b"])
            left, right = [], []
        if group:
            a, b = compare(group)
            yield pa.RecordBatch.from_arrays([pa.array(a, part.column(0).type), pa.array(
                b, part.column(0).type)], names=["a", "b"])

    schema = docs.select(F.col("id").alias("a"), F.col("id").alias("b")).schema
    return members.repartition("group").sortWithinPartitions("group").mapInArrow(verify, schema)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` (the smallest key
    reachable over links, its own included) and ``kept`` (it is that key).

    Two documents are linked when their shingle sets overlap by at least ``percent`` percent of
    their union. Documents without words are linked with nothing. Rows that repeat a key with the
    same text get the same answer. A row with a null key can't be named as a member: it is its own
    component, with a null ``component_id``, and kept."""
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    described = stored(_describe(source), "near-duplicates")
    named = described.where("id is not null and n > 0")
    contents = named.groupBy("content", "n").agg(
        F.min("id").alias("first"), F.first("bands").alias("bands"))
    buckets = contents.select("first", F.explode("bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.min("first").alias("centre"), F.max("first").alias(
        "last")).where("centre < last").select("band", "centre")
    candidates = buckets.join(centres, "band").select("first", "centre")
    clusters = connected_components(candidates, "first", "centre")
    clusters = clusters.unionByName(clusters.select(
        F.col("component").alias("node"), "component").distinct())
    links = _verified_links(source, clusters, percent)
    components = connected_components(links, "a", "b")
    of_content = contents.select("content", "n", "first").join(
        components, F.col("first") == F.col("node"), "left").select(
        "content", "n", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return described.select("id", "n", "content").join(of_content, ["content", "n"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, at a similarity of 0.85."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"), percent=85)
