"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter trigrams. Each language of the training rows
is described by a few centroids, found by spherical k-means, so that a language with several
kinds of text is not squeezed into one average. A text gets the language of the centroid with the
highest cosine; a text farther from it than nearly all training texts is marked as rejected.

The model is fitted on a bounded sample of labelled rows (``max_rows``); every text is then
classified whole, in blocks of bounded size, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.blocks import text_blocks
from canvass.llm.tables import corpus_table

BUCKETS = 4096
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]        # of each centroid
    centroids: np.ndarray       # (n, BUCKETS), unit length
    weights: np.ndarray         # inverse document frequency of each bucket
    floors: np.ndarray          # lowest accepted cosine of each centroid


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``(texts, BUCKETS)`` counts of letter trigrams; all that is no letter counts as a space."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, BUCKETS), np.float32)
    letters = _LETTERS[data]
    code = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77)
            + letters[2:] * np.uint32(0xC2B2AE3D))
    code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
    text = np.repeat(np.arange(n), np.diff(offsets))
    whole = text[:-2] == text[2:]
    cells = text[:-2] * BUCKETS + code
    counts = np.bincount(cells[whole], minlength=n * BUCKETS)
    return counts.reshape(n, BUCKETS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * weights)


def _cluster(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of unit rows by spherical k-means; an empty cluster is left out."""
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(12):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.stack([rows[nearest == j].sum(0) for j in np.unique(nearest)]))
    return centres


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       max_rows: int = 2400, centroids_per_language: int = 4) -> LanguageModel:
    """Fit on at most ``max_rows`` rows with a text and a language, dealt evenly over the
    languages and chosen by a hash of the text. Rows with a null in either column are ignored;
    without any row the model knows no language."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang is not null and text is not null")
    key = F.xxhash64("text")
    n_languages = max(1, rows.agg(F.count_distinct("lang")).first()[0])
    ranked = rows.select("lang", key.alias("key")).distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
    chosen = ranked.where(F.col("rank") <= max(1, max_rows // n_languages)).drop("rank")
    sample = rows.withColumn("key", key).join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(
        ["lang", "key"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                counts = np.minimum(trigram_counts(data, offsets), 65535).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([c.tobytes() for c in counts], pa.binary())],
                    names=["lang", "counts"])

    found = sample.mapInArrow(count, "lang string, counts binary").toArrow().to_pydict()
    if not found["lang"]:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.ones(BUCKETS, np.float32),
                             np.zeros(0, np.float32))
    counts = np.stack([np.frombuffer(c, np.uint16) for c in found["counts"]]).astype(np.float32)
    names = np.array(found["lang"])
    order = np.lexsort((counts.sum(1), names))
    counts, names = counts[order], names[order]
    weights = np.log((1 + len(names)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors, rng = _weighted(counts, weights), np.random.default_rng(7)
    languages, centres, floors = [], [], []
    for name in np.unique(names):
        own = vectors[names == name]
        found_centres = _cluster(own, centroids_per_language, rng)
        best = (own @ found_centres.T).max(1)
        languages += [str(name)] * len(found_centres)
        centres.append(found_centres)
        floors += [float(np.quantile(best, 0.01)) * 0.5] * len(found_centres)
    return LanguageModel(languages, np.concatenate(centres), weights, np.array(floors))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text that is null or has no letter gets ``und``, score 0 and is rejected, as does every text
    when the model knows no language. Columns of ``docs`` outside ``keep`` are not read."""
    keep = [c for c in (keep or []) if c not in ("lang_pred", "score", "rejected")]
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = source.drop("_text").schema.add("lang_pred", "string").add("score", "double").add(
        "rejected", "boolean")
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "_text"):
                n = part.num_rows
                best, score = np.full(n, len(names) - 1), np.zeros(n)
                seen = np.concatenate([[0], np.cumsum(_LETTERS[data] != 32)])[offsets]
                lettered = np.diff(seen) > 0
                ascii_seen = np.concatenate([[0], np.cumsum(
                    (_LETTERS[data] != 32) & (data < 128))])[offsets]
                for i in np.flatnonzero(lettered & (np.diff(ascii_seen) == 0)):
                    raw = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                    lettered[i] = any(c.isalpha() for c in raw)
                if model.languages:
                    cosines = _weighted(trigram_counts(data, offsets),
                                        model.weights) @ model.centroids.T
                    best = np.where(lettered, cosines.argmax(1), best)
                    score = np.where(lettered, np.clip(cosines.max(1), 0, 1), 0.0)
                rejected = score < np.append(model.floors, 2.0)[best]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names[best], pa.string()),
                     pa.array(score.astype(np.float64)), pa.array(rejected)],
                    names=schema.names)

    return source.mapInArrow(predict, schema)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """True for rows whose key falls into ``fold``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; one fold of four is held out of the training."""
    docs = corpus_table(spark, base_dir, "documents").select(
        "doc_id", "text", "lang", held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    model = fit_language_model(docs.where("not held_out"))
    return predict_language(docs, model, keep=["doc_id", "held_out"])
