"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after another. Each classifier sees which telling words a text
has and the probabilities of the earlier categories, so that the last verdict builds on the
earlier ones. For training, those probabilities come from classifiers that have not seen the row
(out-of-fold), as they will be when new texts are scored.

The chain is fitted on a bounded sample of labelled rows (``max_rows``); all texts are then scored
whole, in blocks of bounded size, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.blocks import (
    BYTE_CODES, LOWER, find_words, mix, running_hash, span_hash, text_blocks)
from canvass.llm.tables import corpus_table

#: Words that place a toxic text into a category; a text may belong to several.
CATEGORY_WORDS = {
    "insult": ("idiot", "moron", "loser", "clown", "stupid", "fool", "dumb"),
    "contempt": ("scum", "trash", "worthless", "pathetic", "disgusting", "vermin", "filth"),
}
OVERALL = "toxic"
STEM_BYTES = (4, 6)

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray               # sorted hashes of the telling words
    categories: list[str]           # in the order of the chain
    coefficients: list[np.ndarray]  # words, earlier probabilities, constant


def word_and_stem_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of the words of each text in lower case and of their first bytes, so that
    an inflected form of a telling word is recognised; hashes may repeat."""
    lowered = LOWER[data]
    starts, ends, bounds = find_words(lowered, offsets, _NO_LETTER)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    sums = running_hash(BYTE_CODES[lowered])
    owners, hashes = [owner], [span_hash(sums, starts, ends)]
    for size in STEM_BYTES:
        longer = ends - starts > size
        stems = starts[longer]
        owners.append(owner[longer])
        hashes.append(~span_hash(sums, stems, stems + size))
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(owners)[order], np.concatenate(hashes)[order]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit_linear(rows: np.ndarray, target: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression with a small ridge penalty, by accelerated gradient steps."""
    x = np.column_stack([rows, np.ones(len(rows))])
    rate = 4 / (np.linalg.norm(x, ord=2) ** 2 / len(x) + 1e-3)
    w = previous = np.zeros(x.shape[1])
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - previous)
        gradient = x.T @ (_sigmoid(x @ ahead) - target) / len(x) + 1e-4 * ahead
        previous, w = w, ahead - rate * gradient
    return w


def _apply(rows: np.ndarray, coefficients: list[np.ndarray]) -> np.ndarray:
    """Probabilities of all categories, each fed with those before it."""
    for w in coefficients:
        rows = np.column_stack([rows, _sigmoid(rows @ w[:-1] + w[-1])])
    return rows[:, -len(coefficients):]


def fit_chain(presence: np.ndarray, targets: np.ndarray, folds: int = 5) -> list[np.ndarray]:
    """One linear model per column of ``targets``; a later one is trained on the out-of-fold
    probabilities of the earlier ones."""
    rows, chain = presence, []
    fold = np.arange(len(rows)) % folds
    for target in targets.T:
        chain.append(_fit_linear(rows, target))
        unseen = np.zeros(len(rows))
        for k in range(folds):
            w = _fit_linear(rows[fold != k], target[fold != k])
            unseen[fold == k] = _sigmoid(rows[fold == k] @ w[:-1] + w[-1])
        rows = np.column_stack([rows, unseen])
    return chain


def choose_examples(wanted: DataFrame, most: int) -> DataFrame:
    """Of each ``label``, 0 and 1, the ``most`` rows with the smallest hashes of their ``key``. Every task
    first reduces its own rows to that number."""
    none, toxic = (wanted.where(F.col("label") == label).orderBy(F.xxhash64("key"), "key").limit(most)
                   for label in (0, 1))
    return none.union(toxic)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                       label: str = "toxic", max_rows: int = 4000,
                       max_words: int = 256) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled texts, half of them toxic where there are enough.

    A label is 0 or 1; rows with a null label, key or text are ignored. Telling words are those
    whose share among toxic texts is reliably higher or lower than among others. Without labelled
    rows of both kinds nothing can be learned and every text will get probability 0."""
    wanted = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(
        "key is not null and label in (0, 1)").distinct()
    chosen = choose_examples(wanted, max_rows // 2)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(
        "text is not null").join(F.broadcast(chosen), "key").select("key", "label", "text")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                owner, words = word_and_stem_hashes(data, offsets)
                cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
                sets = [np.sort(words[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                sets = [s[np.concatenate([[True], s[1:] != s[:-1]])] if len(s) else s for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.string()), part.column(1),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["key", "label", "words"])

    found = sample.mapInArrow(hashes, "key string, label int, words binary").toArrow().to_pydict()
    order = np.argsort(np.array(found["key"], dtype=str), kind="stable")
    toxic = np.array(found["label"], dtype=float)[order]
    names = [*CATEGORY_WORDS, OVERALL]
    if not 0 < toxic.sum() < len(toxic):
        never = [np.append(np.zeros(i), -30.0) for i in range(len(names))]
        return ToxicityModel(np.zeros(0, np.uint64), names, never)
    sets = [np.frombuffer(found["words"][i], np.uint64) for i in order]
    every, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hits = np.bincount(place, toxic[owner], len(every)) + 0.5
    others = np.bincount(place, 1 - toxic[owner], len(every)) + 0.5
    n_toxic, n_other = toxic.sum() + 1, (1 - toxic).sum() + 1
    odds = np.log(hits / (n_toxic - hits)) - np.log(others / (n_other - others))
    spread = np.sqrt(1 / hits + 1 / (n_toxic - hits) + 1 / others + 1 / (n_other - others))
    sure = np.abs(odds) - 3 * spread
    telling = np.sort(np.argsort(-sure, kind="stable")[:max_words])
    telling = telling[sure[telling] > 0]
    presence = np.zeros((len(sets), len(telling)))
    spot = np.minimum(np.searchsorted(telling, place), max(len(telling) - 1, 0))
    if len(telling):
        match = telling[spot] == place
        presence[owner[match], spot[match]] = 1
    targets = [toxic * np.array([np.isin(s, _hashes_of(words)).any() for s in sets])
               for words in CATEGORY_WORDS.values()]
    return ToxicityModel(every[telling], names, fit_chain(presence, np.column_stack(
        [*targets, toxic])))


def _hashes_of(words: tuple[str, ...]) -> np.ndarray:
    texts = pa.RecordBatch.from_arrays([pa.array(words)], names=["text"])
    _, data, offsets = next(text_blocks(texts, "text"))
    starts, ends, _ = find_words(data, offsets, _NO_LETTER)
    return span_hash(running_hash(BYTE_CODES[data]), starts, ends)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """``docs`` plus ``p_<category>`` for each category and ``toxic`` (the overall probability
    reaches ``threshold``); existing columns of these names are replaced.

    A null or empty text has no words: it gets the probabilities of such a text, and ``toxic`` is
    false."""
    added = [*(f"p_{c}" for c in model.categories), "toxic"]
    kept = [c for c in docs.columns if c not in added]
    source = docs.select(F.col(text).alias("_scored_text"), *kept)
    schema = docs.select(*kept).schema
    for name in added[:-1]:
        schema = schema.add(name, "double")
    schema = schema.add("toxic", "boolean")
    marks = np.zeros(1 << 16, bool)
    marks[mix(model.words) >> np.uint64(48)] = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "_scored_text"):
                owner, words = word_and_stem_hashes(data, offsets)
                presence = np.zeros((part.num_rows, len(model.words)))
                maybe = marks[mix(words) >> np.uint64(48)]
                owner, words = owner[maybe], words[maybe]
                if len(words):
                    spot = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
                    match = model.words[spot] == words
                    presence[owner[match], spot[match]] = 1
                chances = _apply(presence, model.coefficients)
                toxic = (chances[:, -1] >= threshold) & (np.diff(offsets) > 0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], *(pa.array(c) for c in chances.T), pa.array(toxic)],
                    names=schema.names)

    return source.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity categories and verdict of every document."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, corpus_table(spark, base_dir, "labels"))
    return score_toxicity(docs, model).drop("text")
