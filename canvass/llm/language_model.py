"""Text scores of a log-bilinear language model with corpus-wide word counts.

The neural part predicts the class of the next token from the two before it. The most frequent words
are classes of their own; all others share classes by their last letters. Within a class, a word has
the share that its count in the whole training corpus gives it, so every possible word has a
probability and they sum to one.

* The model is trained in numpy by noise-contrastive estimation on the counts of all class triples of
  the training texts. There are at most ``CLASSES ** 3`` of them, however large the corpus.
* Word counts grow with the corpus. Frequent words, of which there can be at most
  ``FREQUENT_SHARE``, are counted in the tasks. All others are dealt out by word, so no word has many
  rows, and only sums per text come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.blocks import LOWER, find_words, group_sizes, mix, text_blocks, word_hashes
from canvass.llm.language_id import held_out
from canvass.llm.tables import corpus_table, stored

OWN_CLASS, ENDINGS = 47, 32
BEGIN = OWN_CLASS + ENDINGS
CLASSES = BEGIN + 1
FREQUENT_SHARE = 1 << 15
SMOOTHING = 0.1
PRIOR = 10.0
END_OF_TEXT = np.uint64(1)


@dataclass(frozen=True)
class Frequent:
    """Frequent words: sorted hashes, endings, training counts, and the class of those that have one of
    their own, else -1."""
    words: np.ndarray
    endings: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash, or -1."""
        spot = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[spot] == hashes, spot, -1)


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, endings, bounds)`` of the tokens of each text: its words and one end."""
    lowered = LOWER[data]
    starts, ends, words = find_words(lowered, offsets)
    bounds = words + np.arange(len(words))
    hashes = np.full(bounds[-1], END_OF_TEXT)
    endings = np.zeros(bounds[-1], np.int64)
    place = np.ones(bounds[-1], bool)
    place[bounds[1:] - 1] = False
    hashes[place] = word_hashes(lowered, starts, ends) | np.uint64(2)
    last = lowered[ends - 1].astype(np.uint64) * np.uint64(256) + lowered[np.maximum(ends - 2, starts)]
    endings[place] = (mix(last) % np.uint64(ENDINGS)).astype(np.int64)
    return hashes, endings, bounds


def classes_of(hashes: np.ndarray, endings: np.ndarray, frequent: Frequent) -> np.ndarray:
    spot = frequent.find(hashes)
    own = np.where(spot >= 0, frequent.classes[spot], -1)
    return np.where(own >= 0, own, OWN_CLASS + endings)


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``before * CLASSES + last`` of the two tokens in front of each token of a text."""
    last = np.concatenate([[BEGIN], classes[:-1]])
    last[bounds[:-1]] = BEGIN
    before = np.concatenate([[BEGIN], last[:-1]])
    before[bounds[:-1]] = BEGIN
    return before * CLASSES + last


def _sums(docs: DataFrame, count: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
          size: int) -> np.ndarray:
    """Sum of ``count(hashes, endings, bounds) -> positions`` over all texts, as ``size`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch, "text"):
                total += np.bincount(count(*tokens_of(data, offsets)), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["at", "n"])

    table = docs.select("text").mapInArrow(add, "at long, n long").groupBy("at").agg(
        F.sum("n").alias("n")).toArrow()
    result = np.zeros(size, np.int64)
    result[table["at"].to_numpy()] = table["n"].to_numpy()
    return result


def find_frequent_words(training: DataFrame) -> Frequent:
    """All words with at least two in ``FREQUENT_SHARE`` of the training tokens, and maybe some with
    at least one, with exact counts; the end of a text always is one of them.

    A task reports the words that reach the share within a block. What it leaves out of a word adds up
    to less than the share of all tokens."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch, "text"):
                hashes, endings, _ = tokens_of(data, offsets)
                order = np.argsort(hashes)
                hashes, endings = hashes[order], endings[order]
                first, sizes = group_sizes(hashes)
                often = sizes * FREQUENT_SHARE >= len(hashes)
                often[0] = True
                total = np.zeros(int(often.sum()), np.int64)
                total[0] = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first[often]].view(np.int64)), pa.array(endings[first[often]]),
                     pa.array(sizes[often]), pa.array(total)], names=["word", "ending", "n", "total"])

    reported = stored(training.select("text").mapInArrow(
        report, "word long, ending long, n long, total long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n"), F.sum("total").alias("total")),
        "frequent-words")
    total = reported.agg(F.sum("total")).first()[0] or 0
    table = reported.where((F.col("n") * FREQUENT_SHARE >= total) & (
        F.col("word") != int(END_OF_TEXT))).select("word", "ending").toArrow()
    words = np.append(table["word"].to_numpy().view(np.uint64), END_OF_TEXT)
    order = np.argsort(words)
    words, endings = words[order], np.append(table["ending"].to_numpy(), 0)[order]
    unknown = Frequent(words, endings, np.zeros(len(words), np.int64), np.full(len(words), -1))
    counts = _sums(training, lambda hashes, *_: unknown.find(hashes) + 1, len(words) + 1)[1:]
    classes = np.full(len(words), -1)
    top = np.lexsort((words, -counts))[:OWN_CLASS]
    classes[top] = np.arange(len(top))
    return Frequent(words, endings, counts, classes)


def train_log_bilinear(triples: np.ndarray, size: int = 16, steps: int = 400, noise: int = 64) -> np.ndarray:
    """Log10 probabilities ``(contexts, CLASSES)`` of a log-bilinear model, trained by noise-contrastive
    estimation on the counts of ``context * CLASSES + class``.

    Every step follows the gradient of all counts, and weighs the noise by its chances instead of drawing it.
    Weights are drawn to where they start with the force of ``PRIOR`` tokens, so a small corpus isn't learnt by heart."""
    rng = np.random.default_rng(11)
    counts = triples.reshape(-1, CLASSES)
    shares = counts.sum(0) + 0.5
    shares[BEGIN] = 1e-9
    shares /= shares.sum()
    counts = (counts / max(counts.sum(), 1)).astype(np.float32)
    weights = [w.astype(np.float32) for w in (
        rng.normal(0, 0.1, (CLASSES, size)), rng.normal(0, 0.1, (CLASSES, size)), np.eye(size) * 0.5, np.eye(size),
        np.log(shares))]
    vectors, outputs, far, near, bias = weights
    level = np.log(noise * shares).astype(np.float32)
    either = counts + counts.sum(1, keepdims=True) * np.exp(level)
    start, prior = [w.copy() for w in weights], np.float32(PRIOR / max(triples.sum(), 1))
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def expected() -> np.ndarray:
        return ((vectors @ far)[:, None] + vectors @ near).reshape(-1, size)

    for step in range(1, steps + 1 if triples.any() else 1):
        context = expected()
        real = 1 / (1 + np.exp(np.clip(level - bias - context @ outputs.T, -30, 30)))
        up = counts - either * real
        toward = (up @ outputs).reshape(CLASSES, CLASSES, size)
        before, last = toward.sum(1), toward.sum(0)
        change = [before @ far.T + last @ near.T, up.T @ context, vectors.T @ before, vectors.T @ last, up.sum(0)]
        speed = 0.05 * (1 - step / (steps + 1))
        for w, m, s, c, origin in zip(weights, means, squares, change, start, strict=True):
            c += prior * (origin - w)
            m += 0.1 * (c - m)
            s += 0.01 * (c * c - s)
            w += speed * m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-12)
    scores = expected() @ outputs.T + bias
    scores[:, BEGIN] = -np.inf
    top = scores.max(1, keepdims=True)
    scores -= top + np.log(np.exp(scores - top).sum(1, keepdims=True))
    return (scores / np.log(10)).astype(np.float32)


def _sums_of_rare_words(docs: DataFrame, frequent: Frequent) -> DataFrame:
    """For each ``row`` the sum of ``log10(count + SMOOTHING)`` over its rare words (``logs``), how many
    have a count (``known``) and how many there are (``tokens``); rows with an ``ending`` tell how many
    different rare words end so in the training texts (``words``)."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                hashes, endings, bounds = tokens_of(data, offsets)
                rare = np.flatnonzero(frequent.find(hashes) < 0)
                owner = np.searchsorted(bounds, rare, "right") - 1
                order = np.lexsort((hashes[rare], owner))
                owner, rare = owner[order], rare[order]
                word = hashes[rare]
                first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (
                    owner[1:] != owner[:-1])])) if len(word) else np.zeros(0, np.int64)
                uses = np.diff(np.append(first, len(word)))
                trained = part.column(2).to_numpy(zero_copy_only=False)[owner[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[first].view(np.int64)), part.column(0).take(pa.array(owner[first])),
                     pa.array((uses * 2 + trained) * ENDINGS + endings[rare[first]])],
                    names=["word", "row", "uses"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            size += batch.num_rows
            if size >= 1 << 19:
                rows = np.concatenate(held, axis=1)
                cut = int(np.searchsorted(rows[0], rows[0][-1], "left"))
                if cut:
                    yield total(rows[:, :cut])
                held, size = [rows[:, cut:]], rows.shape[1] - cut
        if size:
            yield total(np.concatenate(held, axis=1))

    def total(rows: np.ndarray) -> pa.RecordBatch:
        word, row, packed = rows
        uses, trained, ending = packed // ENDINGS // 2, packed // ENDINGS % 2, packed % ENDINGS
        first, sizes = group_sizes(word)
        count = np.add.reduceat(uses * trained, first)
        words = np.bincount(ending[first[count > 0]], minlength=ENDINGS)
        count = np.repeat(count, sizes)
        n, none = len(word), np.zeros(ENDINGS, np.int64)
        of_ending = np.arange(n + ENDINGS) >= n
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(row, none), mask=of_ending),
             pa.array(np.append(uses * np.log10(count + SMOOTHING), none)),
             pa.array(np.append(uses * (count > 0), none)), pa.array(np.append(uses, none)),
             pa.array(np.append(np.zeros(n, np.int64), np.arange(ENDINGS)), mask=~of_ending),
             pa.array(np.append(np.zeros(n, np.int64), words))],
            names=["row", "logs", "known", "tokens", "ending", "words"])

    rare = docs.select("row", "text", F.col("trained").cast("int").alias("trained")).mapInArrow(
        spread, "word long, row long, uses long")
    return rare.repartition("word").sortWithinPartitions("word").mapInArrow(
        weigh, "row long, logs double, known long, tokens long, ending long, words long").groupBy(
        "row", "ending").agg(*[F.sum(c).alias(c) for c in ("logs", "known", "tokens", "words")])


def score_texts(docs: DataFrame, trained: Column, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (log10 probability by counts alone) and ``score`` (by the model) of each row.

    The model learns from the rows for which ``trained`` is true. A null text is an empty one, with its
    end as the only token. Without training texts all counts are 0."""
    rows = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(trained, F.lit(False)).alias("trained"),
                       F.xxhash64(key, text).alias("row"))
    training = rows.where("trained")
    frequent = find_frequent_words(training)
    triples = _sums(training, lambda hashes, endings, bounds: (
        lambda c: _contexts(c, bounds) * CLASSES + c)(classes_of(hashes, endings, frequent)),
        CLASSES ** 3)
    chances = train_log_bilinear(triples)
    parts = stored(_sums_of_rare_words(rows, frequent), "rare-words")
    words = np.zeros(ENDINGS)
    for ending, n in parts.where("ending is not null").select("ending", "words").collect():
        words[ending] = n
    n_tokens, n_words = int(triples.sum()), int(words.sum() + (frequent.counts > 0).sum())
    per_class = np.bincount(np.arange(len(triples)) % CLASSES, triples, CLASSES)
    shared = frequent.classes < 0
    often = np.bincount(frequent.endings[shared & (frequent.counts > 0)], minlength=ENDINGS)
    sizes = np.zeros(CLASSES)
    sizes[OWN_CLASS:BEGIN] = np.log10(per_class[OWN_CLASS:BEGIN] + SMOOTHING * (words + often + 1))
    logs = np.log10(frequent.counts + SMOOTHING)
    floor = float(np.log10(n_tokens + SMOOTHING * (n_words + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                hashes, endings, bounds = tokens_of(data, offsets)
                spot, classes = frequent.find(hashes), classes_of(hashes, endings, frequent)
                found = spot >= 0
                counted = np.where(found, logs[spot], 0.0)
                model = chances[_contexts(classes, bounds), classes] - sizes[classes] + np.where(
                    classes >= OWN_CLASS, counted, 0.0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (
                    found & (frequent.counts[spot] > 0), ~found, counted, model)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(bounds)),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)),
                     pa.array(sums[2]), pa.array(sums[3].astype(np.float64))], names=schema.names)

    schema = rows.select(key, "row").schema
    for name in ("n_tokens", "often", "rare"):
        schema = schema.add(name, "long")
    schema = schema.add("counted", "double").add("model", "double")
    sums = parts.where("row is not null").select("row", "logs", "known", "tokens")
    # rows that repeat a key and its text share one sum, which then holds each of them
    share = F.when(F.col("tokens") > 0, F.col("rare") / F.col("tokens")).otherwise(F.lit(0.0))
    of_rare = F.coalesce(F.col("logs") * share, F.lit(0.0))
    return rows.select(key, "row", "text").mapInArrow(score, schema).join(sums, "row", "left").select(
        key, "n_tokens",
        (F.col("often") + F.coalesce(F.round(F.col("known") * share), F.lit(0)).cast("long"))
        .alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + of_rare - F.col("n_tokens") * F.lit(floor)).alias("base_score"),
        (F.col("model") + of_rare).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document; one fold of ten is held out of the training."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 10, 0)
    return score_texts(docs, ~out).select("doc_id", out.alias("held_out"), "n_tokens", "n_known",
                                          "train_tokens", "base_score", "score")
