"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, as a Parquet table, and returns
documents with the same columns; the last returns token ids. :func:`run` applies all of them to the
``documents`` table of a folder, which also holds ``labels`` (to learn toxicity from) and
``benchmark`` (passages that must not be trained on).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.decontamination import measure_contamination
from canvass.llm.minhash_dedup import near_duplicates
from canvass.llm.sentencepiece_codec import MODEL_FILE, Vocabulary, encode_texts
from canvass.llm.suffix_dedup import remove_repeated_passages
from canvass.llm.tables import corpus_table, stored
from canvass.llm.toxicity import fit_toxicity_model, score_toxicity


def measured(docs: DataFrame, measure: Callable[[DataFrame], DataFrame], keep: str = "true") -> DataFrame:
    """``docs`` after ``measure``, rows for which ``keep`` holds, with the same columns. The measure sees only ids
    and texts under their names, so its results replace no other column."""
    hidden = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    found = measure(docs.withColumnsRenamed(hidden)).where(keep)
    return found.select(*[F.col(hidden.get(c, c)).alias(c) for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers do not reject."""
    model = fit_toxicity_model(docs, corpus_table(spark, sf_dir, "labels"))
    return measured(docs, lambda d: score_toxicity(d, model), "not toxic")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(
        *docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that occur anywhere else."""
    cut = measured(docs, remove_repeated_passages)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    benchmark = corpus_table(spark, sf_dir, "benchmark")
    return measured(docs, lambda d: measure_contamination(d, benchmark), "not contaminated")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encode_texts(docs.select("doc_id", "text"), vocabulary).drop("text")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", reject_contaminated),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
