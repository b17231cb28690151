import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from canvass.llm.language_model import BEGIN, CLASSES, score_texts, train_log_bilinear
from tests.llm.texts import GERMAN, documents, prose


def test_counts_and_base_scores(spark):
    texts = [prose(i, 40 + i, GERMAN if i % 2 else ["the", "of", "and", "with"]) for i in range(60)] + [
        None, "", "\n", prose(0, 40), prose(99, 5000)]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 5 for t in own)
    total = sum(counts.values())
    got = score_texts(documents(spark, texts), F.col("doc_id") % 5 != 0).orderBy("doc_id").collect()
    level = math.log10(total + 0.1 * (len(counts) + 1))
    for r, own in zip(got, tokens, strict=True):
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10(counts[t] + 0.1) - level for t in own),
                            rel_tol=1e-9, abs_tol=1e-9)
    unseen = [r for r in got if r.doc_id % 5 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_repeated_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a c")], "doc_id long, text string")
    got = score_texts(docs, F.lit(True)).orderBy("doc_id").collect()
    assert got[0] == got[1] and got[0].train_tokens == 9
    blank = score_texts(docs, F.lit(False)).first()
    assert blank.n_known == blank.train_tokens == 0 and math.isfinite(blank.score)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_chances_sum_to_one_and_follow_the_context():
    triples = np.zeros(CLASSES ** 3, np.int64)
    for a in range(10):
        triples[(BEGIN * CLASSES + a) * CLASSES + (a + 1) % 10] = 50
    chances = train_log_bilinear(triples)
    assert np.allclose((10.0 ** chances).sum(1), 1, atol=1e-4)
    assert [int(chances[BEGIN * CLASSES + a].argmax()) for a in range(10)] == [
        (a + 1) % 10 for a in range(10)]


def test_every_count_shapes_the_model():
    triples = np.zeros(CLASSES ** 3, np.int64)
    triples[(50 * CLASSES + 50) * CLASSES + 50] = 10 ** 8
    for a in range(10):
        triples[(a * CLASSES + a) * CLASSES + (a + 1) % 10] = 1000
    chances = train_log_bilinear(triples)
    assert [int(chances[a * CLASSES + a].argmax()) for a in range(10)] == [(a + 1) % 10 for a in range(10)]
