import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from canvass.llm import suffix_dedup
from canvass.llm.suffix_dedup import (
    common_prefixes, remove_repeated_passages, repeated_starts, sort_suffixes)
from tests.llm.texts import documents, prose


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    for text in raw:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        yield len(text), sum(gone), runs, hashlib.sha256(left).hexdigest()


def test_removal_matches_brute_force(spark):
    shared, line = prose(1, 60), "A line that one text has again and again, é.\n"
    texts = [prose(2, 50) + shared + prose(3, 20), shared[30:] + prose(4, 10), prose(5, 300), None, "",
             "short", line * 12, "é" * 300, "ab" * 2000, shared, shared, prose(6, 4000) + shared[:230],
             prose(7, 40) + "\0" + shared[100:310]]
    got = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == list(
        brute_force(texts, 200))
    assert got[3].text is None and got[9].text == "" and got[5].text == "short"
    assert [r.kept for r in got[:2]] == ["s0", "s1"]


def test_no_task_compares_all_texts_around_a_common_footer(spark, monkeypatch):
    compared, match = [], suffix_dedup._match_runs

    def watched(pieces, length):
        compared.append(pieces.groupBy("anchor").agg(F.sum("starts").alias("n")).agg(F.max("n")).first()[0])
        return match(pieces, length)

    monkeypatch.setattr(suffix_dedup, "BLOCK_STARTS", 500)
    monkeypatch.setattr(suffix_dedup, "_match_runs", watched)
    short, long = prose(20, 60)[:180], prose(21, 90)[:260]
    texts = [f"{prose(100 + i, 30)}{short if i % 2 else long}{prose(200 + i, 30)}" for i in range(60)]
    texts += [texts[0], texts[1], "ab" * 900, short * 3]
    got = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == list(
        brute_force(texts, 200))
    assert max(n or 0 for n in compared) <= 500


def test_repeated_rows_and_no_rows(spark):
    text = prose(8, 60)
    docs = spark.createDataFrame([(1, text), (1, text), (None, prose(9, 60))], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == {(1, len(text)), (None, 0)}
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_two_stage_order_is_the_order_of_suffixes():
    rng = np.random.default_rng(3)
    for alphabet in (1, 2, 4, 200):
        data = rng.integers(0, alphabet, 400).astype(np.uint8)
        raw, everything = data.tobytes(), np.ones(400, bool)
        order = sort_suffixes(data, everything, 400)
        assert order.tolist() == sorted(range(400), key=lambda i: raw[i:]) or alphabet == 1
        keys = [raw[i:].ljust(800, b"\0") for i in order]
        shared = common_prefixes(data, order, 400)
        assert all(a[:n] == b[:n] for a, b, n in zip(keys, keys[1:], shared[1:], strict=False))


def test_repeated_starts_only_compares_wanted_ones():
    data = np.frombuffer(b"abcdeXabcdeYabcde", np.uint8)
    wanted = np.zeros(len(data), bool)
    wanted[[0, 6]] = True
    assert np.flatnonzero(repeated_starts(data, wanted, 5)).tolist() == [0, 6]
