import re

import numpy as np

from canvass.llm.minhash_dedup import linked_members, near_duplicates
from tests.llm.texts import documents, prose


def brute_force(texts, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return [(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, label, strict=True))]


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place] = f"changed{place}"
    return " ".join(words)


def test_components_match_brute_force(spark):
    base = prose(1, 200)
    texts = [prose(2, 90), base, edited(base, 50), edited(base, 50, 120), edited(base, 10, 60, 150),
             base.upper(), edited(base, *range(0, 200, 9)), None, "", "  \n", "two words", "Two  words",
             "two", prose(2, 90) + " more", prose(5, 3000), edited(prose(5, 3000), 1500)]
    got = near_duplicates(documents(spark, texts), percent=85).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == brute_force(texts, 85)


def test_large_cluster_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("canvass.llm.minhash_dedup.BLOCK_MEMBERS", 4)
    base = prose(3, 120)
    texts = [edited(base, 5 * i) for i in range(20)] + [prose(4, 50)]
    got = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == [0] * 20 + [20]


def test_repeated_rows_null_keys_and_no_rows(spark):
    text = prose(6, 40)
    docs = spark.createDataFrame([(7, text), (7, text), (9, text), (None, text)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_linked_members_follows_chains():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in (0, 5, 10, 15, 500)]
    assert linked_members(sets, 80).tolist() == [0, 0, 0, 0, 4]
