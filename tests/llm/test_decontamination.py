import hashlib
import re

from canvass.llm.decontamination import (
    build_index, find_near_passages, measure_contamination, measure_near_passages)
from pyspark.sql import functions as F
from tests.llm.texts import documents, prose


def words(text):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(upper))


def brute_force(texts, items):
    for text in texts:
        body, hit, found = words(text), set(), set()
        for item, passage in items:
            own = words(passage)
            size = min(10, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for at in range(len(body) - size + 1):
                    if body[at:at + size] == own[i:i + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield len(body), len(hit), len(found), digest, bool(hit)


def test_contamination_matches_brute_force(spark):
    passage = prose(1, 40)
    items = [(2, passage), (10, passage.upper()), (3, "Just three words"), (4, None), (5, ""), (6, "the"),
             (7, "the of and to in that it was for with on as"), (8, "É é É é É é É é É é É")]
    cut = " ".join(passage.split()[7:25])
    texts = [f"{prose(2, 50)} {cut} {prose(3, 30)}", cut, " ".join(passage.split()[:9]), None, "",
             "just (three) words, JUST three words", prose(4, 4000) + " " + passage, passage, passage,
             "é é é é é é é é é é é", "of and to in that it was for with on"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = measure_contamination(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got] == list(
        brute_force(texts, items))


def test_without_rows_on_either_side(spark):
    docs = documents(spark, [prose(1, 30)])
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    assert measure_contamination(docs, benchmark.limit(0)).first().n_hit == 0
    assert measure_contamination(docs.limit(0), benchmark).count() == 0


def test_near_passages_allow_words_in_between(spark):
    passage = prose(5, 30).split()
    loose = " ".join([*passage[:12], "inserted", *passage[12:]])
    docs = documents(spark, [loose, prose(6, 200)]).withColumn("row", F.col("doc_id"))
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    assert {(r.row, r.item_id) for r in find_near_passages(build_index(docs, benchmark), slack=3).collect()} == {
        (0, "1")}


def test_near_passages_of_short_items_and_with_changed_words(spark):
    short, long = prose(15, 8), prose(16, 30).split()
    changed = " ".join("nowhere" if i % 6 == 2 else w for i, w in enumerate(long))
    docs = documents(spark, [f"{prose(17, 40)} {short} {prose(18, 20)}", changed.replace("nowhere", "other"),
                             prose(19, 200)])
    benchmark = spark.createDataFrame([(1, short), (2, changed)], "item_id long, text string")
    got = measure_near_passages(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_near_items, r.near_items_sha256) for r in got] == [
        (len(x), hashlib.sha256("".join(x).encode()).hexdigest()) for x in ("1", "2", "")]
