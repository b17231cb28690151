from pyspark.sql import functions as F

from canvass.llm.toxicity import choose_examples, fit_toxicity_model, score_toxicity
from tests.llm.texts import documents, prose


def corpus(spark, first, n):
    """Made-up texts; every third has insults in it."""
    texts = [prose(first + i, 50) + (" you idiot, worthless scum" if i % 3 == 0 else "") for i in range(n)]
    return documents(spark, texts, first)


def test_held_out_texts(spark):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    model = fit_toxicity_model(corpus(spark, 0, 150), labels)
    got = score_toxicity(corpus(spark, 300, 60), model).collect()
    assert all(r.toxic == (r.doc_id % 3 == 0) for r in got)
    insulted = [r.p_insult for r in got if r.toxic]
    assert min(insulted) > 0.5 and got[0].kept in ("s0", "s1")
    odd = score_toxicity(documents(spark, [None, "", prose(1, 9000), "You IDIOT! Worthless... scum"]), model)
    assert [r.toxic for r in odd.orderBy("doc_id").collect()] == [False, False, False, True]


def test_without_labels_nothing_is_toxic(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = corpus(spark, 0, 6)
    model = fit_toxicity_model(docs, labels)
    assert not any(r.toxic for r in score_toxicity(docs, model).collect())
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_examples_are_reduced_in_every_task(spark):
    wanted = spark.range(9000).select(F.col("id").alias("key"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    chosen = choose_examples(wanted, 2000)
    ranked = wanted.select("label", F.xxhash64("key").alias("hash"), "key").collect()
    assert {(r.key, r.label) for r in chosen.collect()} == {
        (r.key, r.label) for label in (0, 1) for r in sorted(r for r in ranked if r.label == label)[:2000]}
    assert chosen._jdf.queryExecution().toString().count("TakeOrderedAndProject") >= 2
