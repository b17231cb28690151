from canvass.llm.language_id import fit_language_model, predict_language
from tests.llm.texts import GERMAN, documents, prose


def labelled(spark, seeds):
    rows = [(prose(s, 60, GERMAN) + " für größe", "de") for s in seeds] + [
        (prose(s, 60) + " with thing", "en") for s in seeds]
    return spark.createDataFrame([*rows, (None, "en"), (prose(1, 9), None)], "text string, lang string")


def test_unseen_texts_get_their_language(spark):
    model = fit_language_model(labelled(spark, range(40)))
    texts = [prose(100 + i, 80, GERMAN if i % 2 else None or ["the", "of", "and", "with"]) for i in range(20)]
    got = predict_language(documents(spark, texts), model, keep=["doc_id"]).orderBy("doc_id").collect()
    right = [r.lang_pred == ("de" if i % 2 else "en") for i, r in enumerate(got)]
    assert sum(right) >= 19 and all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters(spark):
    model = fit_language_model(labelled(spark, range(5)))
    got = predict_language(documents(spark, [None, "", "12 + 3", "“…”", "a", "日本語"]), model, keep=["doc_id"])
    assert [r.lang_pred == "und" for r in got.orderBy("doc_id").collect()] == [True] * 4 + [False] * 2


def test_nothing_to_learn_or_to_predict(spark):
    model = fit_language_model(labelled(spark, [1]).limit(0))
    docs = documents(spark, ["some text"])
    assert predict_language(docs, model).first().lang_pred == "und"
    assert predict_language(docs.limit(0), model).count() == 0
