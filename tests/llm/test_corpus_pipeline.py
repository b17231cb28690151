import corpus_pipeline
from tests.llm.texts import prose


def test_stages_keep_clean_documents(spark, scratch_dir):
    """Made-up documents: some toxic, some copied, one with a benchmark passage."""
    passage, shared = prose(900, 40), prose(901, 60)
    texts = {i: prose(i, 80) for i in range(60)}
    texts |= {i: texts[i] + " idiot worthless scum" for i in range(0, 30, 3)}
    texts |= {60: texts[1], 61: texts[2] + " end", 62: f"{prose(62, 50)} {passage}", 63: None, 64: "",
              65: f"{prose(65, 50)} {shared} {prose(66, 50)}", 67: f"{prose(67, 50)} {shared} {prose(68, 50)}"}
    docs = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*docs, docs[5]], columns).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30 and i % 3 == 0)) for i in range(60)], "doc_id long, toxic int"
                          ).write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    gone = {*range(0, 30, 3), 60, 61, 62}
    assert sorted(r.doc_id for r in got) == sorted(set(texts) - gone)
    assert all(r.restored for r in got)
    sizes = {r.doc_id: len(r.pieces) for r in got}
    assert sizes[63] == sizes[64] == 0 and sizes[65] < 1.3 * sizes[1] * 100 / 80


def test_columns_named_like_results_pass_unchanged(spark, scratch_dir):
    """Made-up columns that stages also measure; an empty table passes as well."""
    names = ["row", "toxic", "kept", "n_bytes", "n_words", "contaminated", "component_id"]
    rows = [(i, prose(i, 60), 60, *[f"{n}{i}" for n in names]) for i in range(12)]
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.selectExpr("doc_id", "0 as toxic").write.parquet(f"{scratch_dir}/labels.parquet")
    docs.selectExpr("doc_id as item_id", "'never seen words' as text").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns, name
        assert {r.doc_id: tuple(r)[3:] for r in kept.collect()} == {r[0]: r[3:] for r in rows}, name
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
