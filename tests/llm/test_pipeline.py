import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, prose, tmp_path):
    item = prose(30, 900)
    clean = [prose(120, s) for s in range(60)]
    junk = [" ".join(f"{w}$$$" for w in prose(80, 200 + s).split()) for s in range(30)]
    texts = clean + junk + [clean[0], clean[1] + " more", prose(60, 300) + " " + item + " " + prose(60, 301), None, ""]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(60))


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_text(spark, prose, tmp_path):
    item = prose(30, 900)
    leak = prose(60, 300) + " " + item + " " + prose(60, 301)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [prose(120, s) for s in range(4)]
    rows = [(None, texts[0]), (None, texts[0]), (None, leak), (7, texts[1]), (7, texts[1]), (8, texts[2]), (8, leak), (8, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted({t for _, t in rows})
    kept = corpus_pipeline.decontamination(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted(t for _, t in rows if t != leak)


def test_low_quality_rows_without_an_id_are_dropped(spark, prose, tmp_path):
    clean = [prose(120, s) for s in range(60)]
    junk = [" ".join(f"{w}$$$" for w in prose(80, 200 + s).split()) for s in range(31)]
    rows = [*enumerate(clean + junk[:30]), (None, junk[30])]
    spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.quality_classifier(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(clean)
