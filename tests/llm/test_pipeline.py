import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, tables).toPandas(), docs.schema)
        assert docs.columns == columns
    assert 0.5 * before < docs.count() < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_one_copy_of_passages_of_over_fifty_words_stays(spark):
    # made-up texts: shared passages of 51 short or very short words, and one of 40 words that stays
    own = lambda i: f"{chr(97 + i)} " + " ".join(f"own{i}x{n}" for n in range(60)) + f" {chr(97 + i)}"
    shared = [" ".join(f"w{n:03}" for n in range(51)), " ".join("abcdefghijklmnopqrstuvwxyz"[n * n * 7 % 26] for n in range(51)), " ".join(f"kept{n}" for n in range(40))]
    rows = [(i, f"{own(i)}\n{shared[i % 3]}\n{own(i + 6)}") for i in range(6)]
    kept = stage("repeated passage removal")(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    whole = [i for i, text in kept if text == rows[i][1]]
    assert sorted(i % 3 for i in whole) == [0, 1, 2, 2]
    assert all(i in whole or text == own(i) + "\n" + own(i + 6) for i, text in kept)


def test_repeated_rows_and_rows_without_id_lose_no_text(spark):
    """Made-up rows; every different text is left once, whatever its ids."""
    texts = [" ".join(f"{c}{n}" for n in range(80)) for c in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (2, texts[1].upper()), (3, texts[2]), (3, "another text"), (None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, _row string")
    for name, _ in corpus_pipeline.STAGES[1:-1]:
        docs = stage(name)(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "_row"]
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert sorted((r.text or "").lower() for r in docs.collect()) == ["", *texts, "another text"][:1] + sorted([*texts, "another text"])
    for name, _ in corpus_pipeline.STAGES[1:]:
        assert stage(name)(spark, docs.where("false"), "").count() == 0
