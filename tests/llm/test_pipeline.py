import corpus_pipeline


def test_stages_take_what_the_one_before_kept(spark, odd_docs, tmp_path):
    docs = odd_docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
        assert kept.columns == odd_docs.columns and kept.count() <= docs.count()
        docs = kept
    ids = {r["doc_id"] for r in docs.collect()}
    assert 5 in ids and not ids & {0, 1, 2, 3, 6}
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert {r["doc_id"] for r in pieces} == ids
    # The sequences can be trained on: every piece has its token ids.
    assert all(len(r["ids"]) == r["length"] for r in pieces)
