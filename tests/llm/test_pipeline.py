import corpus_pipeline
from cohortflow.llm.source_mixing import mix_sources
from cohortflow.llm.storage import stored
from llm.corpus import SCHEMA, odd_texts, prose, rows


def test_stages_keep_clean_documents_and_columns(spark, scratch_dir):
    copied = prose(77, 200)
    # The password is made up for the test.
    texts = odd_texts() + [prose(i, 80) for i in range(60)] + [copied, copied + " end", "my password=abcdefgh12345678 " + prose(99, 60)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(20, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(set(range(len(texts))) - set(kept)) == [len(texts) - 2]
    assert "[secret]" in kept[len(texts) - 1] and "abcdefgh12345678" not in kept[len(texts) - 1]
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.count() == len(kept) and result.where("not exact").count() == 0


def test_tokens_keep_their_place_in_the_mix(spark, scratch_dir):
    docs = spark.createDataFrame(rows([prose(i, 20) for i in range(400)]), SCHEMA)
    mix = corpus_pipeline.mixed(spark, docs, scratch_dir)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = stored(mix, "mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(files.inputFiles()) > 1
    got = {r["doc_id"]: r["position"] for r in corpus_pipeline.tokenized(spark, files, scratch_dir).collect()}
    assert got == {r["doc_id"]: r["mix_position"] for r in mix_sources(docs).collect()}
