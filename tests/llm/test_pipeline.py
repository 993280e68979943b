"""The whole pipeline: every stage's decision takes effect, and clean documents stay."""

import corpus_pipeline
from tests.llm.rows import odd_documents, prose


def test_stages(spark, tmp_path):
    texts = {i: prose(i, 150) for i in range(300)}
    texts |= {300: texts[5], 301: " ".join(w + "###" for w in prose(7, 90).split()), 302: f"{prose(900, 60)} {prose(901, 40)} {prose(902, 60)}"}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, prose(901, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({r["doc_id"] for r in docs.collect()})
    assert set(texts) - kept[0] == {301}
    assert kept[0] - kept[1] == {300}
    assert kept[1] - kept[2] == {302}
    shards = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(shards["doc_id"]) <= kept[2] and set(shards["shard"]) == set(range(24))
    assert list(shards.columns) == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]


def test_odd_rows_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[-2:] == ["shard", "slot"]
        docs.count()
