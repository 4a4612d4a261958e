import os

import pytest

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    """The texts are made up: a copy, a shared passage, a benchmark passage and a text without letters."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clean = [r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).orderBy("doc_id").limit(4).collect()]
    item = " ".join(f"question{k}" for k in range(12))
    passage = " ".join(f"boilerplate{k}" for k in range(60))
    texts = [clean[0], clean[0], f"{passage}\n{clean[1]}", f"{clean[2]}\n{passage}", f"{clean[3]}\n{item}", "12 34 !!", None, ""]
    rows = [(k, t, "en" if k else None, "made up", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == docs.columns
    kept = {r.doc_id: r.text for r in table.collect()}
    assert kept == {0: clean[0], 2: texts[2], 3: clean[2] + "\n"}
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 2, 3]


@pytest.mark.parametrize("label", [None, "en"])
def test_texts_stay_where_no_language_is_known(spark, tmp_path, label):
    """An empty text teaches nothing, with or without a label."""
    rows = [(1, "plain words", None), (2, "12 34 !!", None), (3, None, None), (4, "", label), (5, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_languages(spark, docs, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in kept) == [rows[0], rows[4]]
