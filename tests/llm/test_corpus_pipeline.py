import corpus_pipeline
from tests.llm.rows import prose, stored, table


def labels(spark, folder):
    rows = [(i, i % 2, 0) for i in range(0, 60, 3)]
    return stored(spark.createDataFrame(rows, "doc_id long, quality int, toxic int"), f"{folder}/labels.parquet")


def test_all_stages_of_stored_documents(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.join(docs, "doc_id", "left_anti").count() == 0
    assert out.where("ids is null or octet_length(ids) != 4 * n_tokens").count() == 0


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    labels(spark, tmp_path)
    texts = [(i, prose(i if i % 5 else 1, 150)) for i in range(60)] + [(None, None), (61, "")]
    docs = stored(table(spark, texts), tmp_path / "documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.dtypes == docs.dtypes
        docs = stored(kept, tmp_path / name)
    assert docs.count() > 0


def test_empty_documents(spark, tmp_path):
    labels(spark, tmp_path)
    stored(table(spark, []), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
