import pytest

from pricewire.llm import importance, near_duplicates, source_mix, warc
from tests.llm.rows import by_repr, prose, stored, table

OPERATORS = {
    "one of each group": lambda docs, labels: near_duplicates.one_of_each_group(docs),
    "good documents": importance.good_documents,
    "mixed documents": lambda docs, labels: source_mix.mixed_documents(docs, share=0.5),
    "typed pages": lambda docs, labels: warc.typed_pages(docs, "doc_id", "lang", "text", 100).select("id", "refers_to"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_decisions_stay_with_their_rows_when_files_are_split_anew(spark, tmp_path, name):
    texts = [(i, prose(i % 40, 60)) for i in range(80)]
    docs = stored(table(spark, texts).repartition(6, "doc_id"), tmp_path / "docs")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0, 80, 3)], "doc_id long, quality int, toxic int")
    expected = OPERATORS[name](docs, labels).collect()
    decided = OPERATORS[name](docs, labels)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert by_repr(decided.collect()) == by_repr(expected)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
