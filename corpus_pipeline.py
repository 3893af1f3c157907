"""Prepare a corpus of documents for training: clean, select, de-duplicate, mix, encode.

Each stage takes the session, the documents its predecessor kept and the folder
of the stored tables, and returns a DataFrame that is written before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewire.llm.chunk_encoding import encoded
from pricewire.llm.importance import good_documents
from pricewire.llm.near_duplicates import one_of_each_group
from pricewire.llm.quality_rules import cleaned_documents
from pricewire.llm.queries import tokenizer_file
from pricewire.llm.source_mix import mixed_documents
from pricewire.llm.storage import new_folder


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop bad lines, and documents that fail the quality rules."""
    return cleaned_documents(docs)


def select(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that importance resampling draws."""
    return good_documents(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the sources' target sizes ask."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mixed documents; the result holds their token ids."""
    return encoded(docs, tokenizer_file(), keep_ids=True)


STAGES = [("clean", clean), ("select", select), ("deduplicate", deduplicate), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results in between stay in a new folder under spark.checkpoint.dir."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    target = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
