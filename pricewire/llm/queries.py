"""Apply the operators to the whole stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewire.llm import (
    chunk_encoding,
    cross_entropy,
    importance,
    language_id,
    licenses,
    near_duplicates,
    nearest,
    quality_rules,
    source_mix,
    target_resampling,
    token_files,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page, written to archives and read back."""
    return warc.archived(_table(spark, folder, "pages"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence wording found in every document."""
    return licenses.licenses(_table(spark, folder, "documents")).drop("matches")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.nearest(_table(spark, folder, "embeddings"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return chunk_encoding.encoded(_table(spark, folder, "documents"), tokenizer_file())


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of good documents predicts each document than one of all."""
    return cross_entropy.scored(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether it is drawn."""
    return importance.sampled(_table(spark, folder, "documents"), _table(spark, folder, "labels")).drop("place")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    mixed = source_mix.mixed(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's ids, from the token files they were written to."""
    return token_files.tokenised(_table(spark, folder, "documents"), tokenizer_file())


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    rated = quality_rules.with_quality(_table(spark, folder, "documents"))
    return rated.select("doc_id", "quality.*").drop("cleaned")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and its rank among those drawn."""
    return target_resampling.resampled(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those whose language is known.

    ``held_out`` marks the last third, by the id's checksum, on which the result can be judged.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = _table(spark, folder, "documents")
    found = language_id.languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")
