"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized as Parquet
in the shared scratch directory, so losing an executor only requires recomputing the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from staymix.llm.decontamination import drop_contaminated
from staymix.llm.near_duplicates import drop_near_duplicates
from staymix.llm.quality import drop_low_quality
from staymix.llm.sentence_pieces import encode_pieces
from staymix.llm.tables import (
    PIECE_MODEL,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from staymix.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, using ``source`` as the host and ``lang`` as the path."""
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels"), host=col("source"), path=col("lang")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``piece_ids``, token count and a flag for whether the encoding round-trips."""
    return (
        encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))
        .drop("text")
        .withColumn("n_pieces", size("piece_ids"))
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("sentence_pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
