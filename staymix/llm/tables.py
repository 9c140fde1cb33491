"""Inputs for the corpus jobs: ``<table>.parquet`` tables in a shared directory, and tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staymix.sources.tables import repartition_for_parsing

PIECE_MODEL = "piece_bpe_32k.model"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_for_parsing(read_table(spark, data_dir, "documents"), "doc_id")


def resolve_tokenizer_path(name: str) -> str:
    """Return the tokenizer's path, resolving a bare file name against the ``TOKENIZER_DIR`` environment variable."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    )
