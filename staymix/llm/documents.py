"""Document schema and row key conventions shared by all operators.

A documents table has ``doc_id`` and ``text`` columns. Both may be null or non-unique, so rows are keyed by id and
text hash. Rows with the same key are treated as duplicates and get the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from staymix.operators.joins import lookup_join

ROW_KEY = ("doc_id", "text_hash")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def row_key_columns() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid collisions with internal columns."""
    return docs.select(*row_key_columns(), struct("*").alias("row"))


def exclude_by_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``ROW_KEY`` against ``excluded_keys``, which should be materialized."""
    return lookup_join(
        wrap_with_row_key(docs), excluded_keys.select(*ROW_KEY), ROW_KEY, "left_anti"
    ).select("row.*")
