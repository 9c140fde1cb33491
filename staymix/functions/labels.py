"""Readable labels and directory names derived from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, right, sha2, when

from staymix.functions.parsing import matches_fully


def format_code_label(
    code_col: str, description_col: str, width: int = 4, null_description: str = "nan"
) -> Column:
    """Format a label such as ``"0042 - description"``, zero-padded so that labels sort by code.

    Codes longer than ``width`` are truncated to their trailing digits. A null code yields a null label.
    """
    padded = right(concat(lit("0" * width), col(code_col).cast("string")), lit(width))
    return concat(
        padded, lit(" - "), coalesce(col(description_col), lit(null_description))
    )


def safe_folder_name(text: Column, safe_pattern: str) -> Column:
    """Return a directory name that is unique per value, even on case-insensitive file systems.

    Values matching ``safe_pattern`` are used as is. All others, such as empty strings, are hashed.
    """
    return when(matches_fully(text, safe_pattern), text).otherwise(
        concat(lit("other_"), sha2(text, 224))
    )
