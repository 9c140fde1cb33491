"""Strict parsers for numeric strings. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DataType


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(
    text: Column, data_type: DataType | str, max_digits: int | None = None
) -> Column:
    """Parse ASCII digits, allowing the ``.0`` suffix added by tools that infer a code column as float."""
    digits = "[0-9]+" if max_digits is None else f"[0-9]{{1,{max_digits}}}"
    return when(
        matches_fully(text, rf"{digits}(?:\.0)?"),
        substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_top_coded_integer(text: Column, ceiling: int) -> Column:
    """Parse a top-coded count, where values of ``ceiling`` or more are published as ``"<ceiling> +"``."""
    return when(text == f"{ceiling} +", ceiling).when(
        matches_fully(text, "[0-9]{1,9}"), text.try_cast("int")
    )


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part. A plain cast would also accept ``NaN`` and ``1e3``."""
    return when(matches_fully(text, r"[0-9]+(?:\.[0-9]+)?"), text.try_cast("double"))
