"""Sliding windows of words and the diagonals on which they match, in built-in functions only."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    posexplode_outer,
    size,
    translate,
    when,
    xxhash64,
)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else, so that no Unicode table or locale can change a result."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def explode_windows(rows: DataFrame, sequences: Sequence[str], width: int) -> DataFrame:
    """Replace equally long array columns by a row for each ``position``, from which :func:`window_of` reads.

    Windows that reach past the end are filled with nulls. Empty arrays leave one row, with a null position.
    """
    shifted = [
        F.slice(name, shift + 1, size(name)).alias(f"{name}_{shift}")
        for name in sequences
        for shift in range(width)
    ]
    others = [name for name in rows.columns if name not in sequences]
    return rows.select(
        *others, posexplode_outer(arrays_zip(*shifted)).alias("position", "window")
    )


def window_elements(sequence: str, width: int) -> list[Column]:
    """The first ``width`` elements of a row's window."""
    return [col(f"window.{sequence}_{shift}") for shift in range(width)]


def window_hash(sequence: str, width: int) -> Column:
    """A hash of those elements. It includes the width, so a window cut short by the end equals no narrower one."""
    return xxhash64(lit(width), *window_elements(sequence, width))


def variable_width_window_hash(sequence: str, widths: Sequence[int]) -> Column:
    """:func:`window_hash` at the width in the row's column ``width``, which is one of ``widths``."""
    return coalesce(
        *(when(col("width") == width, window_hash(sequence, width)) for width in widths)
    )


def merge_diagonals(
    matches: DataFrame, pair: Sequence[str], tolerance: Column
) -> DataFrame:
    """Number the ``band`` of each match between a pair of texts.

    A ``diagonal`` is a position in one text less the position in the other. A copy keeps to one diagonal until words
    are put in or left out, so diagonals no more than ``tolerance`` apart belong to the same band.
    """
    in_order = Window.partitionBy(*pair).orderBy("diagonal")
    is_apart = col("diagonal") - lag("diagonal").over(in_order) > tolerance
    marked = matches.withColumn("band", is_apart)
    return marked.withColumn("band", count_if("band").over(in_order))
