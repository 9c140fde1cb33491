"""Dense arrays and ML vectors built from sparse entries."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    try_element_at,
)
from pyspark.sql.types import StructField, StructType


def dense_counts(positions: Column, counts: Column, size: Column) -> Column:
    """Build a dense array of length ``size`` with ``counts`` at the ascending ``positions`` and 0 elsewhere.

    The array is concatenated from runs of zeros, which is much cheaper than a lookup per element.
    """
    zero = lit(0).cast("long")

    def build_segment(position: Column, index: Column) -> Column:
        gap = position - coalesce(get(positions, index - 1), lit(-1)) - 1
        return array_append(array_repeat(zero, gap.cast("int")), get(counts, index))

    tail_length = size - coalesce(try_element_at(positions, lit(-1)), lit(-1)) - 1
    return concat(
        flatten(transform(positions, build_segment)),
        array_repeat(zero, tail_length.cast("int")),
    )


def sparse_vector(positions: Column, values: Column, size: int) -> Column:
    """Build an MLlib sparse vector from ascending ``positions`` and their ``values``.

    Spark cannot cast to its vector type, so a JSON round trip is the only way to build one without a Python UDF.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        positions.alias("indices"),
        values.alias("values"),
    )
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), wrapper_schema)[
        "vector"
    ]
