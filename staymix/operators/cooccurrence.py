"""Pairwise feature co-occurrence counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, collect_list, lit, size

from staymix.operators.sparse_rows import SparseRows, dot_products, distinct_features


def count_cooccurrences(df: DataFrame, entity_col: str, feature_col: str) -> DataFrame:
    """Count the entities that have both features, as ``shared``, for each pair ``feature_a`` < ``feature_b``.

    ``df`` must contain distinct (entity, string feature) rows. Exploding each entity's pairs would produce a quadratic
    number of rows. Instead, each batch's binary entity-feature matrix is multiplied by its transpose, which gives one
    count per feature pair for the whole batch.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary = distinct_features(batch).sort()
            incidence_matrix = SparseRows.of(batch, vocabulary).transposed()
            for row_slice, counts in dot_products(incidence_matrix, incidence_matrix):
                a, b = np.nonzero(np.triu(counts, row_slice.start + 1))
                columns = [
                    vocabulary[row_slice].take(a),
                    vocabulary.take(b),
                    counts[a, b].astype(np.int64),
                ]
                yield pa.record_batch(
                    columns, names=["feature_a", "feature_b", "shared"]
                )

    return (
        df.groupBy(entity_col)
        .agg(collect_list(feature_col).alias("features"))
        .select("features", array_repeat(lit(1.0), size("features")).alias("shares"))
        .mapInArrow(count_pairs, "feature_a string, feature_b string, shared long")
        .groupBy("feature_a", "feature_b")
        .agg(F.sum("shared").alias("shared"))
    )
