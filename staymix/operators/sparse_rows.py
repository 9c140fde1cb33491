"""NumPy operations on a bounded batch of sparse vectors, for use inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_STEP = 1 << 20

# Approximate cost of one sparse entry product, relative to one product in a dense matrix multiplication.
_DENSE_SPEEDUP = 400


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, vocabulary: pa.Array) -> SparseRows:
        """Build a matrix from the ``features`` and ``shares`` list columns, dropping out-of-vocabulary features."""
        rows = np.repeat(
            np.arange(table.num_rows),
            np.asarray(pc.list_value_length(table["features"])),
        )
        columns = np.asarray(
            pc.index_in(pc.list_flatten(table["features"]), vocabulary).fill_null(-1)
        )
        values = np.asarray(pc.list_flatten(table["shares"]))
        in_vocab = columns >= 0
        return cls(
            rows[in_vocab],
            columns[in_vocab].astype(np.int64),
            values[in_vocab],
            table.num_rows,
            len(vocabulary),
        )

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(
            self.columns[order],
            self.rows[order],
            self.values[order],
            self.width,
            self.height,
        )

    def steps(self, cells_per_row: int) -> Iterator[tuple[slice, SparseRows]]:
        """Yield ``(row_slice, chunk)`` pairs, with chunks small enough to allocate ``cells_per_row`` values per row."""
        chunk_size = max(1, _CELLS_PER_STEP // max(1, cells_per_row))
        for start in range(0, self.height, chunk_size):
            stop = min(start + chunk_size, self.height)
            entries = slice(*np.searchsorted(self.rows, [start, stop]))
            chunk = SparseRows(
                self.rows[entries] - start,
                self.columns[entries],
                self.values[entries],
                stop - start,
                self.width,
            )
            yield slice(start, stop), chunk

    def dense(self, column_mask: np.ndarray | None = None) -> np.ndarray:
        """Convert to a dense array, optionally keeping only the columns selected by ``column_mask``."""
        column_mask = np.ones(self.width, bool) if column_mask is None else column_mask
        entry_mask = column_mask[self.columns]
        matrix = np.zeros((self.height, np.count_nonzero(column_mask)))
        matrix[
            self.rows[entry_mask],
            (np.cumsum(column_mask) - 1)[self.columns[entry_mask]],
        ] = self.values[entry_mask]
        return matrix


def distinct_features(table: pa.Table | pa.RecordBatch) -> pa.Array:
    """Return the distinct features in a batch."""
    return pc.unique(pc.list_flatten(table["features"]))


def dot_products(
    left: SparseRows, right: SparseRows
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the pairwise dot products of the rows of ``left`` and ``right``, one chunk of ``left`` at a time.

    Frequently used columns go through a dense matrix multiplication. The long tail is multiplied entry by entry.
    """
    right_transposed = right.transposed()
    column_counts = np.bincount(right.columns, minlength=right.width)
    column_offsets = np.cumsum(column_counts) - column_counts
    for row_slice, chunk in left.steps(right.height):
        product_counts = (
            np.bincount(chunk.columns, minlength=chunk.width) * column_counts
        )
        is_dense = product_counts * _DENSE_SPEEDUP > chunk.height * right.height
        result = chunk.dense(is_dense) @ right.dense(is_dense).T

        match_counts = np.where(
            is_dense[chunk.columns], 0, column_counts[chunk.columns]
        )
        right_idx = np.repeat(
            column_offsets[chunk.columns] - (np.cumsum(match_counts) - match_counts),
            match_counts,
        )
        right_idx += np.arange(len(right_idx))
        flat_idx = (
            np.repeat(chunk.rows * right.height, match_counts)
            + right_transposed.columns[right_idx]
        )
        np.add.at(
            result.reshape(-1),
            flat_idx,
            np.repeat(chunk.values, match_counts) * right_transposed.values[right_idx],
        )
        yield row_slice, result
