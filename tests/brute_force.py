"""Dense-matrix reference implementation of drug mixes, used to validate the distributed searches and models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tests.support import run_sql


@dataclass
class DenseMixes:
    ids: np.ndarray
    labels: list[str | None]
    generics: list[str]
    shares: np.ndarray

    @classmethod
    def read(cls, data_dir: str, condition: str = "true") -> DenseMixes:
        """Build drug mixes from the valid rows that match ``condition``, ordered by id."""
        valid_filter = (
            "npi IS NOT NULL AND generic_name IS NOT NULL AND total_claim_count > 0"
        )
        sql = f"FROM prescriptions WHERE {valid_filter} AND {condition} ORDER BY specialty_desc"
        columns = run_sql(sql, data_dir).to_pydict()
        ids, first_indices, row_indices = np.unique(
            columns["npi"], return_index=True, return_inverse=True
        )
        generics, column_indices = np.unique(
            np.array(columns["generic_name"], object), return_inverse=True
        )
        counts = np.zeros((len(ids), len(generics)))
        np.add.at(counts, (row_indices, column_indices), columns["total_claim_count"])
        labels = [columns["specialty_desc"][index] for index in first_indices]
        return cls(
            ids, labels, list(generics), counts / counts.sum(axis=1, keepdims=True)
        )

    def distances(self) -> np.ndarray:
        return np.round(
            [np.linalg.norm(self.shares - mix, axis=1) for mix in self.shares], 6
        )

    def members(self, label: str | None) -> np.ndarray:
        return np.array([row_label == label for row_label in self.labels])
