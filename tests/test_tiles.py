"""Tests for the numerical routines that run inside a task. No Spark session is required."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymix.operators import tiles
from staymix.operators.sparse_rows import SparseRows, dot_products

COUNTS = st.lists(st.integers(0, 6), min_size=5, max_size=5).filter(any)


def to_sparse_table(matrix):
    features = [[f"f{column}" for column in np.flatnonzero(row)] for row in matrix]
    return pa.table({"features": features, "shares": [row[row > 0] for row in matrix]})


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(query=COUNTS, members=st.lists(COUNTS, min_size=1, max_size=6))
def test_block_with_member_within_search_radius_is_not_pruned(query, members):
    query = np.array(query) / sum(query)
    members = np.array(members) / np.sum(members, axis=1, keepdims=True)
    top_features = members.argmax(axis=1)
    top_shares = members.max(axis=1)
    residual_norms = np.sqrt(np.maximum((members**2).sum(axis=1) - top_shares**2, 0))
    zone_maps = [
        {
            "block": 0,
            "lead": f"f{feature}",
            "min_share": top_shares[top_features == feature].min(),
            "max_share": top_shares[top_features == feature].max(),
            "min_rest": residual_norms[top_features == feature].min(),
            "max_rest": residual_norms[top_features == feature].max(),
        }
        for feature in set(top_features)
    ]
    radius = round(np.linalg.norm(members - query, axis=1).min(), 6)
    query_metadata = {
        "scope": "",
        "block": 1,
        "radius": radius,
        "squared_norm": query @ query,
        "lead_share": query.max(),
    }
    queries = pa.Table.from_pylist(
        [to_sparse_table([query]).to_pylist()[0] | query_metadata]
    )
    (routes,) = tiles.routes(
        queries,
        pa.Table.from_pylist(zone_maps),
        region_blocks=1,
        max_reach=1.0,
        onward=False,
    )
    assert routes.to_pylist() == [{"scope": "", "block": 1, "region": 0}]


def test_dot_products_with_dense_and_sparse_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((1500, 200)) * (rng.random((1500, 200)) < 1 / np.arange(1, 201))
    rows = SparseRows.of(
        to_sparse_table(matrix), pa.array([f"f{column}" for column in range(200)])
    )
    chunks = [chunk for _, chunk in dot_products(rows, rows)]
    assert len(chunks) > 1
    assert np.abs(np.vstack(chunks) - matrix @ matrix.T).max() == pytest.approx(
        0, abs=1e-12
    )
