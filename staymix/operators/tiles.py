"""What one task of a distance search does with its tile: a bounded set of ``queries`` against one of ``targets``.

Distances exist only here, as a matrix. Each function reduces them to the few rows that its job needs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from staymix.operators.sparse_rows import SparseRows, dot_products, distinct_features

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances are compared after rounding, so that floating-point noise cannot decide a tie.
DISTANCE_DECIMALS = 6
_DISTANCE_SCALE = 10.0**DISTANCE_DECIMALS
_DISTANCE_TOLERANCE = 1 / _DISTANCE_SCALE

# The number of query by zone matrices alive at once while bounds are computed.
_BOUND_ARRAYS = 8

_CANDIDATE_BATCH_SIZE = 500_000

NEIGHBOURS_SCHEMA = pa.schema(
    {
        "scope": pa.string(),
        "id": pa.int64(),
        "rank": pa.int32(),
        "neighbour": pa.int64(),
        "neighbour_label": pa.string(),
        "distance": pa.float64(),
        "reach": pa.float64(),
    }
)
PAIRS_SCHEMA = pa.schema(
    {
        "scope": pa.string(),
        "id_a": pa.int64(),
        "id_b": pa.int64(),
        "distance": pa.float64(),
        "shared": pa.int64(),
    }
)
LINKS_SCHEMA = pa.schema(
    {
        "scope": pa.string(),
        "id": pa.int64(),
        "linked_to": pa.int64(),
        "links": pa.int64(),
    }
)
LABEL_SUMS_SCHEMA = pa.schema(
    {
        "label_a": pa.string(),
        "label_b": pa.string(),
        "pairs": pa.int64(),
        "total": pa.float64(),
    }
)
ROUTES_SCHEMA = pa.schema(
    {"scope": pa.string(), "block": pa.int64(), "region": pa.int64()}
)

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Table, pa.Table], Batches]


def _numbers(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table[column].to_numpy() for column in columns]


def _build_record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    arrays = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    return pa.record_batch(arrays, schema=schema)


def _squared_distances(
    queries: pa.Table, targets: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    vocabulary = distinct_features(targets)
    left = SparseRows.of(queries, vocabulary)
    right = SparseRows.of(targets, vocabulary)
    for span, squared in dot_products(left._replace(values=-2 * left.values), right):
        squared += targets["squared_norm"].to_numpy()
        squared += queries["squared_norm"][span].to_numpy()[:, None]
        yield queries[span], squared


def _count_shared_features(queries: pa.Table, targets: pa.Table) -> np.ndarray:
    vocabulary = distinct_features(targets)
    sides = (SparseRows.of(table, vocabulary) for table in (queries, targets))
    marks = (side._replace(values=np.ones_like(side.values)) for side in sides)
    return np.vstack([counts for _, counts in dot_products(*marks)]).astype(np.int64)


def _to_scaled_distance(squared: np.ndarray) -> np.ndarray:
    return np.floor(np.sqrt(np.maximum(squared, 0)) * _DISTANCE_SCALE + 0.5)


def _find_pairs_within_radius(
    queries: pa.Table, targets: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Each pair within the query's radius once: as rows of a part of the queries, rows of targets, and distances."""
    for part, squared in _squared_distances(queries, targets):
        radius, position = _numbers(part, "radius", "position")
        later = position[:, None] < targets["position"].to_numpy()
        query, target = np.nonzero(
            later & (squared <= (radius[:, None] + _DISTANCE_TOLERANCE) ** 2)
        )
        distance = _to_scaled_distance(squared[query, target]) / _DISTANCE_SCALE
        close = distance <= radius[query]
        if close.any():
            yield part, query[close], target[close], distance[close]


def nearest(queries: pa.Table, targets: pa.Table, k: int) -> Batches:
    """Each query's ``k`` nearest targets within its radius. Ties go by label, null last, then by id."""
    targets = targets.sort_by([("label", "ascending"), ("id", "ascending")])
    size = targets.num_rows
    k = min(k, size)
    for part, squared in _squared_distances(queries, targets):
        radius = part["radius"].to_numpy()
        hopeful = np.flatnonzero(
            squared.min(axis=1) <= (radius + _DISTANCE_TOLERANCE) ** 2
        )
        keys = _to_scaled_distance(squared[hopeful]).astype(
            np.int64
        ) * size + np.arange(size)
        units, target = np.divmod(
            np.sort(np.partition(keys, k - 1, axis=1)[:, :k], axis=1), size
        )
        distance = units / _DISTANCE_SCALE
        row, rank = np.nonzero(distance <= radius[hopeful, None])
        scope, query_id, reach = (
            part.select(["scope", "id", "reach"]).take(hopeful[row]).columns
        )
        neighbour, label = (
            targets.select(["id", "label"]).take(target[row, rank]).columns
        )
        yield _build_record_batch(
            NEIGHBOURS_SCHEMA,
            scope,
            query_id,
            rank + 1,
            neighbour,
            label,
            distance[row, rank],
            reach,
        )


def keep_nearest(found: Batches, k: int) -> Batches:
    """Cut what :func:`nearest` found for some queries of one scope in several blocks to the ``k`` best of each."""

    def best(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, NEIGHBOURS_SCHEMA).combine_chunks()
        keys = [
            (name, "ascending")
            for name in ("id", "distance", "neighbour_label", "neighbour")
        ]
        order = pc.sort_indices(table, keys).to_numpy()
        ids = table["id"].to_numpy()[order]
        return table.take(
            order[np.arange(len(ids)) - np.searchsorted(ids, ids) < k]
        ).to_batches()

    held, added = [], 0
    for batch in found:
        held.append(batch)
        added += batch.num_rows
        if added >= _CANDIDATE_BATCH_SIZE:
            held, added = best(held), 0
    yield from best(held) if added else held


def pairs(queries: pa.Table, targets: pa.Table, count_shared: bool) -> Batches:
    """The pairs within the radius, lower id first, if wanted with the number of features that they share."""
    for part, query, target, distance in _find_pairs_within_radius(queries, targets):
        ids = np.sort(
            [part["id"].to_numpy()[query], targets["id"].to_numpy()[target]], axis=0
        )
        shared = pa.nulls(len(query), pa.int64())
        if count_shared:
            (left, left_row), (right, right_row) = (
                np.unique(side, return_inverse=True) for side in (query, target)
            )
            shared = _count_shared_features(part.take(left), targets.take(right))[
                left_row, right_row
            ]
        yield _build_record_batch(
            PAIRS_SCHEMA, part["scope"].take(query), *ids, distance, shared
        )


def links(queries: pa.Table, targets: pa.Table) -> Batches:
    """The graph of pairs within the radius, cut down to one row per node however dense it is.

    A row holds one node of the same component and the sum of the ``copies`` of the node's neighbours.
    """
    for part, query, target, _ in _find_pairs_within_radius(queries, targets):
        nodes = pa.concat_tables(
            [side.select(["scope", "id", "copies"]) for side in (part, targets)]
        )
        one = np.r_[query, target + part.num_rows]
        other = np.r_[target + part.num_rows, query]
        ids, copies = _numbers(nodes, "id", "copies")
        root = np.arange(nodes.num_rows)
        while (root[one] != root[other]).any():
            np.minimum.at(root, root[one], root[other])
            root = root[root]
        degree = np.bincount(one, copies[other], nodes.num_rows).astype(np.int64)
        linked = np.flatnonzero(degree)
        yield _build_record_batch(
            LINKS_SCHEMA,
            nodes["scope"].take(linked),
            ids[linked],
            ids[root[linked]],
            degree[linked],
        )


def label_sums(queries: pa.Table, targets: pa.Table) -> Batches:
    """Number and total distance of the pairs for each two labels, which must not be null."""
    targets = targets.sort_by("label")
    labels = pc.unique(targets["label"])
    starts = np.flatnonzero(
        np.diff(np.asarray(pc.index_in(targets["label"], labels)), prepend=-1)
    )
    for part, squared in _squared_distances(queries, targets):
        later = part["position"].to_numpy()[:, None] < targets["position"].to_numpy()
        own_labels = pc.unique(part["label"])
        members = np.arange(len(own_labels))[:, None] == np.asarray(
            pc.index_in(part["label"], own_labels)
        )
        count = members @ np.add.reduceat(later, starts, axis=1, dtype=np.int64)
        total = (
            members
            @ np.add.reduceat(_to_scaled_distance(squared) * later, starts, axis=1)
            / _DISTANCE_SCALE
        )
        a, b = np.nonzero(count)
        yield _build_record_batch(
            LABEL_SUMS_SCHEMA,
            own_labels.take(a),
            labels.take(b),
            count[a, b],
            total[a, b],
        )


def _relative_block_distances(
    queries: pa.Table, zones: pa.Table, onward: bool
) -> Iterator[tuple[slice, np.ndarray]]:
    """For some queries at a time, the least distance to each block in order, as a fraction of their radius.

    It is infinite for a query's own block, or if the search goes only ``onward``, for the blocks before that one.
    """
    zones = zones.sort_by("block")
    blocks, starts = np.unique(zones["block"].to_numpy(), return_index=True)
    leads = pc.unique(zones["lead"])
    lead_of_zone = np.asarray(pc.index_in(zones["lead"], leads))
    for span, rows in SparseRows.of(queries, leads).steps(
        _BOUND_ARRAYS * zones.num_rows
    ):
        part = queries[span]
        radius, home = (column[:, None] for column in _numbers(part, "radius", "block"))
        least = _squared_distance_lower_bounds(
            part, zones, rows.dense().take(lead_of_zone, axis=1)
        )
        reach = np.sqrt(np.minimum.reduceat(least, starts, axis=1)) / (
            radius + _DISTANCE_TOLERANCE
        )
        yield span, np.where(
            blocks >= home if onward else blocks != home, reach, np.inf
        )


def routes(
    queries: pa.Table,
    zones: pa.Table,
    region_blocks: int,
    max_reach: float,
    onward: bool,
) -> Batches:
    """For the queries' blocks, the regions that can hold something within ``max_reach`` times a query's radius."""
    regions = np.unique(zones["block"].to_numpy()) // region_blocks
    for span, reach in _relative_block_distances(queries, zones, onward):
        homes = queries["block"][span].to_numpy()
        for home in np.unique(homes):
            wanted = np.unique(regions[(reach[homes == home] <= max_reach).any(axis=0)])
            yield _build_record_batch(
                ROUTES_SCHEMA,
                pa.repeat(queries["scope"][0], len(wanted)),
                np.full(len(wanted), home),
                wanted,
            )


def visit_blocks(
    queries: pa.Table, region: pa.Table, kernel: Kernel, max_reach: float, onward: bool
) -> Batches:
    """Run ``kernel`` on each block of a region, given as its mixes and its zones, with the queries that reach it."""
    zones = region.filter(region["lead"].is_valid())
    is_member = region["lead"].is_null()
    reaches = np.vstack(
        [reach for _, reach in _relative_block_distances(queries, zones, onward)]
    )
    for block, reach in zip(np.unique(zones["block"].to_numpy()), reaches.T):
        if (visits := reach <= max_reach).any():
            visitors = queries.filter(visits).append_column("reach", [reach[visits]])
            members = region.filter(
                pc.and_(is_member, pc.equal(region["block"], block))
            )
            yield from kernel(visitors, members.combine_chunks())


def _squared_distance_lower_bounds(
    queries: pa.Table, zones: pa.Table, share: np.ndarray
) -> np.ndarray:
    """How near a member of each zone can be to each query, which has ``share`` of the zone's leading feature."""
    squared_norm, largest = (
        column[:, None] for column in _numbers(queries, "squared_norm", "lead_share")
    )
    min_share, max_share, min_rest, max_rest = _numbers(
        zones, "min_share", "max_share", "min_rest", "max_rest"
    )

    # Two mixes differ at least by their shares of that feature and by the lengths of all the rest.
    rest = np.sqrt(np.maximum(squared_norm - share * share, 0))
    by_length = (share - share.clip(min_share, max_share)) ** 2 + (
        rest - rest.clip(min_rest, max_rest)
    ) ** 2

    # If another feature leads the query, a member has no more of that one than of its own leading feature.
    best = ((share + largest) / 2).clip(min_share, max_share)
    by_order = (best - share) ** 2 + np.maximum(largest - best, 0) ** 2
    return np.maximum(by_length, by_order * (share < largest))
