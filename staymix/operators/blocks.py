"""Blocked similarity search over mixes that avoids a full self-join of each scope.

1. The mixes in a scope are sorted by their leading feature and its share, then split into equal-sized *blocks*. This
   gives balanced blocks of similar mixes, regardless of the scope's size or the number of duplicates.
2. Each block is summarised by a few *zones*: min/max statistics that give a lower bound on the distance from a query
   to any mix in the block.
3. Consecutive blocks form a *region*. Each query block is routed, as a whole, to the regions that may contain a match
   within the radius of one of its mixes. A *tile* pairs a region with a bounded batch of query blocks.
4. Within a tile, each query skips the blocks outside its radius, which never drops a true match. A *kernel* from
   :mod:`staymix.operators.tiles` compares it with the remaining blocks and emits only the requested results.

Feature names are replaced with 64-bit hashes before shuffling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staymix.operators import tiles
from staymix.operators.joins import lookup_join
from staymix.operators.partitioning import deal_by
from staymix.operators.ranking import number_rows
from staymix.operators.tiles import Batches, Kernel, visit_blocks
from staymix.session import task_count
from staymix.sources.workspace import materialize

BLOCK_ROWS = 2048

# Blocks per region, and the maximum per query batch. Square tiles minimise replication of each mix.
_BLOCKS_PER_REGION = 16

# Neighbour search routes a block to most regions, so region size scales with the scope, capped to fit in task memory.
_REGIONS_PER_SCOPE = 6
_MOST_BLOCKS_PER_REGION = 256

# Maximum number of blocks whose zones are loaded by one task.
_BLOCKS_PER_PAGE = 4096

# Near-uniform mixes are similar regardless of their leading feature, so they are sorted separately from mixes whose
# leading share reaches this threshold.
_FOCUSED_SHARE = 0.25

_BLOCK_KEYS = ["block", "scope"]
_REGION_KEYS = ["region", "scope"]
_VECTOR_COLUMNS = [
    "scope",
    "id",
    "label",
    "position",
    "features",
    "shares",
    "squared_norm",
]

Combiner = Callable[[Batches], Batches]


class Blocks:
    """Mixes partitioned into blocks. If every scope fits in one block, no sort or cross-block search is needed.

    ``members`` holds the mixes with their ``position`` and ``block``, plus the pass-through columns in ``carried``.
    ``skip_repeats`` excludes blocks of duplicates that cannot win a tie-break from cross-block searches.
    """

    def __init__(
        self,
        mixes: DataFrame,
        block_rows: int,
        carried: Sequence[str] = (),
        skip_repeats: bool = False,
    ):
        self._block_rows = block_rows
        mixes = mixes.withColumn(
            "features", transform("features", lambda feature: xxhash64(feature))
        )
        self._sizes = materialize(mixes.groupBy("scope").agg(count("*").alias("size")))
        self.largest_scope = self._sizes.agg(F.max("size")).first()[0] or 0
        self.is_split = self.largest_scope > block_rows
        if self.is_split:
            blocked_df = _assign_block_positions(mixes).withColumn(
                "block", self._block_of("position")
            )
            zones = _zones(blocked_df)
            if skip_repeats:
                zones = zones.join(
                    _find_duplicate_blocks(blocked_df), _BLOCK_KEYS, "left_anti"
                )
            self._zones = materialize(zones)
        else:
            blocked_df = mixes.withColumns({"position": col("id"), "block": lit(0)})
        self.members = blocked_df.select(
            *_VECTOR_COLUMNS, *carried, "block", array_max("shares").alias("lead_share")
        )

    def stay_home(
        self, query_columns: dict[str, Column], kernel: Kernel, schema: pa.Schema
    ) -> DataFrame:
        """Compare every block with itself, adding the ``query_columns`` that the kernel requires."""
        tile_rows = with_roles(
            self.members.withColumns(query_columns), query=True, target=True
        )
        return run_tiles(tile_rows, _BLOCK_KEYS, kernel, schema)

    def meet_once(self, radius: float, kernel: Kernel, schema: pa.Schema) -> DataFrame:
        """Run ``kernel`` on tiles covering every pair within ``radius``, with the earlier mix as the query."""
        query_columns = {"radius": lit(float(radius))}
        if not self.is_split:
            return self.stay_home(query_columns, kernel, schema)
        return self._visit(
            self.members.withColumns(query_columns),
            kernel,
            schema,
            1.0,
            _BLOCKS_PER_REGION,
            onward=True,
        )

    def visit_others(
        self,
        queries: DataFrame,
        max_reach: float,
        kernel: Kernel,
        schema: pa.Schema,
        combine: Combiner = iter,
    ) -> DataFrame:
        """Compare each query with the other blocks within ``max_reach`` times its ``radius``.

        ``combine`` reduces a query batch's results across all blocks of a region before the task emits them.
        """
        desired_blocks = math.ceil(
            self.largest_scope / (self._block_rows * _REGIONS_PER_SCOPE)
        )
        region_blocks = min(
            max(_BLOCKS_PER_REGION, desired_blocks), _MOST_BLOCKS_PER_REGION
        )
        return self._visit(
            queries,
            kernel,
            schema,
            max_reach,
            region_blocks,
            onward=False,
            combine=combine,
        )

    def _visit(
        self,
        queries: DataFrame,
        kernel: Kernel,
        schema: pa.Schema,
        max_reach: float,
        region_blocks: int,
        onward: bool,
        combine: Combiner = iter,
    ) -> DataFrame:
        def search_region(query_batch: pa.Table, region: pa.Table) -> Batches:
            return combine(visit_blocks(query_batch, region, kernel, max_reach, onward))

        routes = materialize(
            self._route(queries, max_reach, region_blocks, onward).distinct()
        )
        # With few routes, shrink the batches so that each core gets two tiles.
        route_count = routes.count() + 1
        blocks_per_batch = min(
            region_blocks,
            math.ceil(route_count / (2 * task_count(routes.sparkSession))),
        )
        batch_counts = routes.groupBy(*_REGION_KEYS).agg(
            ceil(count("*") / blocks_per_batch).alias("batches")
        )
        row_number = F.row_number().over(
            Window.partitionBy(*_REGION_KEYS).orderBy("block")
        )
        routes = routes.join(batch_counts, _REGION_KEYS).withColumn(
            "batch", row_number % col("batches")
        )

        targets = self.members.unionByName(self._zones, allowMissingColumns=True)
        targets = lookup_join(
            targets.withColumn("region", expr(f"block div {region_blocks}")),
            batch_counts,
            _REGION_KEYS,
        )
        tile_rows = _union_queries_and_targets(
            queries.join(routes, _BLOCK_KEYS),
            targets.withColumn("batch", _explode_range(col("batches") - 1)),
        )
        # These tiles are few and expensive, so assign them round-robin; hash partitioning would cause skew.
        num_partitions = math.ceil(route_count / blocks_per_batch)
        partition_id = pmod(
            F.hash("scope") + col("region") * col("batches") + col("batch"),
            lit(num_partitions),
        )
        partitioned_df = (
            tile_rows.withColumn("task", partition_id.cast("int"))
            .drop("batches")
            .repartitionById(num_partitions, "task")
        )
        return _apply_to_tiles(
            partitioned_df, ["task", *_REGION_KEYS, "batch"], search_region, schema
        )

    def _route(
        self, queries: DataFrame, max_reach: float, region_blocks: int, onward: bool
    ) -> DataFrame:
        """Find candidate regions by checking every query batch against every page of its scope's zones."""
        queries = (
            lookup_join(queries.drop("id", "label"), self._sizes, ["scope"])
            .withColumn("batch", self._block_of("position", _BLOCKS_PER_REGION))
            .withColumn(
                "page", _explode_range(self._block_of("size - 1", _BLOCKS_PER_PAGE))
            )
        )
        zones = (
            self._zones.join(self._sizes, "scope")
            .withColumn("page", expr(f"block div {_BLOCKS_PER_PAGE}"))
            .withColumn(
                "batch", _explode_range(self._block_of("size - 1", _BLOCKS_PER_REGION))
            )
        )
        kernel = partial(
            tiles.routes,
            region_blocks=region_blocks,
            max_reach=max_reach,
            onward=onward,
        )
        return run_tiles(
            _union_queries_and_targets(queries, zones).drop("size"),
            ["batch", "scope", "page"],
            kernel,
            tiles.ROUTES_SCHEMA,
        )

    def _block_of(self, position_expr: str, blocks_per_group: int = 1) -> Column:
        """Return the index of the block, or group of consecutive blocks, that contains a position."""
        return expr(f"({position_expr}) div {self._block_rows * blocks_per_group}")


def with_roles(df: DataFrame, query: Column | bool, target: Column | bool) -> DataFrame:
    """Add the ``is_query`` and ``is_target`` flags. A row may have both roles in its tile."""
    return df.withColumns({"is_query": lit(query), "is_target": lit(target)})


def run_tiles(
    df: DataFrame, tile_keys: Sequence[str], kernel: Kernel, schema: pa.Schema
) -> DataFrame:
    """Call ``kernel`` with each tile's targets and one query batch at a time, streaming its output."""
    return _apply_to_tiles(deal_by(df, tile_keys), tile_keys, kernel, schema)


def _apply_to_tiles(
    partitioned_df: DataFrame,
    tile_keys: Sequence[str],
    kernel: Kernel,
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``kernel`` per tile, first buffering the targets without copying and then streaming the queries."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if batch["is_target"].false_count:
                break
        targets = pa.Table.from_batches(
            [*buffered[:-1], buffered[-1].filter(buffered[-1]["is_target"])]
        )
        for batch_index, batch in enumerate(chain(buffered, batches)):
            if batch_index >= len(buffered) and batch["is_target"].true_count:
                raise RuntimeError(
                    "The targets of a tile must come before its queries."
                )
            if targets.num_rows and batch["is_query"].true_count:
                yield from kernel(pa.table(batch.filter(batch["is_query"])), targets)
            pa.default_memory_pool().release_unused()

    sorted_df = partitioned_df.sortWithinPartitions(*tile_keys, desc("is_target"))
    return sorted_df.groupBy(*tile_keys).applyInArrow(
        process_tile, from_arrow_schema(schema)
    )


def _assign_block_positions(mixes: DataFrame) -> DataFrame:
    """Number the mixes in each scope so that similar ones are close and duplicates are adjacent, in tie-break order."""
    lead_share = array_max("shares")
    keyed_df = mixes.withColumns(
        {
            "focused": lead_share >= _FOCUSED_SHARE,
            "lead": element_at(
                "features", array_position("shares", lead_share).cast("int")
            ),
            "lead_share": lead_share,
            "fingerprint": xxhash64("features", "shares"),
        }
    )
    sort_keys = [
        "focused",
        "lead",
        "lead_share",
        "fingerprint",
        asc_nulls_last("label"),
        "id",
    ]
    return number_rows(keyed_df, sort_keys, "position", ["scope"])


def _zones(blocked_df: DataFrame) -> DataFrame:
    """Compute min/max of the leading share and of the norm of the other shares, per block and leading feature."""
    residual_norm = sqrt(
        greatest(col("squared_norm") - col("lead_share") ** 2, lit(0.0))
    )
    zones = blocked_df.groupBy(*_BLOCK_KEYS, "focused", "lead").agg(
        F.min("lead_share").alias("min_share"),
        F.max("lead_share").alias("max_share"),
        F.min(residual_norm).alias("min_rest"),
        F.max(residual_norm).alias("max_rest"),
    )
    return zones.drop("focused")


def _find_duplicate_blocks(blocked_df: DataFrame) -> DataFrame:
    """Find blocks filled with the same single mix as the preceding block, which always wins the tie-break."""
    uniform_blocks = (
        blocked_df.groupBy(*_BLOCK_KEYS)
        .agg(
            F.min("fingerprint").alias("fingerprint"),
            F.max("fingerprint").alias("highest"),
        )
        .where(col("fingerprint") == col("highest"))
    )
    shifted_blocks = uniform_blocks.withColumn("block", col("block") + 1)
    return uniform_blocks.join(
        shifted_blocks, [*_BLOCK_KEYS, "fingerprint"], "left_semi"
    )


def _explode_range(last_index: Column) -> Column:
    return explode(sequence(lit(0), last_index))


def _union_queries_and_targets(queries: DataFrame, targets: DataFrame) -> DataFrame:
    queries = with_roles(queries, query=True, target=False)
    targets = with_roles(targets, query=False, target=True)
    return queries.unionByName(targets, allowMissingColumns=True)
