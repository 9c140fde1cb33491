"""A blocked Bloom filter that is built and probed with built-in functions.

The layout is the split block filter of Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters"
(2007): a key picks one block of eight 64-bit lanes and sets a bit in each, so a probe is a single lookup.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from staymix.sources.workspace import materialize

MAX_BLOCKS = 1 << 19
_LANES = 8
_BLOCK_BITS = 64 * _LANES


def _block(key: Column, blocks: int) -> Column:
    return pmod(xxhash64(key), lit(blocks))


def _lane_bit_masks(key: Column) -> list[Column]:
    # A shift uses the low six bits of its distance, so each lane reads six bits of its own from one hash.
    choices = xxhash64(key, lit("lanes"))
    distances = (
        shiftright(choices, 6 * lane).bitwiseAND(63).cast("int")
        for lane in range(_LANES)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), distance)
        for distance in distances
    ]


@dataclass(frozen=True)
class BloomFilter:
    """A table with one row per block that has any bit set."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        bits_per_key: int = 16,
        max_blocks: int = MAX_BLOCKS,
    ) -> BloomFilter:
        """The filter of a column of a stored table.

        It never has more than ``max_blocks`` blocks of 64 bytes, and so can always be broadcast. More keys than fit
        only raise the share of false positives.
        """
        blocks = min(max_blocks, rows.count() * bits_per_key // _BLOCK_BITS + 1)
        lanes = array(*(bit_or(bit) for bit in _lane_bit_masks(col(key))))
        table = rows.groupBy(_block(col(key), blocks).alias("_block")).agg(
            lanes.alias("_lanes")
        )
        return cls(materialize(table), blocks)

    def probe(self, rows: DataFrame, key: str, flag: str) -> DataFrame:
        """Add the boolean ``flag``, which is false only where the key is surely absent. No row is shuffled."""
        found = rows.join(
            broadcast(self.table),
            _block(col(key), self.blocks) == col("_block"),
            "left",
        )
        are_set = (
            col("_lanes")[lane].bitwiseAND(bit) != 0
            for lane, bit in enumerate(_lane_bit_masks(col(key)))
        )
        return found.select(
            *rows.columns,
            coalesce(reduce(operator.and_, are_set), lit(False)).alias(flag),
        )
