"""Mean distance between the mixes of each label pair, computed exactly or estimated in linear time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from staymix.operators import tiles
from staymix.operators.blocks import BLOCK_ROWS, Blocks, run_tiles, with_roles
from staymix.operators.joins import lookup_join
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import number_rows
from staymix.sources.workspace import materialize

PANEL_ROWS = 64
_POSITION_BITS = 48


def mean_label_distances(mixes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute the number of ``pairs`` and their exact ``mean_distance`` for each ``label_a`` <= ``label_b``."""
    blocks = Blocks(filter_not_null(mixes, "label"), block_rows)
    return _aggregate_label_means(
        blocks.meet_once(math.inf, tiles.label_sums, tiles.LABEL_SUMS_SCHEMA)
    )


def estimate_label_distances(
    mixes: DataFrame, panel_rows: int = PANEL_ROWS
) -> DataFrame:
    """Estimate :func:`mean_label_distances` for the mixes of one scope. ``pairs`` is exact.

    Each label's mixes are randomly split into a power-of-two number of buckets (*panels*). Each panel is compared with
    one panel from every label that has the same number of panels or fewer. Every mix is therefore used equally often,
    which avoids the error that sampling mixes would introduce. Labels too small to split are compared exhaustively.
    """
    labelled_df = filter_not_null(mixes, "label").drop("total")
    log2_panels = floor(log2(greatest(count("*") / panel_rows, lit(1))))
    label_sizes = materialize(
        labelled_df.groupBy("label").agg(
            count("*").alias("size"), log2_panels.alias("doublings")
        )
    )
    num_tiles = 2 ** (label_sizes.agg(F.max("doublings")).first()[0] or 0)

    num_panels = F.pow(2, "doublings").cast("long")
    permuted_df = number_rows(labelled_df, ["label", xxhash64("id"), "id"], "position")
    tile_rows = (
        lookup_join(permuted_df, label_sizes.drop("size"), ["label"]).withColumn(
            "meeting",
            explode(
                sequence(pmod("position", num_panels), lit(num_tiles - 1), num_panels)
            ),
        )
        # A pair is counted from its lower-position side, so labels with more panels must sort first.
        .withColumn(
            "position", col("position") - shiftleft("doublings", _POSITION_BITS)
        )
    )
    tile_rows = with_roles(tile_rows, query=col("meeting") < num_panels, target=True)
    means_df = _aggregate_label_means(
        run_tiles(tile_rows, ["meeting"], tiles.label_sums, tiles.LABEL_SUMS_SCHEMA)
    )

    for side in "ab":
        means_df = means_df.join(
            label_sizes.select("label", "size").toDF(f"label_{side}", f"size_{side}"),
            f"label_{side}",
        )
    same_label_pairs = expr("size_a * (size_a - 1) div 2")
    num_pairs = when(col("label_a") == col("label_b"), same_label_pairs).otherwise(
        col("size_a") * col("size_b")
    )
    return means_df.select(
        "label_a", "label_b", num_pairs.alias("pairs"), "mean_distance"
    )


def _aggregate_label_means(partial_sums: DataFrame) -> DataFrame:
    label_pair = [
        least("label_a", "label_b").alias("label_a"),
        greatest("label_a", "label_b").alias("label_b"),
    ]
    return partial_sums.groupBy(*label_pair).agg(
        F.sum("pairs").alias("pairs"),
        (F.sum("total") / F.sum("pairs")).alias("mean_distance"),
    )
