"""Exact percentiles, box plots and density curves, all computed from histograms.

A histogram has one row per group and distinct value, with its frequency in ``rows``. Counts are combined map-side,
so a group of any size is reduced to its distinct values before any shuffle or sort.
This suits discrete measures such as days or drug counts. For continuous measures, use ``percentile_approx``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    when,
)

from staymix.functions.arithmetic import sum_or_zero, zero_if_negligible
from staymix.operators.joins import lookup_join
from staymix.operators.partitioning import deal_by
from staymix.operators.projections import filter_not_null
from staymix.sources.workspace import materialize

WHISKER_IQR_MULTIPLIER = 1.5
DENSITY_POINTS = 100
_KDE_CUT_BANDWIDTHS = 2


def histogram(
    df: DataFrame,
    keys: Sequence[Column | str],
    value_col: Column | str,
    *measures: Column,
) -> DataFrame:
    """Count ``rows`` per group and value, including nulls, along with any other additive ``measures``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("rows"), *measures)


def histogram_count(value_col: str) -> Column:
    """Return an aggregate for the count of non-null values in a histogram."""
    return sum_or_zero(when(col(value_col).isNotNull(), col("rows")))


def histogram_sum(value_col: str) -> Column:
    """Return an aggregate for the frequency-weighted sum of the values in a histogram."""
    return F.sum(col(value_col) * col("rows"))


def histogram_mean(value_col: str) -> Column:
    """Return an aggregate for the mean of the non-null values in a histogram."""
    return try_divide(histogram_sum(value_col), histogram_count(value_col))


def histogram_percentile(value_col: str, quantiles: float | Sequence[float]) -> Column:
    """Return an aggregate for a linearly interpolated percentile of a histogram, or an array of several."""
    return percentile(value_col, quantiles, col("rows"))


def histogram_median(value_col: str) -> Column:
    """Return an aggregate for the median of the non-null values in a histogram."""
    return histogram_percentile(value_col, 0.5)


def _fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    return q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (
        q3 - q1
    )


def outlier_points(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the outlier rows counted by :func:`box_stats`, with their ``side`` (low or high) and its ``fence``."""
    quartiles = histogram_percentile(value_col, [0.25, 0.75])
    fences = array(*_fences(quartiles[0], quartiles[1])).alias("_fences")
    fences_df = materialize(histogram(df, keys, value_col).groupBy(*keys).agg(fences))
    lower = col("_fences")[0]
    upper = col("_fences")[1]
    is_low = col(value_col) < lower
    side = when(is_low, "low").otherwise("high")
    fence = when(is_low, lower).otherwise(upper)
    outliers_df = lookup_join(df, fences_df, keys).where(
        ~col(value_col).between(lower, upper)
    )
    return outliers_df.select(*df.columns, side.alias("side"), fence.alias("fence"))


def box_stats(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute box plot statistics for each group in a histogram.

    Returns ``rows``, ``q1``, ``median``, ``q3``, ``upper_fence``, ``whisker_low``, ``whisker_high`` and ``outliers``.
    The fences are 1.5 IQR beyond the quartiles, and the whiskers end at the most extreme values within them.
    """
    quartiles = histogram_percentile(value_col, [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*keys)
    )
    q1, median, q3 = (col("_quartiles")[index] for index in range(3))
    lower_fence, upper_fence = _fences(q1, q3)
    observed = col(value_col).cast("double")
    return (
        filter_not_null(histogram_df, value_col)
        .withColumn("_quartiles", quartiles)
        .groupBy(*keys, "_quartiles")
        .agg(
            F.sum("rows").alias("rows"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            upper_fence.alias("upper_fence"),
            least(F.min(when(observed >= lower_fence, observed)), q1).alias(
                "whisker_low"
            ),
            greatest(F.max(when(observed <= upper_fence, observed)), q3).alias(
                "whisker_high"
            ),
            sum_or_zero(
                when(~observed.between(lower_fence, upper_fence), col("rows"))
            ).alias("outliers"),
        )
        .drop("_quartiles")
    )


def kernel_density(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Compute a kernel density estimate for each group in a histogram, for use in violin plots.

    Returns ``point``, ``rows``, the value column and ``density``. The kernel is Gaussian with Scott's bandwidth, and
    the grid extends two bandwidths past the extremes. Groups with fewer than two distinct values are omitted.
    """
    window = Window.partitionBy(*keys)
    observed = col(value_col).cast("double")
    weight = col("rows")
    group_size = col("_size")
    stddev = sqrt(
        try_divide(
            F.sum(weight * (observed - col("_mean")) ** 2).over(window), group_size - 1
        )
    )
    stats_df = (
        filter_not_null(histogram_df, value_col)
        .transform(deal_by, keys)
        .withColumns(
            {
                "_size": F.sum(weight).over(window),
                "_mean": F.sum(weight * observed).over(window)
                / F.sum(weight).over(window),
                "_lowest": F.min(observed).over(window),
                "_highest": F.max(observed).over(window),
            }
        )
        .where(col("_lowest") < col("_highest"))
        .withColumn("_bandwidth", stddev * group_size**-0.2)
    )

    bandwidth = col("_bandwidth")
    grid_start = col("_lowest") - _KDE_CUT_BANDWIDTHS * bandwidth
    grid_end = col("_highest") + _KDE_CUT_BANDWIDTHS * bandwidth
    grid_value = grid_start + col("point") * (grid_end - grid_start) / (num_points - 1)
    z = (grid_value - observed) / bandwidth
    contribution = (
        weight * exp(-0.5 * z * z) / (group_size * bandwidth * math.sqrt(2 * math.pi))
    )
    return (
        stats_df.withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy(*keys, "point")
        .agg(
            F.max(group_size).alias("rows"),
            F.max(grid_value).alias(value_col),
            zero_if_negligible(F.sum(contribution), 1e-12).alias("density"),
        )
    )
