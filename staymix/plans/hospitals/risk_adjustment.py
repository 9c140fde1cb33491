"""Risk-adjusted facility mortality: observed deaths compared with those expected from the case mix."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    ceil,
    col,
    desc,
    greatest,
    lit,
    percentile,
    sinh,
    sqrt,
    try_divide,
    when,
)

from staymix.functions.arithmetic import zero_if_negligible
from staymix.operators.joins import with_group_totals
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import number_rows
from staymix.plans.hospitals.measures import count_stays, death_rate
from staymix.sources.schemas import FACILITY_YEAR
from staymix.sources.tables import read_discharges
from staymix.sources.workspace import materialize

_STRATUM = ["discharge_year", "apr_drg_code", "apr_risk_of_mortality"]

# Lower bound on the prior standard deviation, so true ratios can vary even when the data shows no overdispersion.
MIN_SPREAD = 0.05

# The prior variance is estimated at this weighted quantile. A facility's weight increases with its expected deaths and
# reaches a quarter of the maximum at _QUARTER_WEIGHT_DEATHS.
_SPREAD_QUANTILE = 0.85
_QUARTER_WEIGHT_DEATHS = 3


def expected_deaths(discharges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``stays``, ``deaths``, ``expected_deaths`` and the death count ``variance`` per facility or facility-year.

    A stay's risk is the death rate of all stays with the same year, DRG and risk class (indirect standardisation).
    """
    counts = materialize(count_stays(discharges, [*_STRATUM, "facility_id"]))
    counts = with_group_totals(
        counts,
        _STRATUM,
        (F.sum("deaths") / F.sum("stays")).alias("risk"),
        split_by="facility_id",
    )
    stays, risk = col("stays"), col("risk")
    return (
        filter_not_null(counts, "facility_id")
        .groupBy(*keys)
        .agg(
            F.sum(stays).alias("stays"),
            F.sum("deaths").alias("deaths"),
            F.sum(stays * risk).alias("expected_deaths"),
            F.sum(stays * risk * (1 - risk)).alias("variance"),
        )
    )


def compute_standardised_ratios(discharges: DataFrame) -> DataFrame:
    """Compute the observed-to-expected mortality ratio and the z-score of excess deaths per facility-year."""
    z_score = try_divide(col("deaths") - col("expected_deaths"), sqrt("variance"))
    measures = {
        "mortality_ratio": try_divide("deaths", "expected_deaths"),
        "z_score": zero_if_negligible(z_score, 1e-9),
    }
    return (
        expected_deaths(discharges, FACILITY_YEAR)
        .withColumns(measures)
        .drop("variance")
    )


def estimate_shrunken_rates(
    discharges: DataFrame, confidence: float = 0.95, min_prior_std: float = MIN_SPREAD
) -> DataFrame:
    """Estimate risk-standardised death rates with an empirical Bayes Poisson-gamma model, ranked highest first.

    Each facility's true observed-to-expected ratio has a gamma prior estimated from all facilities. The posterior
    mean weights the observed ratio by ``reliability`` and the prior mean by ``1 - reliability``, so sampling noise
    cannot push a small hospital to the top of the ranking. ``standardised_rate`` is the posterior mean multiplied by
    the overall expected rate. ``verdict`` is ``higher`` or ``lower`` if the credible interval lies entirely above or
    below the overall rate, and ``as_expected`` otherwise.
    """
    facilities = materialize(expected_deaths(discharges, ["facility_id"]))
    deaths = col("deaths")
    expected = col("expected_deaths")
    overall = facilities.agg(
        try_divide(F.sum(deaths), F.sum(expected)), F.sum(expected) / F.sum("stays")
    ).first()
    prior_mean = overall[0] or 1.0
    base_rate = overall[1] or 0.0

    prior_weight = prior_mean / max(
        _estimate_prior_variance(facilities), min_prior_std**2
    )
    posterior_shape = deaths + prior_mean * prior_weight
    posterior_weight = expected + prior_weight
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    low, high = (
        base_rate * _gamma_quantile(posterior_shape, z_score) / posterior_weight
        for z_score in (-z, z)
    )
    verdict = (
        when(low > base_rate * prior_mean, "higher")
        .when(high < base_rate * prior_mean, "lower")
        .otherwise("as_expected")
    )
    rates = facilities.select(
        "facility_id",
        "stays",
        "deaths",
        "expected_deaths",
        death_rate().alias("crude_rate"),
        (expected / posterior_weight).alias("reliability"),
        (base_rate * posterior_shape / posterior_weight).alias("standardised_rate"),
        low.alias("rate_low"),
        high.alias("rate_high"),
        verdict.alias("verdict"),
    )
    ranked = number_rows(rates, [desc("standardised_rate"), "facility_id"], "rate_rank")
    return ranked.withColumn("rate_rank", col("rate_rank") + 1)


def _estimate_prior_variance(facilities: DataFrame) -> float:
    """Estimate the variance of facility mortality ratios around their median, in excess of sampling variance.

    After a square-root (Anscombe) transform, a facility's deviation is approximately normal, with unit sampling
    variance plus a term that grows with its size. Quantile matching keeps the estimate robust to outliers. With moment
    matching, a single hospice could inflate the variance enough to eliminate shrinkage for every facility.
    """
    deaths = col("deaths")
    expected = col("expected_deaths")
    weight = ceil(1e6 * (expected / (expected + _QUARTER_WEIGHT_DEATHS)) ** 2)

    def weighted_quantile(value: Column, quantile: float) -> float | None:
        # Round on a logarithmic scale to bound the number of distinct values in the aggregation buffer.
        return facilities.agg(
            sinh(percentile(F.round(asinh(value), 4), quantile, weight))
        ).first()[0]

    median_ratio = weighted_quantile(try_divide(deaths, expected), 0.5) or 1.0
    deviation = 2 * (sqrt(deaths + 3 / 8) - sqrt(median_ratio * expected + 3 / 8))
    z = NormalDist().inv_cdf((1 + _SPREAD_QUANTILE) / 2)
    return (
        weighted_quantile(
            try_divide(median_ratio * ((deviation / z) ** 2 - 1), expected),
            _SPREAD_QUANTILE,
        )
        or 0.0
    )


def _gamma_quantile(shape: Column, z: float) -> Column:
    """Approximate the quantile of a unit-scale gamma distribution at the normal score ``z`` (Wilson-Hilferty)."""
    return shape * greatest(1 - 1 / (9 * shape) + z / (3 * sqrt(shape)), lit(0.0)) ** 3


def risk_adjusted_mortality(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Compare each facility's yearly deaths with those expected from its case mix."""
    return compute_standardised_ratios(read_discharges(spark, data_dir, years))


def facility_mortality_shrinkage(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    confidence: float = 0.95,
    least_spread: float = MIN_SPREAD,
) -> DataFrame:
    """Estimate risk-standardised death rates with credible intervals, shrinking small facilities towards the mean."""
    return estimate_shrunken_rates(
        read_discharges(spark, data_dir, years), confidence, least_spread
    )
