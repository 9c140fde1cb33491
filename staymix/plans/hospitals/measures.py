"""Common measures shared by the hospital stay analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from staymix.functions.stays import died, stay_days
from staymix.operators.distributions import histogram


def count_stays(
    discharges: DataFrame, keys: Sequence[Column | str], *measures: Column
) -> DataFrame:
    """Aggregate ``stays``, ``deaths`` and any additional ``measures`` by ``keys``."""
    return discharges.groupBy(*keys).agg(
        count("*").alias("stays"), count_if(died()).alias("deaths"), *measures
    )


def build_stay_histogram(
    discharges: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Count ``rows`` and ``deaths`` by ``keys`` and ``days``. Group-level measures can be derived from the result."""
    return histogram(
        discharges, keys, stay_days().alias("days"), count_if(died()).alias("deaths")
    )


def stay_and_death_aggregates() -> list[Column]:
    """Return expressions that sum stays and deaths over the output of :func:`build_stay_histogram`."""
    return [F.sum("rows").alias("stays"), F.sum("deaths").alias("deaths")]


def death_rate() -> Column:
    """Return the crude death rate: deaths per stay, without risk adjustment."""
    return col("deaths") / col("stays")
