"""Shared definitions of length of stay and in-hospital mortality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from staymix.functions.parsing import parse_decimal, parse_top_coded_integer

# Stays of this many days or more are top-coded as "120 +" to prevent patient re-identification.
MAX_REPORTED_STAY_DAYS = 120


def stay_days() -> Column:
    """Return the length of stay in whole days, treating ``120 +`` as 120 and other non-integer values as null."""
    return parse_top_coded_integer(col("length_of_stay"), MAX_REPORTED_STAY_DAYS)


def known_days() -> Column:
    """Return the exact length of stay in days. ``120 +`` is only a lower bound, so it yields null."""
    return parse_decimal(col("length_of_stay"))


def died() -> Column:
    """Return whether the patient died in hospital, or false if the disposition is null."""
    return col("patient_disposition").eqNullSafe("Expired")
