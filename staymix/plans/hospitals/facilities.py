"""Facility entity resolution and similarity search.

Facility names and IDs change over time, and some facilities share a name, so results differ by grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    nullif,
    struct,
    try_divide,
)

from staymix.functions.stays import stay_days
from staymix.operators.components import connected_components
from staymix.operators.joins import with_group_totals
from staymix.operators.mixes import build_mixes
from staymix.operators.neighbours import nearest_neighbours_excluding_self
from staymix.operators.projections import filter_not_null
from staymix.plans.hospitals.measures import count_stays, death_rate
from staymix.sources.schemas import FACILITY_YEAR
from staymix.sources.tables import read_discharges
from staymix.sources.workspace import materialize


def build_name_history(discharges: DataFrame) -> DataFrame:
    """Return each (ID, name) pair with its year range. An ID's latest name is current, with ties broken by stay count."""
    id_name_pairs = (
        filter_not_null(discharges, "facility_id", "facility_name")
        .groupBy("facility_id", "facility_name")
        .agg(
            count("*").alias("stays"),
            F.min("discharge_year").alias("first_year"),
            F.max("discharge_year").alias("last_year"),
        )
        .transform(materialize)
    )
    current_name = min_by(
        "facility_name", struct(-col("last_year"), -col("stays"), "facility_name")
    )
    id_stats = id_name_pairs.groupBy("facility_id").agg(
        count("*").alias("names_of_id"), current_name.alias("current")
    )
    name_stats = id_name_pairs.groupBy("facility_name").agg(
        count("*").alias("ids_of_name")
    )
    is_current = (col("facility_name") == col("current")).alias("is_current")
    joined = id_name_pairs.join(id_stats, "facility_id").join(
        name_stats, "facility_name"
    )
    return joined.select(
        *id_name_pairs.columns, "names_of_id", "ids_of_name", is_current
    )


def resolve_identities(discharges: DataFrame) -> DataFrame:
    """Group facility IDs into connected components linked by shared names, using the minimum ID as ``group_id``."""
    name = nullif("facility_name", lit("")).alias("name")
    facility_names = filter_not_null(discharges, "facility_id").select(
        "facility_id", name
    )
    id_name_pairs = materialize(
        facility_names.groupBy("facility_id", "name").agg(count("*").alias("stays"))
    )

    # Linking each ID to the minimum ID with the same name gives the same components as linking every pair.
    edges = id_name_pairs.join(
        id_name_pairs.groupBy("name").agg(F.min("facility_id").alias("lowest")), "name"
    )
    components = connected_components(edges, "facility_id", "lowest").withColumnRenamed(
        "node", "facility_id"
    )
    grouped = id_name_pairs.join(components, "facility_id", "left")
    grouped = grouped.withColumn("group_id", coalesce("component", "facility_id"))
    totals = [
        count_distinct("facility_id").alias("group_ids"),
        count_distinct("name").alias("group_names"),
        F.sum("stays").alias("group_stays"),
    ]
    grouped = with_group_totals(grouped, ["group_id"], *totals, split_by="facility_id")
    return grouped.drop("name", "stays", "component").distinct()


def compute_identity_trends(discharges: DataFrame) -> DataFrame:
    """Compute volume, mortality, mean length of stay and ID count per resolved facility and year."""
    identities = materialize(
        resolve_identities(discharges).select("facility_id", "group_id")
    )
    days = stay_days()
    yearly_counts = count_stays(
        discharges, FACILITY_YEAR, F.sum(days).alias("days"), count(days).alias("known")
    )
    return (
        yearly_counts.join(identities, "facility_id")
        .groupBy("group_id", "discharge_year")
        .agg(
            count("*").alias("ids"),
            F.sum("stays").alias("stays"),
            F.sum("deaths").alias("deaths"),
            try_divide(F.sum("days"), F.sum("known")).alias("mean_days"),
        )
        .withColumn("death_rate", death_rate())
    )


def find_nearest_peers(discharges: DataFrame, peers: int = 5) -> DataFrame:
    """Find each facility's nearest neighbours by share of stays per DRG, with facility and peer death rates."""
    keys = ["facility_id", "apr_drg_code"]
    drg_counts = materialize(count_stays(filter_not_null(discharges, *keys), keys))
    rates = drg_counts.groupBy("facility_id").agg(
        (F.sum("deaths") / F.sum("stays")).alias("death_rate")
    )
    return (
        nearest_neighbours_excluding_self(
            build_mixes(drg_counts, "facility_id", "apr_drg_code", col("stays")), peers
        )
        .withColumnsRenamed(
            {"id": "facility_id", "rank": "peer_rank", "neighbour": "peer_facility_id"}
        )
        .join(rates, "facility_id")
        .join(rates.toDF("peer_facility_id", "peer_death_rate"), "peer_facility_id")
        .select(
            "facility_id",
            "peer_rank",
            "peer_facility_id",
            "distance",
            "death_rate",
            "peer_death_rate",
        )
    )


def facility_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facility name history, showing where IDs and names do not map one-to-one."""
    return build_name_history(read_discharges(spark, data_dir))


def facility_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renamed or renumbered facility to a single identity for trend analysis."""
    return resolve_identities(read_discharges(spark, data_dir))


def facility_identity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each facility's yearly volume, mortality and length of stay across name and ID changes."""
    return compute_identity_trends(read_discharges(spark, data_dir))


def similar_facilities(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    peers: int = 5,
) -> DataFrame:
    """Find each facility's nearest peers by diagnosis mix for benchmarking."""
    return find_nearest_peers(read_discharges(spark, data_dir, years), peers)
