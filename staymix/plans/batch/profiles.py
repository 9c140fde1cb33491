"""The main batch job: a profile of every facility and year by diagnosis-related group (DRG)."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from staymix.operators.bounded import distinct_values
from staymix.operators.crosstab import pivot_counts
from staymix.operators.distributions import histogram_percentile, histogram_sum
from staymix.operators.joins import broadcast_if_small
from staymix.operators.partitioning import deal_by, repartition_by_key
from staymix.plans.batch.landing import manifest_key, filter_by_facility_years
from staymix.plans.hospitals.preparation import validate_facility_years, prepare_stays
from staymix.session import run_concurrently
from staymix.sources.files import empty_table, partition_path, write_csv
from staymix.sources.schemas import FACILITY_YEAR
from staymix.sources.store import PartitionStore
from staymix.sources.tables import only, read_discharges
from staymix.sources.versions import new_run, output_root
from staymix.sources.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Maps each case-mix dimension to the column name prefix for its categories.
BREAKDOWN_PREFIXES = {
    "age_group": "year: ",
    "apr_severity_of_illness_code_with_description": "APR severity: ",
    "apr_risk_of_mortality": "mortality risk: ",
    "gender": "gender: ",
    "source_of_payment_1": "ins: ",
}

_FACILITY_LABEL = "facility_id_with_description"
_DRG_LABEL = "apr_drg_code_with_description"
_DAYS = "length_of_stay_number"

# Partition CSV output by copies of the keys so that the original columns remain in the data files.
_PARTITION_COLUMNS = dict(zip(["year", "facility"], FACILITY_YEAR))

log = logging.getLogger(__name__)


def _aggregate_by_drg(prepared_stays: DataFrame) -> DataFrame:
    """Aggregate the profiles in a single scan, collecting the distinct ``facility_labels`` of each."""
    group_keys = ["drg_key", *FACILITY_YEAR]
    dimensions = [_DAYS, *BREAKDOWN_PREFIXES]
    label_columns = [_FACILITY_LABEL, _DRG_LABEL]
    # Count each dimension in its own grouping set, using a compact hash key. The long labels get a separate set.
    counts = (
        prepared_stays.withColumn("drg_key", xxhash64(_DRG_LABEL))
        .groupingSets(
            [
                [*group_keys, *label_columns],
                *([*group_keys, name] for name in dimensions),
            ],
            *group_keys,
            *label_columns,
            *dimensions,
        )
        .agg(
            count("*").alias("rows"), count_if("in_hospital_mortality").alias("deaths")
        )
    )
    stay_count, death_count = (
        F.sum(when(col(_DAYS).isNotNull(), col(name))) for name in ("rows", "deaths")
    )
    percentiles = histogram_percentile(
        _DAYS, [percent / 100 for percent in PERCENTILES]
    )
    category_name = coalesce(
        *(concat(lit(prefix), column) for column, prefix in BREAKDOWN_PREFIXES.items())
    )
    breakdown_entry = when(
        category_name.isNotNull(),
        struct(category_name.alias("name"), col("rows").alias("stays")),
    )
    profiles = (
        deal_by(counts, FACILITY_YEAR)
        .groupBy(*group_keys)
        .agg(
            collect_set(_FACILITY_LABEL).alias("facility_labels"),
            F.max(_DRG_LABEL).alias(_DRG_LABEL),
            stay_count.alias("number_of_discharges"),
            death_count.alias("in_hospital_mortality_sum"),
            (death_count / stay_count).alias("in_hospital_mortality_rate"),
            (histogram_sum(_DAYS) / stay_count).alias(f"{_DAYS}_mean"),
            histogram_sum(_DAYS).alias(f"{_DAYS}_sum"),
            *(
                percentiles[index].alias(f"{_DAYS}_percentile_{percent:02d}th")
                for index, percent in enumerate(PERCENTILES)
            ),
            sort_array(collect_list(breakdown_entry)).alias("breakdown"),
        )
    )
    return profiles.drop("drg_key")


def profile_by_drg(prepared_stays: DataFrame) -> DataFrame:
    """Compute volume, deaths, length-of-stay percentiles and case mix per facility, year and DRG.

    Expects prepared stays with a non-null length of stay. ``breakdown`` holds the stay count of each observed
    category. A facility renamed during the year gets the label of its first stay; only those facility-years are read
    a second time. The result is materialized.
    """
    profiles = materialize(_aggregate_by_drg(prepared_stays))
    observed_labels = profiles.select(
        *FACILITY_YEAR, explode("facility_labels").alias("label")
    )
    observed_labels = materialize(
        observed_labels.groupBy(*FACILITY_YEAR).agg(
            collect_set("label").alias("labels")
        )
    )
    resolved_labels = observed_labels.where(size("labels") == 1).select(
        *FACILITY_YEAR, col("labels")[0].alias(_FACILITY_LABEL)
    )
    if not (renamed_facilities := observed_labels.where(size("labels") > 1)).isEmpty():
        stays = prepared_stays.join(
            broadcast_if_small(renamed_facilities), FACILITY_YEAR, "left_semi"
        )
        resolved_labels = materialize(
            resolved_labels.union(
                stays.groupBy(*FACILITY_YEAR).agg(min_by(_FACILITY_LABEL, "row_id"))
            )
        )
    return resolved_labels.join(profiles.drop("facility_labels"), FACILITY_YEAR)


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            partition_column: col(key)
            for partition_column, key in _PARTITION_COLUMNS.items()
        }
    )


def write_summaries(prepared_stays: DataFrame, run_dir: str) -> DataFrame:
    """Write DRG profiles as CSV with one count column per category, and return them in their pre-pivot form.

    ``summaries`` holds one table per facility-year, and ``combined`` holds all of them in a single table.
    """
    profiles = profile_by_drg(prepared_stays)
    pivoted_profiles = pivot_counts(profiles, "breakdown")
    partitioned_profiles = _with_partition_columns(
        deal_by(pivoted_profiles, FACILITY_YEAR)
    )
    run_concurrently(
        prepared_stays.sparkSession,
        lambda: write_csv(
            partitioned_profiles, f"{run_dir}/summaries", list(_PARTITION_COLUMNS)
        ),
        lambda: write_csv(pivoted_profiles, f"{run_dir}/combined"),
    )
    return profiles


def write_manifest(
    store: PartitionStore, profiled_keys: DataFrame, run_dir: str
) -> None:
    """Write the JSON ``manifest`` with the detail and summary paths of each facility-year in ``profiled_keys``."""
    entries = _with_partition_columns(
        store.partitions().join(profiled_keys, store.keys, "left_semi")
    )
    summary_path = partition_path(
        lit(f"{run_dir}/summaries"), list(_PARTITION_COLUMNS)
    ).alias("summary_path")
    path_columns = [col("path").alias("detail_path"), summary_path]
    entries.select(manifest_key(), *FACILITY_YEAR, *path_columns).write.json(
        f"{run_dir}/manifest"
    )


def run_profiles(discharges: DataFrame, root: str, refresh: bool = False) -> DataFrame:
    """Profile all valid facility-years in ``discharges`` and return the profiles.

    Prepared stays are stored under ``root/prepared_stays``. Unless ``refresh`` is set, a stored facility-year is
    reused even if its source rows have changed. A new version under ``root/runs`` contains ``summaries``,
    ``combined``, ``manifest`` and ``rejected``, a JSON report of the rejected facility-years and the reasons.
    """
    spark = discharges.sparkSession
    store = PartitionStore(
        spark, f"{root}/prepared_stays", prepare_stays(discharges).schema, FACILITY_YEAR
    )
    reused_keys = reused_stays = empty_table(spark, store.schema)
    if store.exists() and not refresh:
        source_keys = materialize(discharges.select(*FACILITY_YEAR).distinct())
        reused_keys = source_keys.join(store.partitions(), FACILITY_YEAR, "left_semi")
        reused_stays = filter_by_facility_years(store.read(), source_keys)
        pending_years = distinct_values(store.missing(source_keys), "discharge_year")
        discharges = store.missing(only(discharges, "discharge_year", pending_years))
    accepted, rejected = validate_facility_years(discharges)
    has_new_partitions = not accepted.isEmpty()
    fetched_stays = (
        filter_by_facility_years(discharges, accepted)
        if has_new_partitions
        else discharges.limit(0)
    )

    def store_and_report(run_dir: str) -> None:
        if has_new_partitions:
            # Prepare after repartitioning to avoid shuffling the derived columns.
            store.replace(
                prepare_stays(repartition_by_key(fetched_stays, FACILITY_YEAR)),
                sizes=accepted,
            )
        write_manifest(
            store,
            accepted.select(*FACILITY_YEAR).union(reused_keys.select(*FACILITY_YEAR)),
            run_dir,
        )
        rejected.write.json(f"{run_dir}/rejected")
        log.info(
            "Left out %d facility-years; see %s/rejected.", rejected.count(), run_dir
        )

    with new_run(spark, f"{root}/runs") as run_dir:
        stays = prepare_stays(fetched_stays).unionByName(reused_stays)
        profiles, _ = run_concurrently(
            spark,
            lambda: write_summaries(stays, run_dir),
            lambda: store_and_report(run_dir),
        )
    return profiles


def facility_drg_profile_table(
    spark: SparkSession,
    data_dir: str,
    facility_ids: Sequence[int] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return profiles of some or all facilities as a wide table, one column per category, without storing stays."""
    discharges = only(
        read_discharges(spark, data_dir, years), "facility_id", facility_ids
    )
    accepted, _ = validate_facility_years(discharges)
    profiles = profile_by_drg(
        prepare_stays(filter_by_facility_years(discharges, accepted))
    )
    return pivot_counts(profiles, "breakdown")


def profile_all_facilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Profile every facility-year by DRG, storing the stays and writing a manifest and a combined table."""
    return run_profiles(
        read_discharges(spark, data_dir, years), output_root(spark, output_dir), refresh
    )
