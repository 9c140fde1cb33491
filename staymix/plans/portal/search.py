"""Search on any field across all yearly datasets, tolerating schema drift between years."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    lit,
    map_keys,
    when,
)

from staymix.operators.bounded import distinct_values
from staymix.operators.crosstab import deduplicate_column_names
from staymix.operators.joins import lookup_join
from staymix.sources.files import write_csv
from staymix.sources.json_pages import whole_records
from staymix.sources.portal import parse_conditions
from staymix.sources.tables import only, read_portal_pages, read_table
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

Searches = Mapping[str, Mapping[str, str | None]]

OUTPUT_FIELDS = (
    "facility_name",
    "apr_drg_description",
    "length_of_stay",
    "patient_disposition",
    "source_of_payment_1",
    "emergency_entry",
)


def _field(name: str) -> Column:
    return col("fields")[name]


def union_datasets(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Materialize the stays of all cataloged datasets, with the catalog's year and all ``fields`` as strings."""
    return materialize(
        whole_records(lookup_join(pages, catalog, ["dataset_tag"]), ["discharge_year"])
    )


def run_searches(records: DataFrame, searches: Searches) -> DataFrame:
    """Return each record once per ``search_name`` whose conditions all match. A missing field never matches."""

    def matches_all(conditions: Mapping[str, str | None]) -> Column:
        return reduce(
            operator.and_,
            (_field(name) == value for name, value in conditions.items()),
            lit(True),
        )

    matched_names = array(
        *(when(matches_all(conditions), name) for name, conditions in searches.items())
    )
    return records.select(
        explode(array_compact(matched_names)).alias("search_name"), "*"
    )


def save_extracts(
    results: DataFrame, search_names: Sequence[str], fields: Sequence[str], run_dir: str
) -> None:
    """Write one CSV table per search, even if empty, with the year and a column for each of ``fields``."""
    field_columns = map(
        Column.alias,
        map(_field, fields),
        deduplicate_column_names(fields, ["discharge_year"]),
    )
    columns = ["discharge_year", *field_columns]
    for name in search_names:
        write_csv(
            results.where(col("search_name") == name).select(*columns),
            f"{run_dir}/search={quote(name, safe='')}",
        )


def build_default_searches(records: DataFrame) -> Searches:
    """Build searches for the highest-volume hospital's stays, all deaths, and Medicare-paid emergencies."""
    stay_counts = (
        records.groupBy(_field("facility_name").alias("name")).count().dropna()
    )
    top_facility = stay_counts.orderBy(desc("count"), "name").first()
    return {
        "hospital": {"facility_name": top_facility and top_facility.name},
        "deaths": {"patient_disposition": "Expired"},
        "emergency_medicare": {
            "emergency_entry": "true",
            "source_of_payment_1": "Medicare",
        },
    }


def _parse_searches(searches: Sequence[str]) -> Searches:
    parsed = {}
    for name, _, condition in (search.partition(":") for search in searches):
        parsed.setdefault(name, {}).update(parse_conditions([condition]))
    return parsed


def search_yearly_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    searches: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    shown_fields: Sequence[str] = OUTPUT_FIELDS,
) -> DataFrame:
    """Run named searches on any fields across all yearly datasets, and save each search's results as CSV.

    Searches use the format ``name:field=value``; repeat a name to add conditions. By default, the job searches for
    the highest-volume hospital's stays, all deaths, and Medicare-paid emergencies.
    """
    catalog = only(
        read_table(spark, data_dir, "dataset_catalog"), "discharge_year", years
    )
    records = union_datasets(read_portal_pages(spark, data_dir), catalog)
    search_specs = (
        _parse_searches(searches) if searches else build_default_searches(records)
    )
    results = materialize(run_searches(records, search_specs))
    fields = distinct_values(
        records.select(explode(map_keys("fields")).alias("field")), "field"
    )
    with new_run(spark, output_dir) as run_dir:
        save_extracts(results, list(search_specs), fields, run_dir)
    return results.select(
        "search_name",
        "row_id",
        "discharge_year",
        *(_field(name).alias(name) for name in shown_fields),
    )
