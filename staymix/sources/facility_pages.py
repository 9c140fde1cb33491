"""Paginated sources of stays by facility and dataset: the live portal or its recorded responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, greatest, lit, sequence

from staymix.operators.joins import lookup_join
from staymix.operators.projections import filter_not_null
from staymix.sources.fields import typed_field
from staymix.sources.paging import DOWNLOAD
from staymix.sources.portal import PAGE_SIZE, HttpPortal
from staymix.sources.tables import only


class PageSource(Protocol):
    """The portal interface required by the batch job."""

    def downloads(self, spark: SparkSession, datasets: Sequence[str]) -> DataFrame:
        """Return one row per ``dataset_tag`` and ``facility_id``. Extra columns are passed on to :meth:`responses`."""

    def responses(self, requests: DataFrame) -> DataFrame:
        """Return each requested download's responses from its ``start`` offset on, with the ``portal_pages`` columns.

        Implementations retry invalid pages and may return either every attempt or only the last.
        """


@dataclass(frozen=True)
class RecordedPages:
    """Replays recorded responses. For a given request, a higher ``response_id`` means a later attempt."""

    pages: DataFrame

    def downloads(self, spark: SparkSession, datasets: Sequence[str]) -> DataFrame:
        return only(self.pages, "dataset_tag", datasets).select(*DOWNLOAD).distinct()

    def responses(self, requests: DataFrame) -> DataFrame:
        requested_pages = lookup_join(
            self.pages, requests.select(*DOWNLOAD, "start"), DOWNLOAD
        )
        return requested_pages.where(col("page_offset") >= col("start"))


@dataclass(frozen=True)
class LivePages:
    """Queries the portal for each facility's stay count, then fetches all pages in parallel."""

    portal: HttpPortal
    page_size: int = PAGE_SIZE

    def downloads(self, spark: SparkSession, datasets: Sequence[str]) -> DataFrame:
        counts = [
            (tag, *group)
            for tag in datasets
            for group in self.portal.count_by(tag, "facility_id")
        ]
        counts_df = spark.createDataFrame(
            counts, "dataset_tag string, facility string, rows long"
        )
        by_facility = counts_df.groupBy(
            "dataset_tag", typed_field("facility_id", col("facility"))
        )
        return filter_not_null(
            by_facility.agg(F.sum("rows").alias("rows")), "facility_id"
        )

    def responses(self, requests: DataFrame) -> DataFrame:
        page_requests = requests.select(
            *DOWNLOAD,
            concat(lit("facility_id="), "facility_id").alias("row_filter"),
            lit(self.page_size).alias("page_limit"),
            explode(
                sequence("start", greatest("start", "rows"), lit(self.page_size))
            ).alias("page_offset"),
        )
        return self.portal.fetch(page_requests).withColumn("response_id", lit(0))
