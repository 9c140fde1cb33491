"""Download full datasets from a portal that only offers a paginated API.

Paging sequentially over one connection would be slow. Instead, the row count is queried first so that all offsets
are known up front, and the executors fetch the pages in parallel.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    explode_outer,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from staymix.operators.bounded import collect_bounded
from staymix.operators.joins import lookup_join
from staymix.sources.fields import portal_name, typed_field
from staymix.sources.files import read_whole_files
from staymix.sources.json_pages import parse_text_pages
from staymix.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 10_000
REQUEST_COLUMNS = ["dataset_tag", "row_filter", "page_limit", "page_offset"]
_NO_FILTER = "all"
_ORDER_FIELD = portal_name("row_id")
_RETRYABLE_STATUSES = {None, 200, 429, 500, 502, 503, 504}
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}


class IncompleteDownload(RuntimeError):
    """Raised when a dataset could not be downloaded completely and consistently."""


class Portal(Protocol):
    """A paginated data source. ``row_filter`` is a string returned by :func:`filter_key`."""

    def count(
        self, spark: SparkSession, datasets: Sequence[str], row_filter: str
    ) -> dict[str, int]:
        """Return the number of rows matching the filter in each dataset."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch the requested pages, adding ``http_status`` and ``body`` to a DataFrame with ``REQUEST_COLUMNS``."""


def filter_key(where: Mapping[str, object] | None) -> str:
    """Encode equality conditions as a URL query string, sorted by field name."""
    return urllib.parse.urlencode(sorted(where.items())) if where else _NO_FILTER


def parse_conditions(conditions: Sequence[str]) -> dict[str, str]:
    """Equality conditions from texts such as ``facility_name=General Hospital``."""
    if not all("=" in condition for condition in conditions):
        raise ValueError(f"Each of {list(conditions)} must have the form field=value.")
    return dict(condition.split("=", 1) for condition in conditions)


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. Both are None if no complete response is received."""
    try:
        with urllib.request.urlopen(url, timeout=120) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


def _is_valid_page(body: str | None) -> bool:
    try:
        records = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )


@dataclass(frozen=True)
class HttpPortal:
    """HTTP client for a portal that accepts ``$select``, ``$order``, ``$offset`` and ``$limit`` query parameters.

    At most ``connections`` requests run concurrently. Requests that time out, are throttled, or return an error
    object or a truncated page are retried with exponential backoff.
    """

    base_url: str
    connections: int = 8
    attempts: int = 5
    first_pause_seconds: float = 1.0
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    def count(
        self, spark: SparkSession, datasets: Sequence[str], row_filter: str
    ) -> dict[str, int]:
        return {
            tag: int(
                self._records(tag, row_filter, {"$select": "count(*)"})[0]["count"]
            )
            for tag in datasets
        }

    def count_by(self, dataset: str, field: str) -> list[tuple[str | None, int]]:
        """Return the row count for each value of a low-cardinality field, such as the facility."""
        query = {
            "$select": f"{field},count(*)",
            "$group": field,
            "$order": field,
            "$limit": PAGE_SIZE,
        }
        groups = []
        while page := self._records(
            dataset, _NO_FILTER, query | {"$offset": len(groups)}
        ):
            groups += page
        return [
            (
                None if group.get(field) is None else str(group[field]),
                int(group["count"]),
            )
            for group in groups
        ]

    def fetch(self, requests: DataFrame) -> DataFrame:
        def download_pages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, request in enumerate(batch.to_pylist()):
                    page_params = {
                        "$order": _ORDER_FIELD,
                        "$offset": request["page_offset"],
                        "$limit": request["page_limit"],
                        "$$exclude_system_fields": "false",
                    }
                    status, body = self._request(
                        request["dataset_tag"], request["row_filter"], page_params
                    )
                    response = batch.slice(index, 1).append_column(
                        "http_status", pa.array([status], pa.int32())
                    )
                    yield response.append_column("body", pa.array([body], pa.string()))

        schema = (
            StructType(list(requests.schema))
            .add("http_status", "integer")
            .add("body", "string")
        )
        return requests.repartition(self.connections, *REQUEST_COLUMNS).mapInArrow(
            download_pages, schema
        )

    def _records(self, dataset: str, row_filter: str, parameters: dict) -> list[dict]:
        status, body = self._request(dataset, row_filter, parameters)
        if status != 200 or not _is_valid_page(body):
            raise IncompleteDownload(
                f"Counting {dataset} failed; the last answer had status {status}."
            )
        return json.loads(body)

    def _request(
        self, dataset: str, row_filter: str, parameters: dict
    ) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode(parameters, safe="$:*()")
        if row_filter != _NO_FILTER:
            query += f"&{row_filter}"
        url = f"{self.base_url.rstrip('/')}/{urllib.parse.quote(dataset)}.json?{query}"
        status, body = self.get(url)
        for retry in range(self.attempts - 1):
            if (
                status not in _RETRYABLE_STATUSES
                or status == 200
                and _is_valid_page(body)
            ):
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            status, body = self.get(url)
        return status, body


@dataclass(frozen=True)
class PortalMirror:
    """An offline mirror that stores one file per page and serves only the exact requests it has recorded."""

    root: str

    def record(self, pages: DataFrame, counts: DataFrame) -> None:
        """Save pages (``REQUEST_COLUMNS`` and ``body``) and counts (``dataset_tag``, ``row_filter``, ``rows``)."""
        pages.select(*REQUEST_COLUMNS, "body").write.options(**_FAST_GZIP).partitionBy(
            *REQUEST_COLUMNS
        ).text(f"{self.root}/pages")
        counts.write.json(f"{self.root}/counts")

    def count(
        self, spark: SparkSession, datasets: Sequence[str], row_filter: str
    ) -> dict[str, int]:
        counts_df = spark.read.schema(
            "dataset_tag string, row_filter string, rows long"
        ).json(f"{self.root}/counts")
        requested_df = counts_df.where(
            col("dataset_tag").isin(list(datasets)) & (col("row_filter") == row_filter)
        )
        counts = {
            row.dataset_tag: row.rows
            for row in collect_bounded(requested_df, len(datasets), "counts")
        }
        if missing := sorted(set(datasets) - set(counts)):
            raise IncompleteDownload(
                f"The mirror has not recorded {missing} with the filter '{row_filter}'."
            )
        return counts

    def fetch(self, requests: DataFrame) -> DataFrame:
        files = read_whole_files(
            requests.sparkSession,
            f"{self.root}/pages",
            requests.select(*REQUEST_COLUMNS).schema,
        )
        pages = lookup_join(files, requests, REQUEST_COLUMNS, "left_semi")
        return pages.select(
            *REQUEST_COLUMNS, lit(200).alias("http_status"), col("value").alias("body")
        )


def open_portal(location: str) -> Portal:
    """Return an :class:`HttpPortal` for a base URL, or a :class:`PortalMirror` for a directory."""
    return (
        HttpPortal(location)
        if location.startswith(("http://", "https://"))
        else PortalMirror(location)
    )


def build_page_requests(
    spark: SparkSession, counts: Mapping[str, int], page_size: int, row_filter: str
) -> DataFrame:
    """Build page requests from dataset row counts, including the final partial page, which may be empty."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1.")
    counts_table = pa.table(
        {
            "dataset_tag": pa.array(counts, pa.string()),
            "rows": pa.array(counts.values(), pa.int64()),
        }
    )
    return spark.createDataFrame(counts_table).select(
        "dataset_tag",
        lit(row_filter).alias("row_filter"),
        lit(page_size).alias("page_limit"),
        explode(sequence(lit(0), "rows", lit(page_size))).alias("page_offset"),
    )


def scan_datasets(
    spark: SparkSession,
    portal: Portal,
    datasets: Sequence[str],
    columns: Sequence[str],
    page_size: int = PAGE_SIZE,
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read each row of the given datasets exactly once, optionally filtered by the equality conditions in ``where``.

    Returns ``dataset_tag``, ``page_offset``, ``row_id`` and the typed ``columns``; an empty page yields one row with
    a null ``row_id``. The result is materialized to avoid refetching. Raises :class:`IncompleteDownload` if a page
    is invalid, or if the rows do not match the portal's count because the dataset changed during the download.
    """
    row_filter = filter_key(where)
    expected_counts = portal.count(spark, datasets, row_filter)
    columns = ["row_id", *columns]
    pages = parse_text_pages(
        portal.fetch(
            build_page_requests(spark, expected_counts, page_size, row_filter)
        ),
        columns,
    )
    typed_columns = [
        typed_field(name, col("record")[portal_name(name)]) for name in columns
    ]
    exploded = pages.withColumn("record", explode_outer("records"))
    records = materialize(
        exploded.select("dataset_tag", "page_offset", "problem", *typed_columns)
    )

    counts_df = records.groupBy("dataset_tag").agg(
        F.count("problem"), F.count("row_id"), count_distinct("row_id")
    )
    actual_counts = {
        dataset: counts
        for dataset, *counts in collect_bounded(
            counts_df, len(expected_counts), "datasets"
        )
    }
    for dataset, expected_rows in expected_counts.items():
        invalid_pages, actual_rows, distinct_ids = actual_counts.get(dataset, (0, 0, 0))
        if invalid_pages or not expected_rows == actual_rows == distinct_ids:
            raise IncompleteDownload(
                f"{dataset} has {expected_rows} rows, but {actual_rows} were read, with {distinct_ids} ids and {invalid_pages} unusable pages."
            )
    return records.drop("problem")
