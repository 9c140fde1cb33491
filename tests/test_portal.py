import json
import subprocess
import sys
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from staymix.plans.hospitals.volumes import disposition_counts
from staymix.plans.portal.batch import run_portal_batch
from staymix.plans.portal.download import (
    download_discharges,
    download_prescriptions,
    build_page_log,
)
from staymix.plans.portal.ingest import ingest_portal_pages, portal_facility_profile
from staymix.plans.portal.search import search_yearly_datasets
from staymix.sources.facility_pages import LivePages
from staymix.sources.portal import (
    REQUEST_COLUMNS,
    HttpPortal,
    IncompleteDownload,
    PortalMirror,
    scan_datasets,
)
from staymix.sources.versions import Versions
from tests.support import collect_sorted_rows, write_tables


def fake_portal(size, claimed_extra=0, failures_per_request=0):
    """Return an ``HttpPortal`` that serves synthetic records from memory."""
    records = [
        {":id": f"row-{index}", "gender": "FM"[index % 2]} for index in range(size)
    ]
    attempts_by_url = {}

    def fake_get(url):
        attempts_by_url[url] = attempts_by_url.get(url, 0) + 1
        if attempts_by_url[url] <= failures_per_request and "offset" in url:
            return [(429, None), (200, '[{":id": "cut'), (200, '{"error": true}')][
                (attempts_by_url[url] + len(url)) % 3
            ]
        query = dict(parse_qsl(urlsplit(url).query))
        matches = [
            record
            for record in records
            if query.get("gender", record["gender"]) == record["gender"]
        ]
        if "$select" in query:
            return 200, json.dumps([{"count": str(len(matches) + claimed_extra)}])
        if query["$order"] != ":id" or query["$$exclude_system_fields"] != "false":
            return 400, None
        return 200, json.dumps(matches[int(query["$offset"]) :][: int(query["$limit"])])

    return HttpPortal(
        "https://portal.invalid/resource",
        connections=2,
        attempts=3,
        first_pause_seconds=0,
        get=fake_get,
    )


@pytest.mark.parametrize(
    ("size", "page_sizes"), [(0, [0]), (3, [2, 1]), (4, [2, 2, 0]), (5, [2, 2, 1])]
)
def test_scan_stops_at_first_partial_or_empty_page(spark, size, page_sizes):
    scanned_df = scan_datasets(
        spark, fake_portal(size), ["set-a"], ["patient_disposition"], page_size=2
    )
    assert [
        row.records
        for row in build_page_log(scanned_df).orderBy("page_offset").collect()
    ] == page_sizes
    assert collect_sorted_rows(scanned_df.select("row_id").dropna()) == [
        (f"row-{index}",) for index in range(size)
    ]


def test_scan_pushes_down_filter_and_retries_failed_requests(spark):
    scanned_df = scan_datasets(
        spark, fake_portal(7, failures_per_request=2), ["set-a"], [], 2, {"gender": "M"}
    )
    assert collect_sorted_rows(scanned_df.select("page_offset", "row_id")) == [
        (0, "row-1"),
        (0, "row-3"),
        (2, "row-5"),
    ]


@pytest.mark.parametrize(
    "fault", [{"claimed_extra": 1}, {"claimed_extra": -1}, {"failures_per_request": 3}]
)
def test_scan_raises_on_row_count_mismatch_or_exhausted_retries(spark, fault):
    with pytest.raises(IncompleteDownload):
        scan_datasets(spark, fake_portal(5, **fault), ["set-a"], [], page_size=2)


def test_fetch_does_not_require_package_on_executors(spark, tmp_path, monkeypatch):
    requests_df = spark.createDataFrame([("set-a", "all", 2, 0)], REQUEST_COLUMNS)
    monkeypatch.setattr(type(requests_df), "mapInArrow", lambda _, func, schema: func)
    payload = cloudpickle.dumps(
        (fake_portal(1).fetch(requests_df), requests_df.toArrow().to_batches())
    )
    worker_script = "import pickle, sys; sys.modules['staymix'] = None; task, rows = pickle.load(sys.stdin.buffer)"
    worker_script += "; print(*task(rows))"
    result = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert b"row-0" in result.stdout


def record(row_id, **fields):
    codes = {
        "apr_drg_code": "7.0",
        "apr_mdc_code": 1,
        "apr_severity_of_illness_code": "1",
    }
    return {":id": row_id, "length_of_stay": 3, "gender": "F", **codes, **fields}


def test_portal_batch_retries_truncated_responses(spark, table, tmp_path):
    stays_by_facility = {
        "4": [record(row_id) for row_id in "abc"],
        "5": [record("d"), record("e")],
    }
    requested_urls = set()

    def fake_get(url):
        query = dict(parse_qsl(urlsplit(url).query))
        facility_counts = [
            {"facility_id": facility_id, "count": str(len(stays))}
            for facility_id, stays in stays_by_facility.items()
        ] + [{"count": "9"}]
        rows = (
            facility_counts
            if "$group" in query
            else stays_by_facility[query["facility_id"]]
        )
        body = json.dumps(rows[int(query["$offset"]) :][: int(query["$limit"])])
        is_first_attempt = url not in requested_urls
        requested_urls.add(url)
        return 200, body[:-1] if is_first_attempt else body

    source = LivePages(
        HttpPortal(
            "https://portal.invalid", connections=2, first_pause_seconds=0, get=fake_get
        ),
        page_size=2,
    )
    catalog_df = table(
        "dataset_catalog", [{"dataset_tag": "set-a", "discharge_year": 2014}]
    )
    result_df = run_portal_batch(source, catalog_df, str(tmp_path))
    assert collect_sorted_rows(result_df.select("facility_id", "status", "stays")) == [
        (4, "profiled", 3),
        (5, "profiled", 2),
    ]


def test_mirror_download_is_valid_analysis_input(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        dataset_catalog=[{"dataset_tag": "set-a", "discharge_year": 2013}],
    )
    mirror_dir = str(tmp_path / "mirror")
    output_dir = str(tmp_path / "output")
    records = [
        {":id": row_id, "discharge_year": "1999", "patient_disposition": "Home"}
        for row_id in "ab"
    ]
    pages = [
        ("set-a", "facility_id=4", 2, 0, json.dumps(records, indent=1)),
        ("set-a", "facility_id=4", 2, 2, "[]"),
        ("set-a", "all", 2, 0, "[]"),
    ]
    counts_df = spark.createDataFrame(
        [("set-a", "facility_id=4", 2)], ["dataset_tag", "row_filter", "rows"]
    )
    PortalMirror(mirror_dir).record(
        spark.createDataFrame(pages, [*REQUEST_COLUMNS, "body"]), counts_df
    )

    page_log_df = download_discharges(
        spark, data_dir, mirror_dir, output_dir, where=["facility_id=4"], page_size=2
    )
    assert collect_sorted_rows(page_log_df) == [
        ("set-a", 0, 2, "a", "b", 0),
        ("set-a", 2, 0, None, None, 0),
    ]
    assert collect_sorted_rows(
        disposition_counts(spark, Versions(spark, output_dir).latest())
    ) == [(2013, "Home", 2, 2, 1.0)]
    with pytest.raises(IncompleteDownload, match="has not recorded"):
        download_discharges(
            spark, data_dir, mirror_dir, where=["facility_name=General Hospital"]
        )


def test_download_prescriptions_returns_typed_claims_for_state(spark, tmp_path):
    request = ("claims", "nppes_provider_state=DC")
    body = json.dumps(
        [
            {
                ":id": "a",
                "npi": "1000000001",
                "nppes_provider_state": "DC",
                "total_claim_count": 12.0,
            }
        ]
    )
    counts_df = spark.createDataFrame(
        [(*request, 1)], ["dataset_tag", "row_filter", "rows"]
    )
    PortalMirror(str(tmp_path)).record(
        spark.createDataFrame([(*request, 5, 0, body)], [*REQUEST_COLUMNS, "body"]),
        counts_df,
    )
    claims_df = download_prescriptions(
        spark, str(tmp_path), "claims", state="DC", page_size=5
    )
    assert collect_sorted_rows(claims_df) == [(1000000001, "DC", None, None, None, 12)]
