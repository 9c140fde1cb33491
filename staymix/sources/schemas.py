"""Explicit schemas for the input tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The granularity at which stays are downloaded, stored, refreshed and rejected.
FACILITY_YEAR = ["discharge_year", "facility_id"]

DISCHARGES = _struct(
    row_id=_TEXT,
    discharge_year=_INT,
    facility_id=_LONG,
    facility_name=_TEXT,
    age_group=_TEXT,
    gender=_TEXT,
    length_of_stay=_TEXT,
    admit_day_of_week=_TEXT,
    patient_disposition=_TEXT,
    ccs_procedure_code=_INT,
    apr_drg_code=_INT,
    apr_drg_description=_TEXT,
    apr_mdc_code=_INT,
    apr_mdc_description=_TEXT,
    apr_severity_of_illness_code=_INT,
    apr_severity_of_illness_description=_TEXT,
    apr_risk_of_mortality=_TEXT,
    source_of_payment_1=_TEXT,
)

DISCHARGE_UPDATES = StructType(
    _struct(
        update_id=_LONG, updated_at=_TIME, received_at=_TIME, withdrawn=BooleanType()
    ).fields
    + DISCHARGES.fields
)

PORTAL_PAGES = _struct(
    response_id=_LONG,
    dataset_tag=_TEXT,
    facility_id=_LONG,
    page_offset=_LONG,
    page_limit=_INT,
    fetched_at=_TIME,
    http_status=_INT,
    body=_TEXT,
)

DATASET_CATALOG = _struct(dataset_tag=_TEXT, discharge_year=_INT)

SAVED_EXTRACTS = _struct(
    facility_id=_LONG, discharge_year=_INT, line_no=_LONG, csv_line=_TEXT
)

PRESCRIPTIONS = _struct(
    npi=_LONG,
    nppes_provider_state=_TEXT,
    specialty_desc=_TEXT,
    drug_name=_TEXT,
    generic_name=_TEXT,
    total_claim_count=_LONG,
)

PROVIDER_REGISTRY = _struct(
    record_id=_LONG,
    npi=_LONG,
    updated_at=_TIME,
    provider_name=_struct(first_name=_TEXT, last_name=_TEXT, credential=_TEXT),
    practice_address=_struct(street=_TEXT, city=_TEXT, state=_TEXT),
    specialties=ArrayType(_TEXT),
)

TABLES = {
    "discharges": DISCHARGES,
    "discharge_updates": DISCHARGE_UPDATES,
    "portal_pages": PORTAL_PAGES,
    "dataset_catalog": DATASET_CATALOG,
    "saved_extracts": SAVED_EXTRACTS,
    "prescriptions": PRESCRIPTIONS,
    "provider_registry": PROVIDER_REGISTRY,
}
