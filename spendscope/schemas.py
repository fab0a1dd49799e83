"""Schemas for the current and legacy transaction formats."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` naming ``source`` if any ``required`` columns are missing."""
    present = set(actual)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")


def build_string_schema(names: Iterable[str], **type_overrides: DataType) -> StructType:
    """Build a schema of string columns, with per-column type overrides given by keyword."""
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in names]
    )


# Codes and identifiers are strings in both schemas to preserve leading zeros.
TRANSACTION_COLUMNS = (
    "txn_id",
    "date_signed",
    "dollars_obligated",
    "contract_name",
    "managing_agency",
    "official_bic_contract",
    "product_or_service_code",
    "naics_code",
    "sbg_flag",
    "women_owned_flag",
    "veteran_owned_flag",
    "minority_owned_business_flag",
    "foreign_government",
    "reference_piid",
    "idv_ref_idv_piid",
    "funding_department_name",
    "funding_agency_name",
    "contracting_agency_name",
    "vendor_name",
    "product_or_service_description",
    "naics_description",
    "description_of_requirement",
    "level_1_category_group",
)
TRANSACTION_SCHEMA = build_string_schema(
    TRANSACTION_COLUMNS,
    txn_id=LongType(),
    date_signed=DateType(),
    dollars_obligated=AMOUNT_TYPE,
)

# Each change record holds a full version of a transaction; a higher change_id is newer.
CHANGE_SCHEMA = StructType([StructField("change_id", LongType()), *TRANSACTION_SCHEMA])

LEGACY_COLUMNS = (
    "row_index",
    "a_aid_acontid_piid",
    "obligatedamount",
    "ag_name",
    "bureau_name",
    "cd_contactiontype",
    "cd_descofcontreq",
    "funding_agency_name",
    "naics_code",
    "prod_or_serv_code",
    "refidvid_piid",
    "signeddate",
    "vend_contoffbussizedeterm",
    "vend_dunsnumber",
)
LEGACY_SCHEMA = build_string_schema(
    LEGACY_COLUMNS, row_index=LongType(), obligatedamount=AMOUNT_TYPE
)
