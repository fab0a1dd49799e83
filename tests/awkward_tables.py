"""Synthetic test tables whose columns are sampled from small sets of edge-case values."""

import random
from datetime import date
from decimal import Decimal

from pyspark.sql.types import StructField, StructType, TimestampType

from spendscope.functions.signatures import FLAG_COLUMNS
from spendscope.operators.matrix import MATRIX_COLUMNS
from spendscope.schemas import (
    CHANGE_SCHEMA,
    LEGACY_COLUMNS,
    LEGACY_SCHEMA,
    build_string_schema,
)
from tests.support import HEALTH, DEFAULT_ADDRESSABILITY_KEY, write_parquet

FEED_SCHEMA = StructType([StructField("changed_at", TimestampType()), *CHANGE_SCHEMA])

DAYS = [
    *(date(year, *day) for year in range(2011, 2018) for day in [(9, 30), (10, 1)]),
    *[date(2016, 2, 29), date(2017, 3, 1)] * 3,
    date(1970, 1, 1),
    date(2049, 12, 31),
    date(1900, 1, 1),
    None,
]
AMOUNTS = [
    *map(Decimal, ["0.00", "0.01", "5.00", "5.00", "-5.00", "-70.25", "1234567.89"]),
    None,
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = ["A", "A", "a", "A ", "", None, "É", "E\u0301", "\uff5e", "\U0001f600"]
AWARDS = [
    "GS11F1",
    "GS22K2",
    "gs11f1",
    " GS11F1",
    "GS33P3",
    "",
    None,
    *map(str, range(40)),
]

VALUES = {
    "date_signed": DAYS,
    "dollars_obligated": AMOUNTS,
    "contract_name": ["OS3"] * 3 + ["os3"] + [None] * 8 + NAMES,
    "managing_agency": ["GSA", "gsa", "", *["NASA", None] * 8],
    "official_bic_contract": ["BEST", ""] + [None] * 40,
    # Codes with underscores cause key collisions between distinct signatures.
    "product_or_service_code": ["6505"] * 8 + ["6505 ", "0610", "A", "A_B", "", None],
    "naics_code": ["325412"] * 3 + ["B_C", "C", "", None],
    **dict.fromkeys(FLAG_COLUMNS, ["Y", "YES", "y", "SBG", "", None] + ["NO"] * 4),
    "reference_piid": AWARDS,
    "idv_ref_idv_piid": [*AWARDS, "GS99T9", "DANGLING"] + [None] * 150,
    "funding_department_name": [HEALTH] * 10 + [HEALTH.lower(), None],
    "funding_agency_name": NAMES,
    "contracting_agency_name": ["X", "Y", "Z", ""] * 3 + [None],
    "vendor_name": [*NAMES * 4, *(f"VENDOR {number}" for number in range(15))],
    "product_or_service_description": ["DRUGS"] * 15 + [None],
    "naics_description": ["MAKERS", "TRADERS", ""] * 4 + [None],
    "description_of_requirement": [
        "FLU VACCINES",
        "A\nNON-VACCINE",
        "vaccine",
        "GAUZE",
        "",
        None,
    ],
    "level_1_category_group": ["GWCM", "MISSION", "gwcm", None],
}


def write_edge_case_tables(folder, n_rows=500, seed=7):
    """Write the archive, feed, legacy and injection tables, and return their folder."""
    rng = random.Random(seed)

    def sample_row():
        return {name: rng.choice(values) for name, values in VALUES.items()}

    base_rows = [sample_row() for _ in range(n_rows)]
    with_duplicates = base_rows + rng.choices(base_rows, k=n_rows // 10)
    archive = [{"txn_id": 3 * i - 50, **row} for i, row in enumerate(with_duplicates)]
    write_parquet(folder / "contract_actions.parquet", archive)

    changes = [
        {"change_id": i, "txn_id": rng.randrange(-50, 100), **sample_row()}
        for i in range(n_rows // 3)
    ]
    feed = changes + rng.choices(changes, k=len(changes) // 5)
    rng.shuffle(feed)
    write_parquet(folder / "action_feed.parquet", feed, FEED_SCHEMA)

    legacy = [_make_legacy_row(i, row, rng) for i, row in enumerate(archive[::2])]
    write_parquet(folder / "legacy_actions.parquet", legacy, LEGACY_SCHEMA)

    injections = [
        _make_injection_row(sample_row(), rng) for _ in range(n_rows // 20)
    ] * 2
    write_parquet(
        folder / "signature_injections.parquet",
        injections,
        build_string_schema(MATRIX_COLUMNS),
    )
    return str(folder)


def _make_legacy_row(row_index, row, rng):
    day = str(row["date_signed"])
    valid_dates = [day, f"{day} 23:59:59", f"{day}T00:00:00"] * 4
    malformed = [
        f" {day}",
        f"{day}\n",
        f"{day} soon",
        day[:7],
        day.replace("-", "/"),
        "2015-02-30",
    ]
    return {
        **dict.fromkeys(LEGACY_COLUMNS),
        "row_index": row_index,
        "a_aid_acontid_piid": rng.choice([row["reference_piid"]] * 5 + ["ELSEWHERE"]),
        "obligatedamount": rng.choice([row["dollars_obligated"], rng.choice(AMOUNTS)]),
        "ag_name": rng.choice(NAMES),
        "prod_or_serv_code": rng.choice(
            [row["product_or_service_code"], "r425", "610"]
        ),
        "signeddate": rng.choice([*valid_dates, *malformed, "", None]),
    }


def _make_injection_row(row, rng):
    return {
        **row,
        "contract_name": rng.choice([row["contract_name"]] * 4 + ["UNKNOWN"]),
        **{flag: rng.choice(["FALSE"] * 15 + ["YES", None]) for flag in FLAG_COLUMNS},
        "addkey": rng.choice([None, None, "", DEFAULT_ADDRESSABILITY_KEY]),
    }
