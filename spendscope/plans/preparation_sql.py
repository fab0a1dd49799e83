"""DuckDB SQL equivalents of the queries in `spendscope.plans.preparation`."""

from spendscope.plans.inputs_sql import (
    ADDKEY,
    FISCAL_YEAR,
    FLAGS,
    WITH_MARKETS,
    parse_date_sql,
    spend,
)

_WITH_DATED = f"WITH dated AS (SELECT *, {parse_date_sql('signeddate')} AS date_signed FROM legacy_actions)"

LOAD_PARQUET_TABLE = "SELECT * FROM contract_actions"

INGEST_ARCHIVE = f"""
SELECT *, {ADDKEY} AS addkey, {FISCAL_YEAR} AS fiscal_year
FROM contract_actions WHERE date_signed BETWEEN '2012-10-01' AND '2017-09-30'
"""

PARTITION_ARCHIVE = f"""
SELECT {FISCAL_YEAR} AS fiscal_year, count(*) AS n_rows, {spend()} AS spend
FROM contract_actions GROUP BY ALL
"""

SPLIT_LEGACY_COLUMNS = "SELECT * FROM legacy_actions"

ARCHIVE_UPSERT = """
SELECT *, 'kept' AS outcome
FROM contract_actions WHERE txn_id NOT IN (SELECT txn_id FROM action_feed)
UNION ALL
SELECT DISTINCT * EXCLUDE (change_id, changed_at),
    if(txn_id IN (SELECT txn_id FROM contract_actions), 'updated', 'inserted')
FROM action_feed WHERE change_id IN (SELECT max(change_id) FROM action_feed GROUP BY txn_id)
"""

SIGNATURE_KEY = f"{WITH_MARKETS} SELECT txn_id, {FLAGS}, addkey FROM txns"

FILL_FLAGS = f"""
SELECT txn_id, {FLAGS}, {ADDKEY} AS addkey
FROM (
    SELECT txn_id, product_or_service_code, naics_code,
        coalesce(sbg_flag, 'FALSE') AS sbg_flag,
        coalesce(women_owned_flag, 'FALSE') AS women_owned_flag,
        coalesce(veteran_owned_flag, 'FALSE') AS veteran_owned_flag,
        coalesce(minority_owned_business_flag, 'FALSE') AS minority_owned_business_flag,
        coalesce(foreign_government, 'FALSE') AS foreign_government
    FROM contract_actions
)
"""

SPLIT_TRAIN_TEST = f"""{WITH_MARKETS}
SELECT txn_id, period, date_signed, contract_name, addkey, dollars_obligated
FROM (SELECT *, 'training' AS period FROM training UNION ALL SELECT *, 'test' FROM test)
"""

FLAG_VALUE_AUDIT = f"""
SELECT flag, raw_value,
    CASE (flag || '=' || raw_value)
        WHEN 'sbg_flag=Y' THEN 'SBG'
        WHEN 'women_owned_flag=YES' THEN 'WO'
        WHEN 'veteran_owned_flag=YES' THEN 'VO'
        WHEN 'minority_owned_business_flag=YES' THEN 'MB'
        WHEN 'foreign_government=YES' THEN 'FG'
        ELSE 'FALSE'
    END AS token,
    count(*) AS n_rows
FROM contract_actions UNPIVOT INCLUDE NULLS (raw_value FOR flag IN ({FLAGS}))
GROUP BY ALL
"""

ARCHIVE_QUALITY_AUDIT = f"""
WITH originals AS (SELECT * EXCLUDE (txn_id), min(txn_id) AS id FROM contract_actions GROUP BY ALL),
marked AS (
    SELECT *, txn_id NOT IN (SELECT id FROM originals) AS repeated,
        product_or_service_code IS NULL OR naics_code IS NULL AS keyless
    FROM contract_actions
)
SELECT {FISCAL_YEAR} AS fiscal_year, count(*) AS n_rows,
    count(*) FILTER (WHERE keyless) AS keyless_rows, {spend("keyless")} AS keyless_spend,
    count(*) - count(dollars_obligated) AS missing_amounts,
    count(*) FILTER (WHERE repeated) AS repeated_rows, {spend("repeated")} AS repeated_spend
FROM marked GROUP BY 1
"""

LEGACY_ARCHIVE_RECONCILIATION = f"""{_WITH_DATED}
SELECT row_index, count(txn_id) AS n_candidates,
    CASE
        WHEN bool_or(a_aid_acontid_piid IS NULL OR l.date_signed IS NULL) THEN 'unusable'
        WHEN count(txn_id) = 0 THEN 'absent'
        WHEN bool_or(dollars_obligated IS NOT DISTINCT FROM obligatedamount) THEN 'matched'
        ELSE 'amount_differs'
    END AS status
FROM dated l
LEFT JOIN contract_actions a
    ON reference_piid = a_aid_acontid_piid AND a.date_signed = l.date_signed
GROUP BY row_index
"""

LEGACY_FISCAL_YEAR_SLICES = f"""{_WITH_DATED}
SELECT CAST(y AS INTEGER) AS fiscal_year, count(date_signed) AS n_rows,
    min(date_signed) AS first_date, max(date_signed) AS last_date
FROM range(2012, 2018) years(y) LEFT JOIN dated ON {FISCAL_YEAR} = y
GROUP BY y
"""

SIGNING_DATE_RANGE = f"""{_WITH_DATED}
SELECT min(date_signed) AS first_date, max(date_signed) AS last_date,
    count(*) - count(date_signed) AS undated_rows
FROM dated
"""

DISTINCT_PRODUCT_CODES = "SELECT DISTINCT prod_or_serv_code FROM legacy_actions"

PARSE_SIGNING_DATES = f"""{_WITH_DATED}
SELECT row_index, date_signed AS signed_on, {FISCAL_YEAR} AS fiscal_year,
    CASE
        WHEN coalesce(signeddate, '') = '' THEN 'missing'
        WHEN date_signed IS NULL THEN 'unreadable'
        ELSE 'ok'
    END AS status
FROM dated
"""

FILTER_DATE_RANGE = f"""{_WITH_DATED}
SELECT * EXCLUDE (date_signed) FROM dated WHERE date_signed BETWEEN '2015-10-01' AND '2016-09-30'
"""

FILTER_PRODUCT_CODES = """
SELECT * FROM legacy_actions WHERE prod_or_serv_code IN ('6505', '7510', 'R425', '0610')
"""
