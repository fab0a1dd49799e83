"""DuckDB SQL equivalents of the queries in `spendscope.plans.portfolios`."""

from spendscope.plans.inputs_sql import (
    ADDKEY,
    FISCAL_YEAR,
    SIGNATURE,
    WITH_MARKETS,
    spend,
    markets_cte,
)
from spendscope.plans.preparation_sql import ARCHIVE_UPSERT

_SPEND = spend()
_STRICT_SPEND = f"CASE WHEN count(*) = count(dollars_obligated) THEN {_SPEND} END"


def portfolio_report_sql(source: str, predicate: str, spend_expr: str = _SPEND) -> str:
    """Build the report SQL for contracts with ``source`` training rows matching ``predicate``."""
    return f"""{markets_cte(source)}
    SELECT contract AS contract_name,
        (SELECT {spend_expr} FROM test WHERE contract_name = c.contract) AS actual_obligations,
        (SELECT {spend_expr} FROM market WHERE contract = c.contract) AS addressable_market
    FROM contracts c WHERE contract IN (SELECT contract_name FROM training WHERE {predicate})"""


MANAGED_PORTFOLIO = portfolio_report_sql("contract_actions", "managing_agency = 'GSA'")

BIC_PORTFOLIO = portfolio_report_sql(
    "contract_actions", "official_bic_contract NOT NULL"
)

STRICT_PORTFOLIO = portfolio_report_sql(
    "contract_actions", "managing_agency = 'GSA'", _STRICT_SPEND
)

CONTRACT_ADDRESSABLE_SPEND = f"""{WITH_MARKETS},
totals AS (
    SELECT 'OS3' AS contract_name,
        (SELECT {spend()} FROM test WHERE test.contract_name = 'OS3') AS actual_obligations,
        (SELECT {spend()} FROM market WHERE contract = 'OS3') AS addressable_market
)
SELECT *,
    if(addressable_market < 0, '-$', '$')
        || format('{{:,}}', CAST(trunc(abs(addressable_market)) AS BIGINT))
        || right(CAST(addressable_market AS VARCHAR), 3) AS addressable_text
FROM totals
"""

MASTER_MATRIX = f"""{WITH_MARKETS}
SELECT DISTINCT contract_name, {SIGNATURE}, addkey
FROM training
WHERE contract_name IN (SELECT contract_name FROM training WHERE managing_agency = 'GSA')
"""

PORTFOLIO_REFRESH = f"""
SELECT new.*, new.addressable_market - coalesce(old.addressable_market, 0) AS market_change
FROM ({portfolio_report_sql(f"({ARCHIVE_UPSERT})", "managing_agency = 'GSA'")}) new
LEFT JOIN ({portfolio_report_sql("contract_actions", "true")}) old USING (contract_name)
"""

PORTFOLIO_BY_FISCAL_YEAR = f"""{WITH_MARKETS},
five_years AS (SELECT *, {FISCAL_YEAR} AS fy FROM txns WHERE fy BETWEEN 2013 AND 2017),
markets AS (
    SELECT contract, fy, dollars_obligated
    FROM (SELECT DISTINCT contract_name AS contract, addkey FROM five_years)
    JOIN five_years USING (addkey)
),
grid AS (
    SELECT name, CAST(unnest(range(2013, 2018)) AS INTEGER) AS fiscal_year
    FROM (SELECT DISTINCT contract_name AS name FROM five_years WHERE managing_agency = 'GSA')
    WHERE name NOT NULL
)
SELECT name AS contract_name, fiscal_year,
    (SELECT {spend()} FROM five_years f WHERE f.contract_name = name AND fy = fiscal_year)
        AS actual_obligations,
    (SELECT {spend()} FROM markets WHERE contract = name AND fy = fiscal_year)
        AS addressable_market
FROM grid
"""

ARCHIVE_TO_PORTFOLIO_REPORT = f"""
WITH five_years AS (
    SELECT *, {ADDKEY} AS addkey, {FISCAL_YEAR} AS fy
    FROM contract_actions WHERE fy BETWEEN 2013 AND 2017
), markets AS (
    SELECT contract, fy, dollars_obligated
    FROM (SELECT DISTINCT contract_name AS contract, addkey FROM five_years)
    JOIN five_years USING (addkey)
), members (portfolio, name) AS (
    SELECT 'managed', contract_name FROM five_years WHERE managing_agency = 'GSA'
    UNION SELECT 'bic', contract_name FROM five_years WHERE official_bic_contract NOT NULL
), grid AS (
    SELECT *, CAST(unnest(range(2013, 2018)) AS INTEGER) AS fiscal_year
    FROM members WHERE name NOT NULL
)
SELECT portfolio, name AS contract_name, fiscal_year,
    (SELECT {spend()} FROM five_years f WHERE f.contract_name = name AND fy = fiscal_year)
        AS actual_obligations,
    (SELECT {spend()} FROM markets WHERE contract = name AND fy = fiscal_year)
        AS addressable_market
FROM grid
"""

CURATED_MATRIX_TO_REPORT = f"""{WITH_MARKETS},
common AS (
    SELECT addkey FROM test GROUP BY addkey HAVING 1000 * count(*) >= (SELECT count(*) FROM test)
), curated AS (
    SELECT contract, addkey FROM served SEMI JOIN common USING (addkey)
    UNION SELECT contract_name, coalesce(addkey, {ADDKEY}) FROM signature_injections
), matching AS (SELECT contract, dollars_obligated FROM curated JOIN test USING (addkey))
SELECT contract AS contract_name,
    (SELECT count(addkey) FROM curated WHERE contract = c.contract) AS n_keys,
    (SELECT count(*) FROM matching WHERE contract = c.contract) AS addressable_rows,
    (SELECT {spend()} FROM matching WHERE contract = c.contract) AS addressable_market,
    (SELECT {spend()} FROM test WHERE test.contract_name = c.contract) AS actual_obligations
FROM contracts c
WHERE contract IN (SELECT t.contract_name FROM training t WHERE managing_agency = 'GSA')
"""

MANAGED_CONTRACTS = f"""{WITH_MARKETS}
SELECT managing_agency, contract_name, count(*) AS n_rows
FROM training WHERE managing_agency NOT NULL AND contract_name NOT NULL GROUP BY ALL
"""

BIC_CONTRACTS = f"""{WITH_MARKETS}
SELECT official_bic_contract, contract_name, count(*) AS n_rows
FROM training WHERE official_bic_contract NOT NULL AND contract_name NOT NULL GROUP BY ALL
"""

CONTRACT_TOTALS = f"""{WITH_MARKETS}
SELECT contract_name, count(*) AS n_rows, {spend()} AS actual_obligations,
    {_STRICT_SPEND} AS strict_obligations
FROM test WHERE contract_name NOT NULL GROUP BY contract_name
"""

ELIGIBLE_BIC_CONTRACTS = f"""{WITH_MARKETS},
experience AS (
    SELECT contract_name AS contract, addkey, count(*) AS n
    FROM training
    WHERE contract IN (SELECT contract_name FROM training WHERE official_bic_contract NOT NULL)
    GROUP BY ALL
)
SELECT txn_id, count(contract) AS n_eligible,
    first(contract ORDER BY n DESC, contract) AS suggested_contract
FROM test LEFT JOIN experience USING (addkey)
WHERE contract_name IS NULL GROUP BY txn_id
"""
