"""DuckDB SQL equivalents of the queries in `spendscope.plans.markets`."""

from spendscope.plans.inputs_sql import ADDKEY, FISCAL_YEAR, FLAGS, WITH_MARKETS, spend

ADDRESSABLE_BY_CHANNEL = f"""{WITH_MARKETS}
SELECT contract AS contract_name,
    {spend("m.contract_name = contract")} AS own_spend,
    {spend("m.contract_name <> contract")} AS other_contract_spend,
    {spend("m.contract_name IS NULL")} AS no_contract_spend,
    CASE WHEN {spend()} > 0 THEN own_spend::DOUBLE / {spend()}::DOUBLE END AS capture_rate
FROM contracts LEFT JOIN market m USING (contract) GROUP BY contract
"""

CATEGORY_ADDRESSABLE_MARKET = f"""{WITH_MARKETS}
SELECT contract AS contract_name, {spend()} AS addressable_market,
    {spend("level_1_category_group = 'GWCM'")} AS category_market,
    count(*) FILTER (WHERE level_1_category_group = 'GWCM') AS category_rows
FROM contracts LEFT JOIN market USING (contract) GROUP BY contract
"""

MARKET_BY_VENDOR_FLAG = f"""{WITH_MARKETS},
counted AS (
    SELECT contract_name AS contract, *, true AS own FROM test
    UNION ALL SELECT *, false FROM market
)
SELECT contract AS contract_name, flag,
    {spend("own AND token <> 'FALSE'")} AS actual_obligations,
    {spend("NOT own AND token <> 'FALSE'")} AS addressable_market,
    CASE WHEN {spend("own")} > 0 THEN actual_obligations::DOUBLE / {spend("own")}::DOUBLE END
        AS actual_share,
    CASE WHEN {spend("NOT own")} > 0
        THEN addressable_market::DOUBLE / {spend("NOT own")}::DOUBLE END AS market_share
FROM (FROM contracts LEFT JOIN counted USING (contract))
UNPIVOT INCLUDE NULLS (token FOR flag IN ({FLAGS}))
GROUP BY contract, flag
"""

AGENCY_UNIQUE_MARKET = f"""{WITH_MARKETS},
portfolios AS (
    SELECT DISTINCT managing_agency AS agency, contract_name AS contract
    FROM training WHERE agency NOT NULL AND contract NOT NULL
),
reached AS (SELECT agency, txn_id, dollars_obligated FROM portfolios JOIN market USING (contract))
SELECT agency AS managing_agency, count(*) AS n_contracts,
    (SELECT {spend()} FROM reached WHERE agency = p.agency) AS summed_market,
    (SELECT {spend()} FROM (SELECT DISTINCT * FROM reached) WHERE agency = p.agency)
        AS unique_market
FROM portfolios p GROUP BY agency
"""

TOP_LEAKAGE_AGENCIES = f"""{WITH_MARKETS},
leaks AS (
    SELECT contract, funding_agency_name, {spend()} AS leaked_spend
    FROM market WHERE contract_name IS DISTINCT FROM contract AND funding_agency_name NOT NULL
    GROUP BY ALL HAVING leaked_spend > 0
)
SELECT contract AS contract_name,
    CAST(row_number() OVER (
        PARTITION BY contract ORDER BY leaked_spend DESC, funding_agency_name
    ) AS INTEGER) AS position,
    funding_agency_name, leaked_spend
FROM leaks QUALIFY position <= 5
"""

UNADDRESSED_SPEND = f"""{WITH_MARKETS},
bic_keys AS (
    SELECT addkey FROM served
    WHERE contract IN (SELECT contract_name FROM training WHERE official_bic_contract NOT NULL)
),
marked AS (
    SELECT *, coalesce(addkey IN (SELECT addkey FROM served), false) AS by_any,
        coalesce(addkey IN (SELECT addkey FROM bic_keys), false) AS by_bic
    FROM test
)
SELECT product_or_service_code, {spend()} AS total_spend,
    {spend("NOT by_any")} AS beyond_any_contract, {spend("NOT by_bic")} AS beyond_bic
FROM marked GROUP BY product_or_service_code
"""

_WITH_PAIRS = f"""{WITH_MARKETS},
sized AS (SELECT *, count(*) OVER (PARTITION BY contract) AS n_keys FROM served),
key_spend AS (SELECT addkey, {spend()} AS amount FROM test GROUP BY addkey),
pairs AS (
    SELECT a.contract AS contract_a, b.contract AS contract_b, count(*) AS shared_keys,
        a.n_keys + b.n_keys - count(*) AS all_keys, {spend(amount="amount")} AS shared_market
    FROM sized a JOIN sized b USING (addkey) LEFT JOIN key_spend USING (addkey)
    WHERE a.contract < b.contract GROUP BY a.contract, b.contract, a.n_keys, b.n_keys
)"""

CONTRACT_OVERLAP = f"""{_WITH_PAIRS}
SELECT contract_a, contract_b, shared_keys, shared_keys / all_keys AS jaccard, shared_market
FROM pairs
"""

CONTRACT_OVERLAP_CLUSTERS = f"""{_WITH_PAIRS},
links AS (
    SELECT unnest([contract_a, contract_b]) AS here, unnest([contract_b, contract_a]) AS there
    FROM pairs WHERE 5 * shared_keys >= all_keys
),
connected AS (
    WITH RECURSIVE walk(contract, reached) AS (
        SELECT contract, contract FROM contracts
        UNION
        SELECT contract, there FROM walk JOIN links ON here = reached
    )
    SELECT * FROM walk
)
SELECT contract AS contract_name, min(reached) AS cluster_name, count(*) AS cluster_size
FROM connected GROUP BY contract
"""

GREEDY_PORTFOLIO_COVER = f"""{WITH_MARKETS},
offers AS (SELECT contract, addkey, {spend()} AS amount FROM market GROUP BY ALL),
picks AS (
    WITH RECURSIVE chosen(pick, contract_name, added_market, covered) AS (
        SELECT 0, NULL::VARCHAR, 0::DECIMAL(38, 2), []::VARCHAR[]
        UNION ALL
        SELECT * FROM (
            SELECT pick + 1, contract, sum(amount) AS gain, covered || list(addkey)
            FROM chosen JOIN offers ON NOT list_contains(covered, addkey)
            WHERE pick < 10 GROUP BY pick, contract, covered HAVING gain > 0
            ORDER BY gain DESC, contract LIMIT 1
        )
    )
    SELECT * FROM chosen WHERE pick > 0
)
SELECT pick, contract_name, added_market, sum(added_market) OVER (ORDER BY pick) AS covered_market
FROM picks
"""

ROLLING_BACKTEST = f"""{WITH_MARKETS},
dated AS (SELECT *, {FISCAL_YEAR} AS fy FROM txns),
known AS (
    SELECT DISTINCT contract_name AS contract, CAST(y AS INTEGER) AS fy, addkey
    FROM dated JOIN range(2015, 2018) years(y) ON dated.fy BETWEEN y - 3 AND y - 1
    WHERE contract_name NOT NULL
),
markets AS (
    SELECT contract, fy, {spend()} AS addressable_market,
        {spend("contract_name = contract")} AS foreseen_obligations
    FROM known LEFT JOIN dated USING (fy, addkey) GROUP BY contract, fy
)
SELECT contract AS contract_name, fy AS fiscal_year,
    (SELECT {spend()} FROM dated d WHERE d.contract_name = contract AND d.fy = m.fy)
        AS actual_obligations,
    addressable_market, foreseen_obligations
FROM markets m
"""

INJECTION_IMPACT = f"""{WITH_MARKETS},
injected AS (
    SELECT contract_name AS contract, coalesce(addkey, {ADDKEY}) AS addkey
    FROM signature_injections WHERE contract_name NOT NULL
),
fresh AS (SELECT * FROM injected WHERE addkey NOT NULL EXCEPT SELECT * FROM served),
widened AS (SELECT * FROM (FROM served UNION FROM injected) JOIN test USING (addkey))
SELECT contract AS contract_name,
    (SELECT count(*) FROM fresh WHERE contract = c.contract) AS new_keys,
    (SELECT {spend()} FROM market WHERE contract = c.contract) AS market_before,
    (SELECT {spend()} FROM widened WHERE contract = c.contract) AS market_after
FROM (SELECT DISTINCT contract FROM injected) c
"""

THRESHOLD_SWEEP = f"""{WITH_MARKETS},
grid AS (SELECT contract, unnest([0, 100, 1000, 10000]) AS min_per_million FROM contracts),
keys AS (
    SELECT contract, addkey, count(txn_id) AS n, {spend()} AS amount
    FROM served LEFT JOIN test USING (addkey) GROUP BY ALL
)
SELECT grid.contract AS contract_name, min_per_million, count(addkey) AS kept_keys,
    {spend(amount="amount")} AS addressable_market
FROM (SELECT *, (SELECT count(*) FROM test) AS all_rows FROM grid) grid
LEFT JOIN keys ON keys.contract = grid.contract AND n * 1000000 >= min_per_million * all_rows
GROUP BY ALL
"""

SIGNATURE_GRANULARITY = f"""{WITH_MARKETS},
by_product AS (
    FROM (SELECT DISTINCT contract_name AS contract, product_or_service_code FROM training)
    JOIN test USING (product_or_service_code)
),
by_codes AS (
    FROM (
        SELECT DISTINCT contract_name AS contract, product_or_service_code, naics_code FROM training
    )
    JOIN test USING (product_or_service_code, naics_code)
)
SELECT contract AS contract_name,
    (SELECT {spend()} FROM by_product WHERE contract = c.contract) AS product_market,
    (SELECT {spend()} FROM by_codes WHERE contract = c.contract) AS product_industry_market,
    (SELECT {spend()} FROM market WHERE contract = c.contract) AS full_market
FROM contracts c
"""
