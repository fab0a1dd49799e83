"""DuckDB SQL equivalents of the queries in `spendscope.plans.signatures`."""

from spendscope.plans.inputs_sql import ADDKEY, SIGNATURE, SIGNATURE_ORDER, WITH_MARKETS

_WITH_MATRIX = f"""{WITH_MARKETS},
matrix AS (
    SELECT DISTINCT contract_name, {SIGNATURE}, addkey FROM training WHERE contract_name NOT NULL
)"""

ADDRESSABILITY_MATRIX = f"""{_WITH_MATRIX}
SELECT *, row_number() OVER (ORDER BY {SIGNATURE_ORDER}) AS position
FROM matrix WHERE contract_name = 'OS3'
"""

ADDRESSABLE_TRANSACTIONS = f"""{WITH_MARKETS}
SELECT * FROM test WHERE addkey IN (SELECT addkey FROM training WHERE contract_name = 'OS3')
"""

INJECT_SIGNATURES = f"""{_WITH_MATRIX}
SELECT *, 'learned' AS origin FROM matrix
UNION ALL
SELECT contract_name, {SIGNATURE}, coalesce(addkey, {ADDKEY}), 'injected' FROM signature_injections
"""

FREQUENCY_FILTER = f"""{_WITH_MATRIX},
shares AS (
    SELECT addkey, count(*) / (SELECT count(*) FROM test) AS share FROM test GROUP BY addkey
)
SELECT matrix.*, coalesce(share, 0) AS proportion, proportion >= 0.001 AS kept
FROM matrix LEFT JOIN shares USING (addkey)
"""

SIGNATURE_FREQUENCY = f"""{WITH_MARKETS}
SELECT addkey, count(*) AS total,
    row_number() OVER (ORDER BY count(*), addkey NULLS FIRST) AS position
FROM training GROUP BY addkey
"""

SIGNATURE_PROPORTION = f"""{WITH_MARKETS},
counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (WHERE addkey = '6505_325412_SBG_FALSE_FALSE_FALSE_FALSE') AS matching_rows
    FROM training
)
SELECT '6505_325412_SBG_FALSE_FALSE_FALSE_FALSE' AS addkey, matching_rows, total_rows,
    matching_rows / nullif(total_rows, 0) AS proportion
FROM counts
"""

CONTRACT_SIGNATURE_FREQUENCY = f"""{WITH_MARKETS}
SELECT contract_name, addkey, count(*) AS total,
    count(*) / sum(count(*)) OVER (PARTITION BY contract_name) AS share_of_contract,
    count(*) / sum(count(*)) OVER (PARTITION BY addkey) AS share_of_signature
FROM training GROUP BY contract_name, addkey
QUALIFY contract_name NOT NULL AND addkey NOT NULL
"""

APPROX_FREQUENT_SIGNATURES = f"""{WITH_MARKETS}
SELECT addkey, count(*) AS estimated_rows
FROM txns WHERE addkey NOT NULL
GROUP BY addkey HAVING count(*) * 200 >= (SELECT count(*) FROM txns)
"""

MASTER_MATRIX_ROLL_FORWARD = f"""{WITH_MARKETS}
SELECT contract_name, addkey,
    count(*) FILTER (WHERE date_signed <= '2016-09-30') AS old_rows,
    count(*) FILTER (WHERE date_signed >= '2014-10-01') AS new_rows,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'dropped' ELSE 'kept' END AS status
FROM txns
WHERE date_signed BETWEEN '2013-10-01' AND '2017-09-30'
    AND contract_name NOT NULL AND addkey NOT NULL
GROUP BY contract_name, addkey
"""
