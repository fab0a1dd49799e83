"""DuckDB SQL for the expected final results of the queries in `spendscope.plans.streams`."""

from spendscope.plans.inputs_sql import WITH_MARKETS, clean_transactions_sql, spend
from spendscope.plans.vaccines_sql import COHORT_SPEND, WITH_COHORT

STREAM_MASTER_MATRIX = f"""{WITH_MARKETS}
SELECT contract_name, addkey, count(*) AS total,
    min(date_signed) AS first_date, max(date_signed) AS last_date
FROM txns WHERE contract_name NOT NULL AND addkey NOT NULL GROUP BY ALL
"""

STREAM_MONTHLY_VACCINE_SPEND = f"""{WITH_COHORT}
SELECT CAST(date_trunc('month', date_signed) AS DATE) AS month_start, {COHORT_SPEND}
FROM cohort WHERE date_signed NOT NULL GROUP BY ALL
"""

STREAM_ADDRESSABLE_SPEND = f"""{WITH_MARKETS},
counted AS (
    SELECT DISTINCT txn_id, addkey, dollars_obligated
    FROM ({clean_transactions_sql("action_feed")})
    WHERE change_id IN (SELECT max(change_id) FROM action_feed GROUP BY txn_id)
        AND date_signed BETWEEN '2016-10-01' AND '2017-09-30'
)
SELECT contract AS contract_name, count(txn_id) AS addressable_rows, {spend()} AS addressable_spend
FROM contracts LEFT JOIN served USING (contract) LEFT JOIN counted USING (addkey)
WHERE contract IN (SELECT contract_name FROM training WHERE official_bic_contract NOT NULL)
GROUP BY contract
"""
