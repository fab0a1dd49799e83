"""DuckDB reference SQL for the `spendscope.plans.classifiers` queries with a unique result."""

from spendscope.plans.vaccines_sql import BASIC_FEATURES, FOLD, WITH_COHORT

KNN_LEVEL_RATES = f"""{WITH_COHORT}
SELECT feature, level, count(*) AS n_rows, count(*) FILTER (WHERE vaccine = 1) AS positives,
    avg(vaccine) AS rate
FROM basic UNPIVOT (level FOR feature IN ({BASIC_FEATURES}))
WHERE fiscal_year = 2016 GROUP BY ALL
"""


def _coordinate(feature: str) -> str:
    def rate_sql(partition_by: str) -> str:
        window = f"FILTER (WHERE trains) OVER (PARTITION BY {partition_by})"
        return f"sum(vaccine) {window} * 1000000 // count(*) {window}"

    return f"CAST(coalesce({rate_sql(f'trial, {feature}')}, {rate_sql('trial')}) AS BIGINT)"


# Trials 1 to 10 each hold out one fold of fiscal 2016, and trial 0 classifies fiscal 2017. The
# search is brute force: each held-out row is compared with every training row in its trial.
_WITH_VOTES = f"""{WITH_COHORT},
folded AS (SELECT *, {FOLD} AS fold FROM basic WHERE fiscal_year = 2016),
trials AS (
    SELECT trial, fold <> trial AS trains, txn_id, vaccine, {BASIC_FEATURES}
    FROM (SELECT *, unnest(range(1, 11)) AS trial FROM folded)
    UNION ALL
    SELECT 0, fiscal_year = 2016, txn_id, vaccine, {BASIC_FEATURES}
    FROM basic WHERE fiscal_year IN (2016, 2017)
),
placed AS (
    SELECT trial, trains, txn_id, vaccine, {_coordinate("naics_description")} AS x,
        {_coordinate("funding_agency_name")} AS y, {_coordinate("vendor_name")} AS z
    FROM trials
),
compared AS (
    SELECT q.trial, q.txn_id, q.vaccine, t.vaccine AS vote,
        rank() OVER (
            PARTITION BY q.trial, q.txn_id
            ORDER BY (q.x - t.x) * (q.x - t.x) + (q.y - t.y) * (q.y - t.y)
                + (q.z - t.z) * (q.z - t.z)
        ) AS closeness
    FROM placed q LEFT JOIN placed t ON t.trial = q.trial AND t.trains
    WHERE NOT q.trains QUALIFY closeness <= 9
),
votes AS (
    SELECT trial, txn_id, vaccine, k, count(vote) AS neighbours,
        count(*) FILTER (WHERE vote = 1) AS positive_neighbours,
        if(2 * positive_neighbours > neighbours, 1, 0) AS prediction
    FROM (SELECT *, unnest([1, 3, 5, 7, 9]) AS k FROM compared)
    WHERE closeness <= k GROUP BY trial, txn_id, vaccine, k
),
choices AS (
    SELECT k, count(*) FILTER (WHERE trial > 0 AND prediction <> vaccine) AS errors,
        row_number() OVER (ORDER BY errors, k) = 1 AS chosen
    FROM (SELECT unnest([1, 3, 5, 7, 9]) AS k) LEFT JOIN votes USING (k) GROUP BY k
)"""

KNN_VOTE = f"""{_WITH_VOTES}
SELECT txn_id, neighbours, positive_neighbours, prediction FROM votes WHERE trial = 0 AND k = 5
"""

KNN_CHOOSE_K = f"{_WITH_VOTES} SELECT * FROM choices"

CATEGORICAL_KNN_PREDICT = f"""{_WITH_VOTES}
SELECT txn_id, prediction, k FROM votes JOIN choices USING (k) WHERE trial = 0 AND chosen
"""
