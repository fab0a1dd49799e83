"""DuckDB SQL equivalents of the queries in `spendscope.plans.vaccines`."""

from spendscope.plans.inputs_sql import FISCAL_YEAR, spend

_IN_COHORT = """product_or_service_code = '6505'
    AND funding_department_name = 'HEALTH AND HUMAN SERVICES, DEPARTMENT OF'"""
_VACCINE_LABEL = "if(contains(description_of_requirement, 'VACCINE'), 1, 0)"

BASIC_FEATURES = "naics_description, funding_agency_name, vendor_name"

FOLD = """CAST(greatest(1, ceil(
    10 * (row_number() OVER (ORDER BY date_signed, txn_id) - 1) / nullif(count(*) OVER () - 1, 0)
)) AS INTEGER)"""

COHORT_SPEND = f"""count(*) AS n_rows, {spend()} AS cohort_spend,
    count(*) FILTER (WHERE vaccine = 1) AS vaccine_rows, {spend("vaccine = 1")} AS vaccine_spend"""

WITH_COHORT = f"""
WITH cohort AS (
    SELECT *, {_VACCINE_LABEL} AS vaccine, {FISCAL_YEAR} AS fiscal_year
    FROM contract_actions WHERE {_IN_COHORT}
),
basic AS (
    SELECT * FROM cohort
    WHERE naics_description NOT NULL AND funding_agency_name NOT NULL AND vendor_name NOT NULL
),
study AS (
    SELECT * FROM basic
    WHERE contracting_agency_name NOT NULL AND product_or_service_description NOT NULL
        AND date_signed NOT NULL AND description_of_requirement NOT NULL
)"""

FILTER_COHORT = f"SELECT * FROM contract_actions WHERE {_IN_COHORT}"

KEYWORD_LABEL = f"""
SELECT txn_id, coalesce({_IN_COHORT}, false) AS in_cohort, {_VACCINE_LABEL} AS vaccine
FROM contract_actions
"""

VACCINE_SPEND_BY_YEAR = f"""{WITH_COHORT}
SELECT fiscal_year, funding_agency_name, {COHORT_SPEND} FROM cohort GROUP BY ALL
"""

TRAINING_SET = f"""{WITH_COHORT}
SELECT txn_id, {BASIC_FEATURES}, vaccine FROM basic WHERE fiscal_year = 2016
"""

SCORING_SET = (
    f"{WITH_COHORT} SELECT txn_id, {BASIC_FEATURES} FROM basic WHERE fiscal_year = 2017"
)

STUDY_SET = f"""{WITH_COHORT}
SELECT txn_id, date_signed, vendor_name, funding_agency_name, contracting_agency_name,
    product_or_service_description, naics_description, vaccine, description_of_requirement,
    CASE WHEN fiscal_year BETWEEN 2013 AND 2017 THEN fiscal_year END AS test_year
FROM study
"""

_REQUIRED_COLUMNS = """date_signed, vendor_name, funding_agency_name, contracting_agency_name,
    product_or_service_description, naics_description, description_of_requirement"""

STUDY_EXCLUSIONS = f"""{WITH_COHORT},
cells AS (
    SELECT *, count(*) FILTER (WHERE value IS NULL) OVER (PARTITION BY txn_id) AS n_gaps
    FROM (
        SELECT cohort.* REPLACE (date_signed::VARCHAR AS date_signed)
        FROM (SELECT 1) LEFT JOIN cohort ON true
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_REQUIRED_COLUMNS}))
)
SELECT column_name, count(txn_id) FILTER (WHERE value IS NULL) AS missing_rows,
    {spend("value IS NULL")} AS missing_spend,
    count(txn_id) FILTER (WHERE value IS NULL AND n_gaps = 1) AS sole_cause_rows
FROM cells GROUP BY column_name
"""

ASSIGN_FOLDS = f"""{WITH_COHORT}
SELECT txn_id, row_number() OVER (ORDER BY date_signed, txn_id) AS position, {FOLD} AS fold
FROM study
"""


def _category_index_sql(feature: str) -> str:
    return f"""(
        SELECT CAST(count(DISTINCT t.{feature}) FILTER (
            WHERE t.{feature} < r.{feature} OR r.{feature} NOT IN (SELECT {feature} FROM learned)
        ) AS INTEGER)
        FROM learned t
    )"""


ENCODE_CATEGORIES = f"""{WITH_COHORT},
learned AS (SELECT * FROM basic WHERE fiscal_year = 2016)
SELECT txn_id, if(fiscal_year = 2016, 'training', 'scoring') AS role,
    {_category_index_sql("naics_description")} AS naics_index,
    {_category_index_sql("funding_agency_name")} AS agency_index,
    {_category_index_sql("vendor_name")} AS vendor_index
FROM basic r WHERE fiscal_year IN (2016, 2017)
"""

_WITH_SCORED = f"""{WITH_COHORT},
rates AS (
    SELECT vendor_name, avg(vaccine) AS rate FROM cohort WHERE fiscal_year < 2017 GROUP BY ALL
),
scored AS (
    SELECT txn_id, vaccine, coalesce(rate, 0.5) AS probability
    FROM cohort LEFT JOIN rates USING (vendor_name) WHERE fiscal_year = 2017
)"""


def _confusion_counts_sql(threshold: str) -> str:
    return f"""count(*) FILTER (WHERE probability > {threshold} AND vaccine = 1) AS tp,
        count(*) FILTER (WHERE probability > {threshold} AND vaccine = 0) AS fp,
        count(*) FILTER (WHERE probability <= {threshold} AND vaccine = 1) AS fn,
        count(*) FILTER (WHERE probability <= {threshold} AND vaccine = 0) AS tn"""


VENDOR_BASELINE = f"{_WITH_SCORED} SELECT * FROM scored"

CONFUSION_MATRIX = f"""{_WITH_SCORED}
SELECT prediction, cells.vaccine, count(txn_id) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(prediction, vaccine)
LEFT JOIN scored ON scored.vaccine = cells.vaccine AND if(probability > 0.5, 1, 0) = prediction
GROUP BY ALL
"""

PERFORMANCE_REPORT = f"""{_WITH_SCORED},
ranked AS (
    SELECT *,
        rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2
            AS midrank
    FROM scored
),
counts AS (
    SELECT count(*) AS n_rows, {_confusion_counts_sql("0.5")}, sum(midrank * vaccine) AS rank_sum
    FROM ranked
)
SELECT n_rows, (tp + tn) / nullif(n_rows, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall, tn / nullif(tn + fp, 0) AS specificity,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc
FROM counts
"""

THRESHOLD_CURVE = f"""{_WITH_SCORED}
SELECT CAST(pct AS INTEGER) AS threshold_pct, counts.*
FROM range(101) thresholds(pct), LATERAL (SELECT {_confusion_counts_sql("pct / 100")} FROM scored) counts
"""
