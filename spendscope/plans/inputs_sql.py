"""Pieces that the DuckDB statements of the queries share.

The statements spell out each definition in the most direct way and take no values from the
library, so that comparing a query with its statement is an independent test.
"""

FLAGS = """sbg_flag, women_owned_flag, veteran_owned_flag, minority_owned_business_flag,
    foreign_government"""

SIGNATURE = f"product_or_service_code, naics_code, {FLAGS}"

SIGNATURE_ORDER = ", ".join(
    f"{name.strip()} NULLS FIRST" for name in SIGNATURE.split(",")
)

ADDKEY = " || '_' || ".join(name.strip() for name in SIGNATURE.split(","))

FISCAL_YEAR = "CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER)"


def spend(where: str = "true", amount: str = "dollars_obligated") -> str:
    """The sum of the amounts that satisfy a condition, 0 if there are none."""
    return f"CAST(coalesce(sum({amount}) FILTER (WHERE {where}), 0) AS DECIMAL(38, 2))"


def parse_date_sql(text: str) -> str:
    """The readable day in a text, or null."""
    pattern = r"\d{4}-\d\d-\d\d([ T]\d\d?:\d\d.*)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        THEN try_cast(left({text}, 10) AS DATE) END"""


def clean_transactions_sql(source: str) -> str:
    """A statement for the rows of ``source`` with flag tokens and keys."""
    return f"""
    SELECT *, {ADDKEY} AS addkey
    FROM (
        SELECT * REPLACE (
            if(sbg_flag = 'Y', 'SBG', 'FALSE') AS sbg_flag,
            if(women_owned_flag = 'YES', 'WO', 'FALSE') AS women_owned_flag,
            if(veteran_owned_flag = 'YES', 'VO', 'FALSE') AS veteran_owned_flag,
            if(minority_owned_business_flag = 'YES', 'MB', 'FALSE') AS minority_owned_business_flag,
            if(foreign_government = 'YES', 'FG', 'FALSE') AS foreign_government
        )
        FROM {source}
    )"""


def markets_cte(source: str) -> str:
    """A WITH clause: ``source`` cleaned, its two periods, and each contract's keys and market."""
    return f"""
    WITH txns AS ({clean_transactions_sql(source)}),
    training AS (SELECT * FROM txns WHERE date_signed BETWEEN '2013-10-01' AND '2016-09-30'),
    test AS (SELECT * FROM txns WHERE date_signed BETWEEN '2016-10-01' AND '2017-09-30'),
    contracts AS (SELECT DISTINCT contract_name AS contract FROM training WHERE contract NOT NULL),
    served AS (
        SELECT DISTINCT contract_name AS contract, addkey
        FROM training WHERE contract NOT NULL AND addkey NOT NULL
    ),
    market AS (SELECT contract, test.* FROM served JOIN test USING (addkey))"""


WITH_MARKETS = markets_cte("contract_actions")
