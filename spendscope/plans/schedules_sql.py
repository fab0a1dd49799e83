"""DuckDB SQL equivalents of the queries in `spendscope.plans.schedules`."""

from spendscope.plans.inputs_sql import SIGNATURE, SIGNATURE_ORDER, WITH_MARKETS, spend

_AWARD_MATCHES = "regexp_matches(reference_piid, '^GS..[FKQT]')"
_PARENT_MATCHES = "regexp_matches(idv_ref_idv_piid, '^GS..[FKQT]')"
_CAPTURE_BASE_QUERY = f"""
SELECT date_signed, reference_piid, idv_ref_idv_piid, managing_agency, contracting_agency_name,
    {SIGNATURE}, dollars_obligated
FROM contract_actions WHERE date_signed BETWEEN '2013-10-01' AND '2016-09-30'"""

CAPTURE_AWARDS = f"{_CAPTURE_BASE_QUERY} AND {_AWARD_MATCHES}"

CAPTURE_DEPENDENT_AWARDS = f"{_CAPTURE_BASE_QUERY} AND {_PARENT_MATCHES}"

AWARD_PATTERN_MATRIX = f"""{WITH_MARKETS}
SELECT *, row_number() OVER (ORDER BY {SIGNATURE_ORDER}, contract_name NULLS FIRST) AS position
FROM (SELECT DISTINCT contract_name, {SIGNATURE}, addkey FROM training WHERE {_AWARD_MATCHES})
"""

TRANSACTIONS_FOR_AWARDS = f"""
SELECT txn_id, reference_piid, date_signed, contract_name, {SIGNATURE}, dollars_obligated
FROM contract_actions
WHERE date_signed BETWEEN '2013-10-01' AND '2017-09-30'
    AND reference_piid IN (SELECT reference_piid FROM ({CAPTURE_AWARDS}))
"""

SCHEDULE_ADDRESSABLE_MARKET = WITH_MARKETS + " UNION ALL ".join(
    f"""
    SELECT '{basis}' AS basis,
        (SELECT count(DISTINCT addkey) FROM training WHERE {predicate}) AS n_keys,
        (SELECT {spend()} FROM test WHERE {predicate}) AS actual_obligations,
        (SELECT {spend()} FROM test WHERE addkey IN (SELECT addkey FROM training WHERE {predicate}))
            AS addressable_market"""
    for basis, predicate in [
        ("own", _AWARD_MATCHES),
        ("parent", _PARENT_MATCHES),
        ("either", f"{_AWARD_MATCHES} OR {_PARENT_MATCHES}"),
    ]
)

DEPENDENT_AWARD_CLOSURE = f"""
WITH RECURSIVE reached(piid, depth, root_piid) USING KEY (piid) AS (
    SELECT DISTINCT piid, 0, piid
    FROM (SELECT unnest([reference_piid, idv_ref_idv_piid]) AS piid FROM contract_actions)
    WHERE regexp_matches(piid, '^GS..[FKQT]')
    UNION ALL
    SELECT reference_piid, min(depth) + 1, min(root_piid)
    FROM reached JOIN contract_actions ON idv_ref_idv_piid = piid
    WHERE reference_piid NOT IN (SELECT piid FROM recurring.reached)
    GROUP BY reference_piid
)
SELECT piid, depth, root_piid, {spend()} AS obligations
FROM reached LEFT JOIN contract_actions ON reference_piid = piid GROUP BY ALL
"""
