"""Reference implementations of selected reports in DuckDB SQL."""

EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, text_sha256
FROM hashed
WINDOW equal AS (PARTITION BY text_sha256)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), responses AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM responses
"""

_LOWERCASE_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""

_TERM_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

TOP_DOCUMENTS_SQL = f"""
WITH occurrences AS (SELECT doc_id, {_TERM_SQL} AS term FROM documents),
totals AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM occurrences),
postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM occurrences GROUP BY doc_id, term
), scores AS (
    SELECT item_id, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // n_terms)))
    ) AS BIGINT) AS score
    FROM (SELECT item_id, {_TERM_SQL} AS term FROM benchmark) JOIN postings USING (term), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""

COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
    ) AS words
    FROM documents
), grams AS (
    SELECT lang, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) w
    FROM pieces, (VALUES (1), (2), (3)) AS sizes (size)
), counts AS (SELECT lang, size, w, count(*) AS f FROM grams GROUP BY ALL),
totals AS (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS (SELECT * FROM counts WHERE size > 1 AND f >= 10),
around AS (SELECT lang, unnest([w[1:2], w[2:3]]) AS w, f FROM candidates WHERE size = 3),
cuts AS (
    SELECT *, unnest(range(1, size)) AS k
    FROM candidates AS own
    ANTI JOIN around ON around.lang = own.lang AND around.w = own.w AND 100 * around.f >= 50 * own.f
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.w, ' ') AS phrase, cuts.f AS a, head.f AS l, rest.f AS r,
        CAST(1000000::HUGEINT * a * a // (l::HUGEINT * r) AS BIGINT) AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.w = cuts.w[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.w = cuts.w[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.w ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
