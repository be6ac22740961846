"""Independent DuckDB SQL reference implementations of some corpus queries, used as test oracles."""

SIMILAR_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS terms
    FROM documents WHERE doc_id IS NOT NULL
), postings AS MATERIALIZED (
    SELECT row, doc_id, length, term, count(*) AS n
    FROM (SELECT row, doc_id, len(terms) AS length, unnest(terms) AS term FROM texts) GROUP BY ALL
), impacts AS (
    SELECT row, doc_id, term,
        ln(((SELECT count(*) FROM texts) + 1) / (count(*) OVER (PARTITION BY term) + 0.5))
            * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(terms)) FROM texts))) AS impact
    FROM postings
), scores AS (
    SELECT q.row AS query, q.doc_id AS query_id, d.doc_id, sum(ceil(impact * 2 ** 30)) / 2 ** 30 AS score
    FROM postings q JOIN impacts d USING (term) WHERE q.doc_id % 50 = 0 GROUP BY q.row, q.doc_id, d.row, d.doc_id
)
SELECT query_id, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT row, doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT row, doc_id, place,
        md5(string_agg(word, ' ') OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING))
            AS passage
    FROM placed QUALIFY place + 49 <= n_words
), covered AS (
    SELECT row, unnest(range(place, place + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (row, place) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row)
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits FROM pages
), judged AS (
    SELECT *, nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * digit + 1, 5))::INT] FOR digit IN range(32)],
        '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM judged
"""
