"""DuckDB equivalents of the corpus reports that can be expressed in plain SQL."""

EXACT_DEDUP = r"""
WITH printed AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    text_sha256
FROM printed
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

LINE_DEDUP = r"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row, string_split(text, chr(10)) AS lines FROM documents
), split AS (
    SELECT row, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM numbered
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS wording FROM split
), marked AS (
    SELECT *, wording <> '' AND count(DISTINCT source) OVER (PARTITION BY wording) >= 10 AS widespread FROM trimmed
), cleaned AS (
    SELECT
        row,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT widespread), '') AS text,
        count(*) FILTER (widespread) AS removed
    FROM marked
    GROUP BY row
)
SELECT
    doc_id, cleaned.text, lang, source, length(cleaned.text) AS n_chars, coalesce(removed, 0)::INTEGER AS lines_removed
FROM numbered LEFT JOIN cleaned USING (row)
"""
