WITH members AS (
    SELECT table_name, ingested_at, member.key AS doc_key, member.type = 'NULL' AS is_null
    FROM feed_rows, json_each(doc) AS member
    WHERE doc IS NOT NULL
)
SELECT
    table_name,
    doc_key,
    count(*) AS document_count,
    count(*) FILTER (is_null) AS null_values,
    min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen,
    count(*) OVER (
        PARTITION BY table_name, translate(doc_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) > 1 AS has_case_twin
FROM members
GROUP BY table_name, doc_key
