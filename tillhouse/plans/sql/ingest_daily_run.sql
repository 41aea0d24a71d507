SELECT
    table_name,
    ingested_at::DATE AS ingest_date,
    count(doc) AS landed_rows,
    count(*) - count(doc) AS rejected_rows,
    count(DISTINCT id) FILTER (doc IS NOT NULL) AS landed_ids
FROM feed_rows
GROUP BY ALL
