WITH loads AS (
    SELECT
        table_name,
        unnest(generate_series(min(load_date)::DATE, DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS load_day
    FROM feed_rows
    GROUP BY table_name
),
counted AS (
    SELECT
        loads.table_name,
        load_day,
        count(ingested_at) AS delivered_rows,
        avg(delivered_rows) OVER (
            PARTITION BY loads.table_name ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS usual_rows
    FROM loads LEFT JOIN feed_rows ON loads.table_name = feed_rows.table_name AND load_day = load_date::DATE
    GROUP BY loads.table_name, load_day
)
SELECT
    *,
    CASE
        WHEN delivered_rows = 0 THEN 'missing'
        WHEN delivered_rows < usual_rows / 2 THEN 'low'
        WHEN delivered_rows > usual_rows * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM counted
