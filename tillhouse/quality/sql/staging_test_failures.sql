WITH cells AS (
    SELECT 'stg_products' AS model, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_returns', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_returns) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT model, column_name, cell AS bad_value, count(*) AS row_count FROM cells GROUP BY ALL),
failing AS (
    SELECT 'not_null' AS test, * FROM counted WHERE bad_value IS NULL
    UNION ALL SELECT 'unique', * FROM counted WHERE bad_value IS NOT NULL AND row_count > 1
    UNION ALL SELECT 'accepted_range', * FROM counted WHERE try_cast(bad_value AS DOUBLE) <= 0
    UNION ALL SELECT 'accepted_values', * FROM unaccepted_values
    UNION ALL SELECT 'relationships', model, column_name, missing_id, row_count FROM orphan_references
)
SELECT model, column_name, test, severity, bad_value, row_count
FROM column_tests_staging JOIN failing USING (model, column_name, test)
