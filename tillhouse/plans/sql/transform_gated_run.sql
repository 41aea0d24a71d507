WITH tested AS (
    SELECT 1 AS stage_no, 'staging' AS layer, outcome FROM column_tests_staging
    UNION ALL SELECT 2, 'vault', outcome FROM column_tests_vault
    UNION ALL SELECT 3, 'marts', outcome FROM column_tests_dimensions
    UNION ALL SELECT 3, 'marts', outcome FROM column_tests_facts
),
gated AS (
    SELECT *, stage_no > (SELECT min(stage_no) FROM tested WHERE outcome = 'error') AS skipped FROM tested
)
SELECT
    stage_no,
    layer,
    if(skipped, 'skipped', if(bool_or(outcome = 'error'), 'failed', 'passed')) AS outcome,
    if(skipped, NULL, count(*) FILTER (outcome = 'pass')) AS passed_tests,
    if(skipped, NULL, count(*) FILTER (outcome = 'warn')) AS warned_tests,
    if(skipped, NULL, count(*) FILTER (outcome = 'error')) AS failed_tests
FROM gated
GROUP BY stage_no, layer, skipped
