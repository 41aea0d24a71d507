SELECT
    midnight::DATE AS date_key,
    strftime(midnight, '%Y')::INTEGER AS "year",
    strftime(midnight, '%m')::INTEGER AS "month",
    strftime(midnight, '%d')::INTEGER AS "day",
    strftime(midnight, '%w')::INTEGER AS day_of_week,
    strftime(midnight, '%a') AS day_name,
    strftime(midnight, '%b') AS month_name,
    quarter(midnight)::INTEGER AS "quarter",
    strftime(midnight, '%V')::INTEGER AS week_of_year,
    isodow(midnight) > 5 AS is_weekend
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-13', INTERVAL 1 DAY) AS spine (midnight)
