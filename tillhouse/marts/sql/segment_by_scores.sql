-- The segment for every pair of quartiles and class of recency.
SELECT
    frequency::INTEGER AS frequency,
    monetary::INTEGER AS monetary,
    recency,
    CASE
        WHEN frequency + monetary = 8 THEN 'Champions'
        WHEN frequency > 2 AND monetary > 2 THEN 'Loyal Customers'
        WHEN recency = 'recent' THEN 'Recent Customers'
        WHEN monetary = 4 THEN 'Big Spenders'
        WHEN recency = 'long ago' THEN 'At Risk'
        ELSE 'Occasional Buyers'
    END AS customer_segment
FROM range(1, 5) AS f (frequency), range(1, 5) AS m (monetary), unnest(['recent', 'long ago', 'other']) AS r (recency)
