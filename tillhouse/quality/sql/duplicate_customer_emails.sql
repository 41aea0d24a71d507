SELECT customer_id, email, first_name, last_name, count(email) OVER (PARTITION BY email) AS sharing_rows
FROM stg_customers
QUALIFY sharing_rows > 1
