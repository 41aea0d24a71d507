-- The staged orders, with null for each customer or product that staging lacks.
SELECT order_id, customer_bk AS customer_id, product_bk AS product_id, order_date, total_amount, is_returned
FROM fact_orders
LEFT JOIN hub_customer ON customer_sk = customer_hk
LEFT JOIN hub_product ON product_sk = product_hk
