SELECT bill_raw_text,
       count(DISTINCT order_id) AS n_orders,
       min(order_id) AS first_order_id,
       count(DISTINCT order_id % 2 = 0) = 2 AS mixed_parity
FROM sales_orders
WHERE bill_raw_text IS NOT NULL
GROUP BY bill_raw_text
HAVING n_orders > 1
