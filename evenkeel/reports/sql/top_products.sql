SELECT product_id, count(*) AS cnt
FROM sales_orders
GROUP BY product_id
ORDER BY cnt DESC, product_id NULLS LAST
LIMIT 1
