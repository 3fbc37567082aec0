SELECT product_id,
       count(*) AS cnt,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_id NULLS LAST) AS INTEGER) AS place
FROM sales_orders
GROUP BY product_id
QUALIFY place <= 100
