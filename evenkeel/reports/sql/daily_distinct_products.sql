SELECT sale_date, count(DISTINCT product_id) AS distinct_products_sold
FROM sales_orders
GROUP BY sale_date
ORDER BY distinct_products_sold DESC
