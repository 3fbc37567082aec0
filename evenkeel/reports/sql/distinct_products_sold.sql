SELECT count(DISTINCT product_id) AS n_products FROM sales_orders
