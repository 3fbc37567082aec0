SELECT order_id, sale_date, product_id, product_name, seller_id, seller_name, num_pieces_sold,
       CAST(CAST(price AS DECIMAL(24, 2)) * num_pieces_sold AS DECIMAL(38, 2)) AS revenue,
       num_pieces_sold / nullif(daily_target, 0) AS target_share
FROM sales_orders
LEFT JOIN products USING (product_id)
LEFT JOIN sellers USING (seller_id)
