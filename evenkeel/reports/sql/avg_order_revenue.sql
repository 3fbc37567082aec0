SELECT CAST(sum(CAST(price AS DECIMAL(24, 2)) * num_pieces_sold) AS DOUBLE) / count(*)
           AS avg_revenue
FROM sales_orders JOIN products USING (product_id)
WHERE price IS NOT NULL AND num_pieces_sold IS NOT NULL
