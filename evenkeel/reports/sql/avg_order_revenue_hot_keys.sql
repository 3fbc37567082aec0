WITH hot AS (
    SELECT product_id
    FROM sales_orders
    GROUP BY product_id
    ORDER BY count(*) DESC, product_id NULLS LAST
    LIMIT 100
)
SELECT CAST(sum(CAST(price AS DECIMAL(24, 2)) * num_pieces_sold) AS DOUBLE) / count(*)
           AS avg_revenue,
       count(*) AS n_orders,
       count(*) FILTER (product_id IN (SELECT product_id FROM hot)) AS n_hot_orders
FROM sales_orders JOIN products USING (product_id)
WHERE price IS NOT NULL AND num_pieces_sold IS NOT NULL
