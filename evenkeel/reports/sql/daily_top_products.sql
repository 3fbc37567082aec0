WITH earned AS (
    SELECT sale_date, product_id, product_name,
           count(*) AS n_orders,
           sum(CAST(price AS DECIMAL(24, 2)) * num_pieces_sold) AS revenue
    FROM sales_orders JOIN products USING (product_id)
    WHERE sale_date IS NOT NULL AND price IS NOT NULL AND num_pieces_sold IS NOT NULL
    GROUP BY sale_date, product_id, product_name
)
SELECT *,
       CAST(dense_rank() OVER (PARTITION BY sale_date ORDER BY revenue DESC) AS INTEGER) AS place
FROM earned
QUALIFY place <= 10
