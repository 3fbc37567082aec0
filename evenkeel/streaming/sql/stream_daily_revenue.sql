WITH priced AS (
    SELECT sale_date, CAST(price AS DECIMAL(24, 2)) * num_pieces_sold AS amount
    FROM sales_orders LEFT JOIN products USING (product_id)
)
SELECT sale_date,
       count(*) AS n_orders,
       count(amount) AS n_priced,
       sum(amount) AS revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_revenue
FROM priced
GROUP BY sale_date
