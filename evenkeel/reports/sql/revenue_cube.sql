WITH priced AS (
    SELECT sale_date, seller_id, product_id,
           CAST(price AS DECIMAL(24, 2)) * num_pieces_sold AS amount
    FROM sales_orders LEFT JOIN products USING (product_id)
)
SELECT CASE grouping(sale_date, seller_id)
           WHEN 0 THEN 'day_seller' WHEN 1 THEN 'day' WHEN 2 THEN 'seller' ELSE 'total'
       END AS level,
       sale_date, seller_id,
       count(*) AS n_orders,
       count(DISTINCT product_id) AS n_products,
       sum(amount) AS revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_revenue
FROM priced
GROUP BY CUBE (sale_date, seller_id)
