WITH orphans AS (
    SELECT 'product' AS dimension, product_id AS missing_id, sale_date
    FROM sales_orders ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'seller', seller_id, sale_date
    FROM sales_orders ANTI JOIN sellers USING (seller_id)
)
SELECT dimension, missing_id,
       count(*) AS n_orders,
       min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY dimension, missing_id
