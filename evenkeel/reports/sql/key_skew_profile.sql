WITH counts AS (
    SELECT 'order_id' AS column_name, order_id IS NULL AS is_null, count(*) AS n_rows
    FROM sales_orders GROUP BY order_id
    UNION ALL
    SELECT 'product_id', product_id IS NULL, count(*) FROM sales_orders GROUP BY product_id
    UNION ALL
    SELECT 'seller_id', seller_id IS NULL, count(*) FROM sales_orders GROUP BY seller_id
    UNION ALL
    SELECT 'sale_date', sale_date IS NULL, count(*) FROM sales_orders GROUP BY sale_date
), profiles AS (
    SELECT column_name,
           coalesce(max(n_rows) FILTER (is_null), 0) AS n_null,
           count(*) FILTER (NOT is_null) AS n_distinct,
           list(n_rows ORDER BY n_rows) FILTER (NOT is_null) AS sizes
    FROM (SELECT unnest(['order_id', 'product_id', 'seller_id', 'sale_date']) AS column_name)
    LEFT JOIN counts USING (column_name)
    GROUP BY column_name
)
SELECT column_name, n_null, n_distinct,
       sizes[-1] AS max_rows,
       sizes[(n_distinct + 1) // 2] AS median_rows,
       list_sum(list_reverse(sizes)[1:100]) / (SELECT count(*) FROM sales_orders) AS top100_share
FROM profiles
