WITH hot AS (
    SELECT product_id, 101 AS n_copies
    FROM sales_orders
    GROUP BY product_id
    ORDER BY count(*) DESC, product_id NULLS LAST
    LIMIT 100
)
SELECT product_id,
       CAST(unnest(range(coalesce(n_copies, 1))) AS INTEGER) AS salt,
       product_name, price
FROM products LEFT JOIN hot USING (product_id)
