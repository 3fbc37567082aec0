WITH sizes AS (
    SELECT product_id, list(num_pieces_sold ORDER BY num_pieces_sold) AS pieces, count(*) AS n
    FROM sales_orders
    WHERE num_pieces_sold > 0
    GROUP BY product_id
    HAVING n >= 20
), quartiles AS (
    SELECT product_id, pieces[(n + 3) // 4] AS q1, pieces[(3 * n + 3) // 4] AS q3 FROM sizes
)
SELECT order_id, product_id, num_pieces_sold, q1, q3
FROM sales_orders JOIN quartiles USING (product_id)
WHERE num_pieces_sold > q3 + 3 * CAST(q3 - q1 AS BIGINT)
