WITH totals AS (
    SELECT product_id, seller_id, sum(num_pieces_sold) AS pieces
    FROM sales_orders
    GROUP BY product_id, seller_id
), ranks AS (
    SELECT product_id, seller_id,
           dense_rank() OVER (PARTITION BY product_id ORDER BY pieces NULLS FIRST) AS rank_asc,
           dense_rank() OVER (PARTITION BY product_id ORDER BY pieces DESC NULLS LAST) AS rank_desc
    FROM totals
), sole_or_second AS (
    SELECT product_id, seller_id, 'Only seller or multiple sellers with the same results' AS type
    FROM ranks WHERE rank_asc = rank_desc
    UNION ALL
    SELECT product_id, seller_id, 'Second top seller'
    FROM ranks WHERE rank_desc = 2
)
SELECT * FROM sole_or_second
UNION ALL
SELECT product_id, seller_id, 'Least Seller'
FROM ranks ANTI JOIN sole_or_second USING (product_id, seller_id)
WHERE rank_asc = 1
