WITH totals AS (
    SELECT product_id, seller_id, sum(num_pieces_sold) AS pieces
    FROM sales_orders
    GROUP BY product_id, seller_id
), ranks AS (
    SELECT product_id, seller_id,
           dense_rank() OVER (PARTITION BY product_id ORDER BY pieces NULLS FIRST) AS rank_asc,
           dense_rank() OVER (PARTITION BY product_id ORDER BY pieces DESC NULLS LAST) AS rank_desc
    FROM totals
)
SELECT product_id, seller_id, 'Least Seller' AS type
FROM ranks WHERE rank_asc = 1 AND rank_desc > 2
