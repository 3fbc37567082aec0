WITH totals AS (
    SELECT product_id, seller_id, CAST(sum(num_pieces_sold) AS BIGINT) AS total_pieces
    FROM sales_orders
    GROUP BY product_id, seller_id
)
SELECT *,
       CAST(dense_rank() OVER upwards AS INTEGER) AS rank_asc,
       CAST(dense_rank() OVER downwards AS INTEGER) AS rank_desc
FROM totals
WINDOW upwards AS (PARTITION BY product_id ORDER BY total_pieces NULLS FIRST),
       downwards AS (PARTITION BY product_id ORDER BY total_pieces DESC NULLS LAST)
