WITH totals AS (
    SELECT product_id, seller_id, sum(num_pieces_sold) AS pieces
    FROM sales_orders
    WHERE product_id IS NOT NULL AND seller_id IS NOT NULL AND num_pieces_sold > 0
    GROUP BY product_id, seller_id
)
SELECT product_id,
       count(*) AS n_sellers,
       first(seller_id ORDER BY pieces DESC, seller_id) AS top_seller_id,
       max(pieces) / sum(pieces) AS top_share,
       sum(pieces * pieces) / (sum(pieces) * sum(pieces)) AS concentration
FROM totals
GROUP BY product_id
