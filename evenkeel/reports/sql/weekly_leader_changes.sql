WITH totals AS (
    SELECT product_id, CAST(date_trunc('week', sale_date) AS DATE) AS week_start, seller_id,
           CAST(sum(num_pieces_sold) AS BIGINT) AS pieces
    FROM sales_orders
    WHERE product_id IS NOT NULL AND seller_id IS NOT NULL
      AND sale_date IS NOT NULL AND num_pieces_sold IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT *
    FROM totals
    QUALIFY row_number() OVER (
        PARTITION BY product_id, week_start ORDER BY pieces DESC, seller_id) = 1
)
SELECT later.product_id, later.week_start,
       later.seller_id AS leader_id, later.pieces AS leader_pieces,
       earlier.seller_id AS previous_leader_id, earlier.pieces AS previous_leader_pieces
FROM leaders later
JOIN leaders earlier
  ON earlier.product_id = later.product_id AND earlier.week_start = later.week_start - 7
WHERE earlier.seller_id <> later.seller_id
