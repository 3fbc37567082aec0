WITH seller_days AS (
    SELECT seller_id, sale_date,
           CAST(sum(coalesce(num_pieces_sold, 0)) AS BIGINT) AS total_pieces,
           CASE WHEN daily_target > 0 THEN total_pieces / daily_target END AS attainment,
           CASE WHEN daily_target > 0 THEN total_pieces >= daily_target END AS target_met
    FROM sales_orders JOIN sellers USING (seller_id)
    WHERE sale_date IS NOT NULL
    GROUP BY seller_id, sale_date, daily_target
)
SELECT *,
       CASE WHEN attainment IS NOT NULL THEN CAST(dense_rank() OVER rivals AS INTEGER) END AS place
FROM seller_days
WINDOW rivals AS (PARTITION BY sale_date ORDER BY attainment DESC NULLS LAST)
