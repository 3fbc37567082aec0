WITH met AS (
    SELECT seller_id, sale_date, sum(num_pieces_sold) AS pieces
    FROM sales_orders JOIN sellers USING (seller_id)
    WHERE sale_date IS NOT NULL AND daily_target > 0
    GROUP BY seller_id, sale_date, daily_target
    HAVING pieces >= daily_target
), starts AS (
    SELECT *,
           lag(sale_date) OVER (PARTITION BY seller_id ORDER BY sale_date)
               IS DISTINCT FROM sale_date - 1 AS starts_run
    FROM met
), runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY seller_id ORDER BY sale_date) AS run
    FROM starts
)
SELECT seller_id,
       min(sale_date) AS first_day,
       max(sale_date) AS last_day,
       CAST(count(*) AS INTEGER) AS n_days,
       CAST(sum(pieces) AS BIGINT) AS total_pieces
FROM runs
GROUP BY seller_id, run
