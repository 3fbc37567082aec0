WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, loaded_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           product_id
    FROM sales_orders
    WHERE product_id IS NOT NULL
)
SELECT window_start, product_id,
       count(*) AS n_orders,
       CAST(sum(count(*)) OVER (PARTITION BY window_start) AS BIGINT) AS window_orders
FROM windowed
GROUP BY window_start, product_id
QUALIFY n_orders >= 3 AND n_orders * 50 >= window_orders
