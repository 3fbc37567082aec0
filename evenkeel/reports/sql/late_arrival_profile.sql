SELECT delay_days, count(*) AS n_orders, max(arrived) AS cumulative_share
FROM (
    SELECT CAST(CAST(loaded_at AS DATE) - sale_date AS INTEGER) AS delay_days,
           cume_dist() OVER (ORDER BY delay_days) AS arrived
    FROM sales_orders
    WHERE sale_date IS NOT NULL
)
GROUP BY delay_days
