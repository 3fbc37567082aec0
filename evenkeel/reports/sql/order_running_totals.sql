SELECT
    order_id, product_id, loaded_at, num_pieces_sold,
    count(*) OVER history AS orders_so_far,
    CAST(sum(coalesce(num_pieces_sold, 0)) OVER history AS BIGINT) AS pieces_so_far,
    max(loaded_at) OVER (
        history RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS previous_loaded_at
FROM sales_orders
WINDOW history AS (PARTITION BY product_id ORDER BY loaded_at, order_id)
