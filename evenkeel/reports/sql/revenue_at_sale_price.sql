WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, order_id, product_id, sale_date, num_pieces_sold
    FROM sales_orders
), priced AS (
    SELECT o.order_id, o.product_id, o.sale_date, o.num_pieces_sold,
           CASE WHEN o.sale_date IS NULL OR u.is_removed THEN NULL
                WHEN u.update_id IS NULL THEN p.price
                ELSE u.price
           END AS price
    FROM numbered o
    LEFT JOIN products p ON p.product_id = o.product_id
    LEFT JOIN product_updates u ON u.product_id = o.product_id AND u.valid_from <= o.sale_date
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY u.valid_from DESC, u.update_id DESC) = 1
)
SELECT order_id, product_id, sale_date, price,
       CAST(CAST(price AS DECIMAL(24, 2)) * num_pieces_sold AS DECIMAL(38, 2)) AS revenue
FROM priced
