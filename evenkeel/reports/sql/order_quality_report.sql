WITH tallies AS (
    SELECT count(*) FILTER (product_id IS NULL) AS null_product,
           count(*) FILTER (seller_id IS NULL) AS null_seller,
           count(*) FILTER (sale_date IS NULL) AS null_date,
           count(*) FILTER (num_pieces_sold IS NULL) AS null_pieces,
           count(*) FILTER (replace(coalesce(bill_raw_text, ''), ' ', '') = '') AS missing_bill,
           count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
               AS unknown_product,
           count(seller_id) FILTER (seller_id NOT IN (SELECT seller_id FROM sellers))
               AS unknown_seller,
           count(*) FILTER (num_pieces_sold <= 0) AS nonpositive_pieces,
           count(*) FILTER (sale_date > CAST(loaded_at AS DATE)) AS dated_after_load,
           count(*) - count(DISTINCT order_id) AS repeated_order_id
    FROM sales_orders
)
SELECT rule, n_rows, n_rows / nullif((SELECT count(*) FROM sales_orders), 0) AS share
FROM (UNPIVOT tallies ON COLUMNS(*) INTO NAME rule VALUE n_rows)
