SELECT order_id, product_id, seller_id, sale_date, num_pieces_sold, bill_raw_text, loaded_at
FROM sales_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, num_pieces_sold DESC NULLS LAST, product_id DESC NULLS LAST,
             seller_id DESC NULLS LAST, sale_date DESC NULLS LAST, bill_raw_text DESC NULLS LAST
) = 1
