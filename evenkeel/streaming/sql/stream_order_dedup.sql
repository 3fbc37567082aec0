SELECT DISTINCT order_id, product_id, seller_id, sale_date, num_pieces_sold, bill_raw_text
FROM sales_orders
