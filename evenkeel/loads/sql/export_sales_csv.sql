SELECT order_id, product_id, seller_id, sale_date, num_pieces_sold,
       nullif(bill_raw_text, '') AS bill_raw_text
FROM sales_orders
