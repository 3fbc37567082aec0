SELECT order_id, product_id, num_pieces_sold, product_name, price
FROM sales_orders JOIN products USING (product_id)
