SELECT product_id, product_name, price
FROM products ANTI JOIN sales_orders USING (product_id)
