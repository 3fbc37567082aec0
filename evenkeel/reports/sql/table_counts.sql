SELECT 'sales_orders' AS table_name, count(*) AS n_rows FROM sales_orders
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'products', count(*) FROM products
